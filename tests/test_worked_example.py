"""Check queries against hand-calculated results on a synthetic four-order dataset."""

from datetime import datetime, timedelta

import pytest

from marketlens.plans.delivery.datasets import (
    delivery_durations,
    order_baskets,
    postal_centroids,
)
from marketlens.plans.recommendation.datasets import product_sales
from marketlens.plans.reports.overview import workload_kpis
from tests.marketplace import NAN, write_tables
from tests.support import collect_sorted_rows


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    tables = {
        "market_orders": [
            ("early", "c1", "delivered", day(0), day(0.25), day(2.5), day(4)),
            ("late", "c2", "delivered", day(200), day(201), day(206), day(205)),
            ("untimed", "c2", "delivered", day(190), None, day(193), day(199)),
            ("open", "c1", "shipped", day(300), day(300), None, day(309)),
        ],
        "customers": [("c1", "ann", None, None, None), ("c2", "bob", None, None, None)],
        "order_items": [
            ("early", 1, "lamp", "s1", day(1), 10.0, 2.0),
            ("early", 1, "lamp", "s1", day(1), 10.0, 2.0),
            ("early", 2, "rug", "s2", day(2), NAN, 5.0),
            ("late", 1, "lamp", "s1", None, 16.0, None),
            ("untimed", 1, "unlisted", "s1", day(191), 3.0, 1.0),
            ("open", 1, "lamp", "s1", day(301), 99.0, 9.0),
        ],
        "products": [
            ("lamp", "casa", 300.0, 10.0, 10.0, 2.0, 1, None),
            ("rug", "lar", 400.0, None, 1.0, 1.0, 1, None),
        ],
        "category_translations": [("casa", "home"), ("lar", "home")],
        "order_reviews": [],
        "geolocation": [
            ("123", 1.0, 10.0),
            ("00123", 1.0, NAN),
            ("00123", 4.0, 20.0),
            ("12345678", None, 7.0),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


def test_product_sales(spark, shop):
    assert collect_sorted_rows(product_sales(spark, shop)) == [
        ("lamp", 12, 36, 2, 2, 3),
        ("rug", None, 0, 5, 1, 0),
        ("unlisted", 3, 3, 1, 1, 1),
    ]


def test_order_baskets(spark, shop):
    assert collect_sorted_rows(order_baskets(spark, shop)) == [
        ("early", 3, 2, 2, 1, 20, 9, 10, 1000, 400, 2.5, day(2)),
        ("late", 1, 1, 1, 0, 16, 0, 16, 300, 200, 1.5, None),
        ("open", 1, 1, 1, 0, 99, 9, 99, 300, 200, 1.5, day(301)),
        ("untimed", 1, 1, 1, 0, 3, 1, 3, 0, 0, None, day(191)),
    ]


def test_postal_centroids(spark, shop):
    assert collect_sorted_rows(postal_centroids(spark, shop)) == [
        ("00123", 3, 2, 15),
        ("12345678", 1, None, 7),
    ]


def test_delivery_durations(spark, shop):
    assert collect_sorted_rows(delivery_durations(spark, shop)) == [
        ("early", 2.5, 4, 0.25, -1.5, 0),
        ("late", 6, 5, 1, 1, 1),
    ]


def test_workload_kpis(spark, shop):
    assert collect_sorted_rows(workload_kpis(spark, shop)) == [
        (2, 0.5, 2, 1, 5, 2, 2, 4.25, 0.5)
    ]
