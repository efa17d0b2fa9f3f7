"""Tests for backtests, which train only on data up to a cutoff and evaluate on later data."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from marketlens.plans.churn.forecast import churn_forecast_job
from marketlens.plans.recommendation.backtest import (
    count_recommendation_hits,
    recommendation_backtest,
)
from marketlens.runtime import create_local_df
from tests.marketplace import generate_marketplace, write_tables
from tests.support import run_reference_query, collect_sorted_rows


@pytest.fixture(scope="module")
def past_dir(odd_dir, tmp_path_factory):
    cutoff = max(
        run_reference_query("order_facts", odd_dir)[
            "order_purchase_timestamp"
        ].to_pylist()
    ) - timedelta(days=181)
    tables = generate_marketplace()
    tables["market_orders"] = [
        row
        for row in tables["market_orders"]
        if max(row[3], row[5] or row[3]) <= cutoff
    ]
    tables["order_reviews"] = [
        row for row in tables["order_reviews"] if (row[3] or cutoff) <= cutoff
    ]
    return write_tables(tmp_path_factory.mktemp("past"), tables)


def test_churn_forecast_rejects_insufficient_history(spark, tmp_path):
    tables = generate_marketplace()
    tables["market_orders"] = [
        row for row in tables["market_orders"] if row[3] > datetime(2024, 1, 1)
    ]
    with pytest.raises(ValueError, match="came back"):
        churn_forecast_job(spark, write_tables(tmp_path, tables))


def test_recommendation_hits_match_hand_computed_values(spark):
    def create_purchases_df(**products_by_customer):
        rows = [
            (customer, product)
            for customer, products in products_by_customer.items()
            for product in products
        ]
        return create_local_df(
            spark, rows, "customer_unique_id string, product_id string"
        )

    # The popularity ranking is a, b, c, d, e, with b and c tied. Product z is not in the catalogue.
    catalogue_df = create_local_df(
        spark, zip("abcde", [9, 5, 5, 3, 1]), "product_id string, total_orders bigint"
    )
    history_df = create_purchases_df(ann="aac", bob="e", cat="a", dan="abcde")
    holdout_df = create_purchases_df(ann="addez", bob="cb", cat="a", dan="z", eve="a")
    recommendation_rows = [
        ("ann", 1, "b"),
        ("ann", 2, "e"),
        ("bob", 1, "c"),
        ("bob", 2, "b"),
        ("cat", 1, "b"),
    ]
    recommendations_df = create_local_df(
        spark,
        recommendation_rows,
        "customer_unique_id string, rank int, product_id string",
    )
    assert collect_sorted_rows(
        count_recommendation_hits(
            recommendations_df, history_df, holdout_df, catalogue_df, n=2
        )
    ) == [
        ("ann", 3, 2, 1, 2, 1),
        ("bob", 2, 2, 2, 1, 1),
        ("dan", 1, 0, 0, None, 0),
    ]


@pytest.mark.parametrize(("gathered_purchases", "shuffles"), [(10, 1), (1, 2)])
def test_purchases_and_recommendations_share_a_shuffle(
    spark, capsys, monkeypatch, gathered_purchases, shuffles
):
    monkeypatch.setattr(
        "marketlens.plans.recommendation.backtest.MAX_GATHERED_PURCHASES",
        gathered_purchases,
    )
    purchase_schema = "customer_unique_id string, product_id string"
    history_df, holdout_df = (
        create_local_df(
            spark, [("ann", product) for product in products], purchase_schema
        )
        for products in ("aa", "abc")
    )
    recommendations_df = create_local_df(
        spark, [("ann", "c", 1)], f"{purchase_schema}, rank int"
    )
    catalogue_df = create_local_df(
        spark, zip("abc", [3, 2, 1]), "product_id string, total_orders bigint"
    )
    hits_df = count_recommendation_hits(
        recommendations_df, history_df, holdout_df, catalogue_df, n=1
    )
    hits_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles
    assert collect_sorted_rows(hits_df) == [("ann", 2, 1, 1, 1, 1)]
