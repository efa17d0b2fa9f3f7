"""Hand-computed test cases for the order, customer, product and delivery business rules."""

from datetime import datetime, timedelta

import pytest

from marketlens.operators import baskets, customers, deliveries, orders, products
from marketlens.plans.churn.datasets import FACT_TABLES, build_order_facts
from marketlens.runtime import create_local_df
from marketlens.sources.schemas import SCHEMAS, to_ddl
from tests.support import collect_sorted_rows

NOON = datetime(2024, 12, 1, 12)


@pytest.fixture
def table(spark):
    """Return a factory for source tables with integer IDs. Unspecified columns are null."""

    def build_table(name, columns="", *rows):
        types = {
            column: "bigint" if column.endswith("_id") else dtype
            for column, dtype in SCHEMAS[name].items()
        }
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return create_local_df(
            spark,
            [[row.get(column) for column in types] for row in records],
            to_ddl(types),
        )

    return build_table


@pytest.fixture
def facts(table):
    """Build order facts with no items, around the churn threshold.

    Customer 1 has the latest purchase. Customer 2 is just within 180 days of it and customer 3 is just outside.
    """
    tables = {name: table(name) for name in FACT_TABLES}
    tables["market_orders"] = table(
        "market_orders",
        "order_id customer_id order_status order_purchase_timestamp",
        (1, 10, "delivered", NOON - timedelta(days=9)),
        (2, 11, "delivered", NOON),
        (3, 20, "delivered", NOON - timedelta(days=180, hours=23)),
        (4, 30, "delivered", NOON - timedelta(days=181)),
        (5, 30, "Delivered", NOON + timedelta(days=50)),
        (6, 99, "delivered", NOON + timedelta(days=50)),
    )
    tables["customers"] = table(
        "customers",
        "customer_id customer_unique_id customer_state",
        (10, 1, None),
        (11, 1, "XB"),
        (20, 2, "XA"),
        (30, 3, None),
    )
    tables["order_payments"] = table(
        "order_payments", "order_id payment_type", (1, "voucher")
    )
    return build_order_facts(tables)


def test_churn_begins_after_180_whole_days(facts, table):
    labelled_df = customers.labelled_customers(
        facts, table("order_items"), table("products")
    )
    assert collect_sorted_rows(
        labelled_df, "customer_unique_id", "recency_days", "churn"
    ) == [(1, 0, 0), (2, 180, 0), (3, 181, 1)]


def test_recency_uses_as_of_timestamp(facts):
    assert collect_sorted_rows(
        customers.customer_rfm(facts, as_of=NOON + timedelta(days=2)), "recency_days"
    )[0] == (2,)


def test_rfm_defaults_totals_to_zero_and_uses_first_non_null_state(facts):
    columns = [
        "customer_unique_id",
        "monetary_total",
        "total_items",
        "monetary_avg",
        "customer_state",
    ]
    assert collect_sorted_rows(customers.customer_rfm(facts), *columns)[0] == (
        1,
        0,
        0,
        None,
        "XB",
    )


def test_missing_payment_type_counts_as_unknown_and_wins_tie(facts, table):
    habits_df = customers.compute_buying_habits(
        facts, table("order_items"), table("products")
    )
    assert collect_sorted_rows(habits_df)[0] == (1, None, None, "unknown")


def test_order_without_delivery_timestamp_is_kept_and_not_late(facts):
    assert collect_sorted_rows(facts, "order_id", "delivery_days", "is_late") == [
        (order_id, None, 0) for order_id in (1, 2, 3, 4)
    ]


def test_payment_type_comes_from_largest_single_payment(table):
    payments_df = table(
        "order_payments",
        "order_id payment_type payment_value",
        *[(1, "voucher", 30.0), (1, "voucher", 30.0), (1, "card", 40.0)],
        *[(2, None, 5.0), (2, "wallet", 5.0), (2, "card", None)],
        *[(3, None, 9.0), (3, "card", 1.0)],
    )
    totals_df = orders.order_payment_totals(payments_df).drop("order_installments")
    assert collect_sorted_rows(totals_df) == [
        (1, 100, "card"),
        (2, 10, "wallet"),
        (3, 10, None),
    ]


def test_reviews_count_once_per_unit(table):
    reviews_df = products.product_reviews(
        table("order_items", "order_id product_id", (1, 7), (1, 7)),
        table("market_orders", "order_id order_status", (1, "delivered")),
        table("order_reviews", "order_id review_score", (1, 5), (1, 3), (1, None)),
    )
    assert collect_sorted_rows(reviews_df) == [(7, 4, 4)]


def test_primary_seller_is_ranked_by_units_then_spend_then_lowest_id(table):
    items_df = table(
        "order_items",
        "order_id seller_id price",
        *[(1, 8, 5.0), (1, 8, 5.0), (1, 7, 100.0)],
        *[(2, 7, None), (2, 8, 0.01)],
        *[(3, 8, 0.1), (3, 8, 0.2), (3, 7, 0.3), (3, 7, 0.0)],
    )
    translated_df = products.translate_categories(
        table("products"), table("category_translations")
    )
    attributes_df = baskets.order_primary_attributes(
        baskets.enrich_items(items_df, translated_df), table("sellers")
    )
    assert collect_sorted_rows(attributes_df, "order_id", "primary_seller_id") == [
        (1, 8),
        (2, 8),
        (3, 7),
    ]


def test_no_delay_risk_when_predicted_days_equal_promised_days(spark):
    rows = [(1, 10.0, 10.0), (2, 10.5, 10.0), (3, 14.0, 10.0), (4, 10.5, 10.0)]
    schema = (
        "order_id int, predicted_delivery_days double, promised_delivery_days double"
    )
    predictions_df = create_local_df(spark, rows, schema)
    ranked_df = deliveries.riskiest_orders(deliveries.with_delay_risk(predictions_df))
    assert collect_sorted_rows(ranked_df, "rank", "order_id") == [
        (1, 3),
        (2, 2),
        (3, 4),
    ]
    assert (
        deliveries.with_delay_risk(predictions_df, threshold_days=1)
        .filter("delay_risk = 1")
        .count()
        == 1
    )
