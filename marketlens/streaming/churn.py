"""Streaming customer churn labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.defaults import CHURN_DAYS
from marketlens.operators.customers import CUSTOMER, get_last_purchases, with_churn
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.marketplace import read_table
from marketlens.streaming.feed import FileStreamSource, prepare_static_side


def follow_customer_churn(
    spark: SparkSession, orders: FileStreamSource, output_dir: str, data_dir: str
) -> StreamingQuery:
    """Start a query that tracks each customer's order count and last purchase. Customers are read from `data_dir`."""
    customers_df = prepare_static_side(
        read_table(spark, data_dir, "customers"), "customer_id"
    )
    activity_df = get_last_purchases(orders.read(spark, "market_orders"), customers_df)
    return orders.keep_current(_customer_activity_table(spark, output_dir), activity_df)


def current_customer_churn(
    spark: SparkSession, output_dir: str, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return each customer's recency and churn label as of the latest purchase processed.

    Both are computed at read time, because any customer's purchase can advance the reference date
    and cause an inactive customer to be labelled as churned.
    """
    return with_churn(_customer_activity_table(spark, output_dir).read(), churn_days)


def _customer_activity_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/live_customer_activity", CUSTOMER)
