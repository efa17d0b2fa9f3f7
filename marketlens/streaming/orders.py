"""Streaming order statuses and monthly order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.times import month_end
from marketlens.operators.orders import PURCHASED_AT, is_delivered
from marketlens.operators.profiling import fill_empty_months
from marketlens.operators.updates import get_valid_updates
from marketlens.sources.keyed_table import KeyedTable
from marketlens.streaming.feed import FileStreamSource


def follow_order_state(
    spark: SparkSession, updates: FileStreamSource, output_dir: str
) -> StreamingQuery:
    """Start a query that tracks each order's latest valid status, handling duplicate and out-of-order updates."""
    latest_update = F.max(struct("updated_at", "update_id", "order_status"))
    order_state_df = (
        get_valid_updates(updates.read(spark, "order_updates"))
        .dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            latest_update["order_status"].alias("order_status"),
            latest_update["update_id"].alias("last_update_id"),
            latest_update["updated_at"].alias("last_updated_at"),
            F.min("updated_at").alias("first_updated_at"),
            count("*").alias("update_count"),
        )
    )
    return updates.keep_current(_order_state_table(spark, output_dir), order_state_df)


def current_order_state(spark: SparkSession, output_dir: str) -> DataFrame:
    return _order_state_table(spark, output_dir).read()


def follow_monthly_volume(
    spark: SparkSession, orders: FileStreamSource, output_dir: str
) -> StreamingQuery:
    """Start a query that tracks total and delivered order counts by purchase month."""
    monthly_counts_df = (
        orders.read(spark, "market_orders")
        .groupBy(month_end(col(PURCHASED_AT)).alias("month_end"))
        .agg(
            count("*").alias("order_count"),
            count_if(is_delivered()).alias("delivered_count"),
        )
    )
    return orders.keep_current(
        _monthly_volume_table(spark, output_dir), monthly_counts_df
    )


def current_monthly_volume(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current monthly counts, filling months without orders with zeros."""
    return fill_empty_months(
        _monthly_volume_table(spark, output_dir).read(),
        ["order_count", "delivered_count"],
    )


def _order_state_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/live_order_state", "order_id")


def _monthly_volume_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/live_monthly_volume", "month_end")
