"""Streaming sales aggregates per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.numbers import total
from marketlens.operators.orders import delivered_orders
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.marketplace import read_table
from marketlens.streaming.feed import FileStreamSource, prepare_static_side


def follow_product_sales(
    spark: SparkSession, items: FileStreamSource, output_dir: str, data_dir: str
) -> StreamingQuery:
    """Aggregate streaming order items into sales per product, for orders marked as delivered in `data_dir`."""
    items_df = items.read(spark, "order_items")
    delivered_df = delivered_orders(
        read_table(spark, data_dir, "market_orders")
    ).select("order_id")
    # A hot product's distinct orders would not fit in one state value. Key the state by (product, order)
    # instead, and emit one marker row for the first occurrence of each pair.
    order_markers_df = (
        items_df.select("product_id", "order_id")
        .dropDuplicates()
        .withColumn("is_first", lit(True))
    )
    sales_df = (
        items_df.select("product_id", "order_id", "price", "freight_value")
        .unionByName(order_markers_df, allowMissingColumns=True)
        .join(prepare_static_side(delivered_df, "order_id"), "order_id")
        .groupBy("product_id")
        .agg(
            avg("price").alias("avg_price"),
            total("price").alias("total_revenue"),
            avg("freight_value").alias("avg_freight"),
            count("is_first").alias("total_orders"),
            count("price").alias("total_items_sold"),
        )
    )
    return items.keep_current(_product_sales_table(spark, output_dir), sales_df)


def current_product_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    return _product_sales_table(spark, output_dir).read()


def _product_sales_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/live_product_sales", "product_id")
