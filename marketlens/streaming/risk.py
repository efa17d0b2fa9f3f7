"""Streaming late-delivery risk scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.deliveries import with_order_features, open_orders
from marketlens.operators.updates import get_valid_updates
from marketlens.plans.delivery.datasets import (
    CONTENT_TABLES,
    build_postal_centroids,
    build_order_contents,
)
from marketlens.plans.delivery.risk import (
    PRODUCTION_MODEL,
    RISK_COLUMNS,
    WORKLOAD,
    risk_of,
)
from marketlens.runtime import run_concurrently, materialize
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.marketplace import read_tables
from marketlens.sources.results import ResultStore
from marketlens.streaming.feed import FileStreamSource, prepare_static_side


def follow_delay_risk(
    spark: SparkSession,
    updates: FileStreamSource,
    output_dir: str,
    data_dir: str,
    threshold_days: float = 0.0,
) -> StreamingQuery:
    """Score valid, deduplicated updates to open orders with the production model saved in `output_dir`.

    The model and the static order contents and location data in `data_dir` are loaded at job startup.
    """
    tables = read_tables(spark, data_dir, [*CONTENT_TABLES, "customers", "geolocation"])
    pipeline, *static_dfs = run_concurrently(
        spark,
        lambda: ResultStore(spark, output_dir).load_model(WORKLOAD, PRODUCTION_MODEL),
        lambda: prepare_static_side(tables["customers"], "customer_id"),
        lambda: prepare_static_side(build_order_contents(tables), "order_id"),
        lambda: build_postal_centroids(tables),
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        # The model may scan its input repeatedly, but stateful operators must run only once per micro-batch.
        features_df = materialize(
            with_order_features(materialize(batch_df), *static_dfs)
        )
        return risk_of(features_df, pipeline, "update_id", threshold_days).select(
            "update_id", "order_id", *RISK_COLUMNS
        )

    open_updates_df = open_orders(
        get_valid_updates(updates.read(spark, "order_updates"))
    ).dropDuplicates(["update_id"])
    return updates.keep_current(
        _delay_risk_table(spark, output_dir), open_updates_df, score_batch
    )


def current_delay_risk(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per scored update, including superseded updates."""
    return _delay_risk_table(spark, output_dir).read()


def _delay_risk_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/live_delay_risk", "update_id")
