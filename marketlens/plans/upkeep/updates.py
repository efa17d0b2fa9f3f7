"""Incrementally update the stored order and customer tables from the change feed, avoiding a full reload."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, least, lit

from marketlens.defaults import CHURN_DAYS
from marketlens.functions.times import elapsed_days, timestamp_ntz_literal
from marketlens.operators.customers import (
    CUSTOMER,
    churn_label,
    aggregate_customer_activity,
    latest,
    with_recency,
)
from marketlens.operators.orders import ORDER_TIMES
from marketlens.operators.updates import (
    ORDER_COLUMNS,
    parse_updates,
    get_invalid_updates,
    compute_order_changes,
    require_valid_updates,
    with_initial_change_columns,
)
from marketlens.plans.churn.datasets import FACT_TABLES, build_order_facts
from marketlens.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    with_broadcast_hint,
    new_staging_path,
)
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.marketplace import Tables, read_table, read_tables
from marketlens.sources.results import ResultStore

# Called before a batch is written, with the current orders and the output of `compute_order_changes`.
ChangeListener = Callable[[DataFrame, DataFrame], None]

_ORDER_DETAIL_TABLES = ("order_items", "order_payments", "order_reviews")


class OrderStore:
    """Manages the current orders table and the quarantine table for invalid updates."""

    def __init__(self, store: ResultStore) -> None:
        self.orders = store.keyed_table("current_orders", "order_id")
        self.quarantine = store.keyed_table("quarantined_updates", "update_id")

    def load_once(self, orders: DataFrame) -> None:
        """Load the initial orders if the table does not exist yet."""
        if not self.orders.exists():
            self.orders.replace(with_initial_change_columns(orders))

    def apply(self, updates: DataFrame, listener: ChangeListener | None = None) -> None:
        """Apply a batch of updates idempotently. Batches may arrive out of order or be replayed.

        The orders are written last. If the job fails before then, a rerun computes the same changes
        and calls `listener` again, so downstream tables never miss an update.
        """
        current_orders = self.orders.read()
        changes, _ = run_concurrently(
            updates.sparkSession,
            lambda: materialize(compute_order_changes(current_orders, updates)),
            lambda: self.quarantine.upsert(get_invalid_updates(updates)),
        )
        if changes.isEmpty():
            return
        if listener:
            listener(current_orders, changes)
        self.orders.upsert(changes.select(current_orders.columns))


def refresh_customers(
    activity_table: KeyedTable, tables: Tables, orders: DataFrame, changes: DataFrame
) -> None:
    """Recompute stored activity only for the current and previous customers of new or changed orders."""
    customers = tables["customers"]
    affected_ids = changes.select(
        explode(array("customer_id", "previous_customer_id")).alias("customer_id")
    )
    affected_keys = broadcast_if_small(
        customers.join(affected_ids, "customer_id", "left_semi")
        .select(CUSTOMER)
        .distinct()
    )
    affected_customers = customers.join(affected_keys, CUSTOMER, "left_semi")

    merged_orders = orders.join(changes, "order_id", "left_anti").unionByName(
        changes.select(orders.columns)
    )
    affected_orders = materialize(
        merged_orders.join(affected_customers, "customer_id", "left_semi").select(
            *ORDER_COLUMNS
        )
    )
    filtered_tables = {
        **tables,
        "market_orders": affected_orders,
        "customers": affected_customers,
    }
    order_ids = with_broadcast_hint(
        affected_orders.select("order_id"), affected_orders.count()
    )
    filtered_tables |= {
        name: tables[name].join(order_ids, "order_id", "left_semi")
        for name in _ORDER_DETAIL_TABLES
    }
    refreshed_activity = materialize(
        aggregate_customer_activity(build_order_facts(filtered_tables))
    )
    activity_table.upsert(
        refreshed_activity,
        delete=affected_keys.join(refreshed_activity, CUSTOMER, "left_anti"),
    )


def split_into_time_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of updates into `num_batches` batches covering equal intervals of `updated_at`."""
    day_offset = elapsed_days(timestamp_ntz_literal(datetime.min), col("updated_at"))
    min_offset, max_offset = updates.agg(F.min(day_offset), F.max(day_offset)).first()
    if min_offset == max_offset:
        return [updates]
    batch_index = least(
        floor((day_offset - min_offset) / (max_offset - min_offset) * num_batches),
        lit(num_batches - 1),
    )
    return [updates.filter(batch_index == index) for index in range(num_batches)]


def order_update_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the deduplicated updates with parsed timestamps and validation results.

    Invalid updates are quarantined with their raw values; if `strict` is set, they then fail the job.
    """
    updates = read_table(spark, data_dir, "order_updates")
    OrderStore(ResultStore(spark, output_dir)).quarantine.upsert(
        get_invalid_updates(updates)
    )
    if strict:
        require_valid_updates(updates)
    parsed_updates = parse_updates(updates.dropDuplicates(["update_id"]))
    return parsed_updates.select(
        "update_id", "order_id", "order_status", *ORDER_TIMES, "bad_column", "is_valid"
    )


def order_update_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change feed into the stored order table, in `batches`, and return that table."""
    tables = read_tables(spark, data_dir, ["market_orders", "order_updates"])
    order_store = OrderStore(ResultStore(spark, output_dir))
    order_store.load_once(tables["market_orders"])
    for batch in split_into_time_batches(tables["order_updates"], batches):
        order_store.apply(batch)
    return order_store.orders.read().drop("last_updated_at")


def customer_rfm_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Apply the change feed, refresh the affected customers, and return metrics and churn labels for all customers.

    The table stores last purchase timestamps and recency is derived on read, so a newer purchase by
    any customer updates recency and labels for all customers without rewriting their rows.
    """
    tables = read_tables(spark, data_dir, [*FACT_TABLES, "order_updates"])
    # Use a dedicated order table so that other jobs cannot update it and leave the customer metrics stale.
    store = ResultStore(
        spark, f"{output_dir or new_staging_path(spark)}/customer_measures"
    )
    order_store = OrderStore(store)
    activity_table = store.keyed_table("customer_activity", CUSTOMER)
    order_store.load_once(tables["market_orders"])
    if not activity_table.exists():
        activity_table.replace(
            aggregate_customer_activity(
                build_order_facts(
                    {**tables, "market_orders": order_store.orders.read()}
                )
            )
        )
    order_store.apply(
        tables["order_updates"],
        lambda orders, changes: refresh_customers(
            activity_table, tables, orders, changes
        ),
    )

    activity = activity_table.read()
    return with_recency(activity, latest(activity, "last_purchase")).withColumn(
        "churn", churn_label(churn_days)
    )
