"""Validate the order change feed and compute the rows to upsert.

Each update is a full order row with string timestamps, plus an `update_id` and an `updated_at`.
Updates may be duplicated or arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from marketlens.functions.times import parse_timestamp
from marketlens.operators.orders import ORDER_TIMES, PURCHASED_AT
from marketlens.operators.ranking import top_per_group

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMES)


class MalformedUpdateError(ValueError):
    """Raised when an update contains a timestamp that cannot be parsed."""


def first_malformed_column() -> Column:
    """Return the name of the first malformed timestamp column, or null. Only the purchase timestamp is required."""

    def is_malformed(name: str) -> Column:
        parse_failed = parse_timestamp(col(name)).isNull()
        return (
            parse_failed if name == PURCHASED_AT else parse_failed & (col(name) != "")
        )

    return coalesce(*(when(is_malformed(name), name) for name in ORDER_TIMES))


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse timestamp strings (null if missing or malformed), and add `bad_column` and `is_valid`."""
    timestamps = {name: parse_timestamp(col(name)) for name in ORDER_TIMES}
    parsed_df = updates.withColumns(
        {**timestamps, "bad_column": first_malformed_column()}
    )
    return parsed_df.withColumn("is_valid", col("bad_column").isNull())


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return valid updates with parsed timestamps, keeping duplicates. `updates` may be a streaming DataFrame."""
    return parse_updates(updates).filter("is_valid").drop("bad_column", "is_valid")


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return invalid updates, deduplicated by `update_id`, with their raw values and `bad_column`."""
    invalid_df = updates.withColumn("bad_column", first_malformed_column()).filter(
        col("bad_column").isNotNull()
    )
    return invalid_df.dropDuplicates(["update_id"])


def require_valid_updates(updates: DataFrame) -> None:
    """Raise `MalformedUpdateError` if any update is invalid, reporting one example."""
    invalid_row = get_invalid_updates(updates).first()
    if invalid_row:
        raw_value = invalid_row[invalid_row.bad_column]
        raise MalformedUpdateError(
            f"Update {invalid_row.update_id} has a malformed {invalid_row.bad_column}: {raw_value!r}"
        )


def with_initial_change_columns(orders: DataFrame) -> DataFrame:
    """Return orders with initial values for the change-tracking columns used by `compute_order_changes`."""
    return orders.select(
        *ORDER_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("last_updated_at"),
        lit(None).cast("bigint").alias("last_update_id"),
        lit("unchanged").alias("outcome"),
    )


def compute_order_changes(current_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the order rows to upsert for a batch of updates, each with its `previous_customer_id`.

    An order's latest valid update, by timestamp and then ID, applies only if it is newer than the last
    one applied to `current_orders`, so replayed and stale updates have no effect. `outcome` is
    'inserted' for orders absent from the initial load, and 'updated' otherwise.
    """
    latest_updates = top_per_group(
        get_valid_updates(updates),
        ["order_id"],
        [desc("updated_at"), desc("update_id")],
        1,
    )
    # Semi-join first to avoid shuffling all orders when the batch's keys are few enough to broadcast.
    matched_orders = current_orders.join(
        updates.select("order_id").distinct(), "order_id", "left_semi"
    )
    previous_state = matched_orders.select(
        "order_id",
        col("customer_id").alias("previous_customer_id"),
        "last_updated_at",
        "last_update_id",
        "outcome",
    )
    is_newer = struct("updated_at", "update_id") > struct(
        "last_updated_at", "last_update_id"
    )
    in_initial_load = col("outcome").isin("unchanged", "updated")
    return (
        latest_updates.join(previous_state, "order_id", "left")
        .filter(col("last_update_id").isNull() | is_newer)
        .select(
            *ORDER_COLUMNS,
            col("updated_at").alias("last_updated_at"),
            col("update_id").alias("last_update_id"),
            when(in_initial_load, "updated").otherwise("inserted").alias("outcome"),
            "previous_customer_id",
        )
    )
