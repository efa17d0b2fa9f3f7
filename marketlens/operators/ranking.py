"""Top-N queries, ranks and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from marketlens.functions.numbers import min_max_scale, null_to_zero
from marketlens.runtime import broadcast_if_small, materialize

SortOrder = Sequence[Column | str]

_SLICE_COLUMN = "_slice"


def rank_small_table(
    df: DataFrame, order: SortOrder, rank_col: str = "rank"
) -> DataFrame:
    """Add 1-based row numbers to a table that is known to be small, such as one row per model."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_rows(
    df: DataFrame, order: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows of a table of any size, ranked from 1. Each task emits only its local top `n`."""
    return rank_small_table(df.orderBy(*order).limit(n), order, rank_col)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. Spark limits groups to `n` rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def min_max_scale_by_group(
    df: DataFrame, by: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Add min-max scaled columns, treating null as 0. `columns` maps output names to source names.

    Each group is one window partition, so use this on aggregated data, such as one row per customer and category.
    """
    group_window = Window.partitionBy(*by)

    def scale_column(source: str) -> Column:
        value = null_to_zero(source)
        return min_max_scale(
            value, F.min(value).over(group_window), F.max(value).over(group_window)
        )

    return df.withColumns(
        {name: scale_column(source) for name, source in columns.items()}
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
    slice_key: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add an inclusive cumulative sum `running_<name>` and a group total `total_<name>` for each of `values`.

    The ordered rows are split into slices. Each slice is summed independently and then offset by
    the total of the preceding slices, so a group may be as large as the table. `slice_key` must be
    non-decreasing along `order`; if omitted, evenly sized slices are created by range
    partitioning. `order` must have no ties within a group, and the `by` columns must not be null.
    If `partitions` is given, the slices are hash-partitioned into exactly that many partitions.
    """
    if slice_key is None:
        # Range bounds are sampled, so materialize the slice IDs to keep them consistent across both uses.
        sliced_df = materialize(
            df.repartitionByRange(*by, *order).withColumn(
                _SLICE_COLUMN, spark_partition_id()
            )
        )
    else:
        sliced_df = df.withColumn(_SLICE_COLUMN, slice_key)

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_sums = sliced_df.groupBy(*by, _SLICE_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = slice_sums.select(
        *by,
        _SLICE_COLUMN,
        *(
            null_to_zero(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in values),
    )

    running_window = (
        Window.partitionBy(*by, _SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": col(f"running_{name}") + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    joined_df = sliced_df.join(broadcast_if_small(offsets), [*by, _SLICE_COLUMN])
    if partitions:
        joined_df = joined_df.repartition(partitions, *by, _SLICE_COLUMN)
    return joined_df.withColumns(running_sums).drop(_SLICE_COLUMN)


def with_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    slice_key: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add each row's 0-based `position` within its group and the `group_size`, using `running_totals`."""
    counted_df = running_totals(df, by, order, {"rows": lit(1)}, slice_key, partitions)
    return counted_df.withColumns(
        {"position": col("running_rows") - 1, "group_size": col("total_rows")}
    ).drop("running_rows", "total_rows")
