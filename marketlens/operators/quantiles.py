"""Exact quantiles for multiple columns, without sorting a column or collecting its values.

Spark's `percentile` and `median` build each column's full value distribution in one task. This module
first brackets each quantile with an approximate sketch. Each pass then counts values in equal-width
buckets across the bracket and narrows it to the bucket containing the target position. A pass returns
at most a few thousand rows per quantile regardless of table size, and one or two passes usually suffice.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

SKETCH_ACCURACY = 500
NUM_BUCKETS = 4_096


@dataclass(frozen=True)
class ColumnQuantiles:
    """A column's non-null and null counts, and one value per requested quantile (None if it has no values)."""

    value_count: int
    null_count: int
    values: list[float | None]


@dataclass(frozen=True)
class _Bracket:
    """A range of one column's values to bucket in the next pass."""

    column: str
    low: float
    high: float


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    num_buckets: int = NUM_BUCKETS,
) -> dict[str, ColumnQuantiles]:
    """Compute each quantile q by linear interpolation at position q(n - 1) of a column's n sorted values.

    Nulls are ignored. The input is scanned at least twice, so it should be materialized or cheap to scan.
    """
    if not columns:
        return {}
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    margin = 2 / SKETCH_ACCURACY
    quantile_bounds = [
        min(1.0, max(0.0, quantile + offset))
        for quantile in quantiles
        for offset in (-margin, margin)
    ]
    row_count, counts, sketches = numeric_df.agg(
        F.count("*"),
        array(*map(F.count, columns)),
        array(
            *(
                percentile_approx(name, quantile_bounds, SKETCH_ACCURACY)
                for name in columns
            )
        ),
    ).first()

    targets: dict[_Bracket, set[int]] = defaultdict(set)
    for name, count, sketch in zip(columns, counts, sketches):
        if count:
            for quantile, low, high in zip(quantiles, sketch[::2], sketch[1::2]):
                position = quantile * (count - 1)
                targets[_Bracket(name, low, high)].update(
                    (math.floor(position), math.ceil(position))
                )
    values_by_position = _find_values_at_positions(numeric_df, targets, num_buckets)

    def interpolate(name: str, position: float) -> float:
        lower = values_by_position[name, math.floor(position)]
        upper = values_by_position[name, math.ceil(position)]
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        name: ColumnQuantiles(
            count,
            row_count - count,
            [interpolate(name, q * (count - 1)) if count else None for q in quantiles],
        )
        for name, count in zip(columns, counts)
    }


def _find_values_at_positions(
    df: DataFrame, targets: dict[_Bracket, set[int]], num_buckets: int
) -> dict[tuple[str, int], float]:
    """Find each column's values at the target positions. A target outside its bracket only costs an extra pass."""
    values_by_position = {}
    while targets:
        next_targets: dict[_Bracket, set[int]] = defaultdict(set)
        for bracket, histogram in _count_buckets(
            df, list(targets), num_buckets
        ).items():
            for position in targets[bracket]:
                bucket, offset = _find_bucket_at_position(histogram, position)
                if offset == 0 or bucket.low == bucket.high:
                    values_by_position[bracket.column, position] = bucket.low
                elif offset == bucket.size - 1:
                    values_by_position[bracket.column, position] = bucket.high
                else:
                    next_targets[_Bracket(bracket.column, bucket.low, bucket.high)].add(
                        position
                    )
        targets = next_targets
    return values_by_position


def _count_buckets(
    df: DataFrame, brackets: list[_Bracket], num_buckets: int
) -> dict[_Bracket, list[Row]]:
    """Return the count, minimum and maximum of each bracket's non-empty buckets, in bucket order."""
    values = df.select(
        posexplode(array(*(bracket.column for bracket in brackets))).alias(
            "bracket", "value"
        )
    )
    low = lit([bracket.low for bracket in brackets])[col("bracket")]
    high = lit([bracket.high for bracket in brackets])[col("bracket")]
    bucket_stats = (
        values.filter(col("value").isNotNull())
        .groupBy(
            "bracket",
            _bucket_index(col("value"), low, high, num_buckets).alias("bucket"),
        )
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    histograms = defaultdict(list)
    for bucket in sorted(bucket_stats.collect()):
        histograms[brackets[bucket.bracket]].append(bucket)
    return histograms


def _bucket_index(value: Column, low: Column, high: Column, num_buckets: int) -> Column:
    """Return a value's bucket index. Each bound has its own bucket, so every pass narrows the bracket."""
    interior_index = floor(
        nanvl(try_divide(value - low, high - low), lit(0.0)) * num_buckets
    )
    return (
        when(value < low, -2)
        .when(value == low, -1)
        .when(value < high, interior_index)
        .when(value == high, num_buckets + 1)
        .otherwise(num_buckets + 2)
    )


def _find_bucket_at_position(histogram: list[Row], position: int) -> tuple[Row, int]:
    """Return the bucket containing `position` and the offset within that bucket."""
    for bucket in histogram:
        if position < bucket.size:
            return bucket, position
        position -= bucket.size
    raise RuntimeError("The table changed while its quantiles were being computed.")
