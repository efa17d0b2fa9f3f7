"""Histograms and kernel density estimates, returned as DataFrames for plotting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    struct,
    when,
)

from marketlens.functions.numbers import TOLERANCE, null_to_zero
from marketlens.runtime import broadcast_if_small, create_local_df

# At 12 bandwidths, the kernel is below 1e-31 of its peak and cannot affect a reported density.
KERNEL_CUTOFF = 12


def histogram(
    df: DataFrame, column: str, bins: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's non-null values in equal-width bins between the group's minimum and maximum.

    A value on an inner edge belongs to the upper bin, and the maximum belongs to the last bin. The
    range of a constant group is padded by 0.5 on each side. Empty bins are included. `bins` may be an
    expression over the `by` columns. The result has the `by` columns, `bin`, `lower_edge`,
    `upper_edge`, `row_count` and the group's `value_count`. The input is scanned twice.
    """
    group_key = struct(*by, lit(bins).alias("bins")).alias("group")
    values = df.select(group_key, col(column).cast("double").alias("value"))
    values = values.filter(col("value").isNotNull())
    bin_count = col("group.bins")
    start = col("start")
    width = col("width")

    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    bin_specs = broadcast_if_small(
        values.groupBy("group").agg(
            (min_value - padding).alias("start"),
            ((max_value - min_value + 2 * padding) / bin_count).alias("width"),
            F.count("*").alias("value_count"),
        )
    )

    # The tolerance keeps values on a bin edge in the upper bin despite floating-point error.
    bin_index = least(
        floor((col("value") - start) / width + TOLERANCE / 2), bin_count - 1
    ).cast("int")
    binned_df = values.join(bin_specs, "group").select(
        *bin_specs.columns, bin_index.alias("bin"), lit(1).alias("hit")
    )
    all_bins = bin_specs.select(
        "*", explode(sequence(lit(0), bin_count - 1)).alias("bin"), lit(0).alias("hit")
    )
    counts = (
        binned_df.unionByName(all_bins)
        .groupBy(*bin_specs.columns, "bin")
        .agg(F.sum("hit").alias("row_count"))
    )
    return counts.select(
        *(f"group.{name}" for name in by),
        "bin",
        (start + col("bin") * width).alias("lower_edge"),
        (start + (col("bin") + 1) * width).alias("upper_edge"),
        "row_count",
        "value_count",
    )


def kernel_density(df: DataFrame, column: str, num_points: int = 200) -> DataFrame:
    """Estimate a column's Gaussian kernel density at evenly spaced points from its minimum to its maximum.

    The bandwidth follows Scott's rule. The result is empty if there are fewer than two distinct
    values. The input is scanned twice.
    """
    spark = df.sparkSession
    value = col(column)
    count, stddev, min_value, max_value = df.agg(
        F.count(value), stddev_samp(value), F.min(value), F.max(value)
    ).first()
    if min_value == max_value:
        return create_local_df(
            spark, [], f"point int, {column} double, bandwidth double, density double"
        )
    bandwidth = stddev * count**-0.2
    step = (max_value - min_value) / (num_points - 1)
    grid_value = min_value + col("point") * step

    nearest_point = rint((value - min_value) / step).cast("int")
    radius = math.ceil(KERNEL_CUTOFF * bandwidth / step) + 1
    support_points = sequence(
        greatest(nearest_point - radius, lit(0)),
        least(nearest_point + radius, lit(num_points - 1)),
    )
    kernel = exp(-0.5 * F.pow((grid_value - value) / bandwidth, 2))
    kernel_sums = (
        df.filter(value.isNotNull())
        .select(value, explode(support_points).alias("point"))
        .groupBy("point")
        .agg(F.sum(kernel).alias("kernels"))
    )

    grid = spark.range(num_points, numPartitions=1).select(
        col("id").cast("int").alias("point")
    )
    density = null_to_zero("kernels") / (count * bandwidth * math.sqrt(2 * math.pi))
    return grid.join(kernel_sums, "point", "left").select(
        "point",
        grid_value.alias(column),
        lit(bandwidth).alias("bandwidth"),
        when(density < TOLERANCE, 0.0).otherwise(density).alias("density"),
    )
