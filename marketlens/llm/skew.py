"""Salted joins and blocked pairwise comparisons for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketlens.llm.arrays import coalesce_batches, iter_sorted_groups
from marketlens.llm.scratch import ScratchStorage, keep
from marketlens.runtime import fits_broadcast, repartition_by_keys

ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 10_000

TileFunction = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]
]


def salted_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a materialised table with one row per group and the group's row count in `size`.

    The largest groups are salted by hashing the `salt_by` column of `rows`. Only their keys are
    broadcast, and any group beyond `MAX_SALTED_KEYS` holds less than 1/10,000 of the rows.
    """
    hot_keys = broadcast(
        groups.filter(col(size) > ROWS_PER_SALT)
        .orderBy(desc(size), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, ceil(col(size) / ROWS_PER_SALT).alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    left = rows.join(hot_keys, list(keys), "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    right = groups.join(hot_keys, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join `rows`, whose `key` must be non-null, to a narrow, materialised lookup table with unique keys.

    A small lookup table is broadcast. Otherwise keys are counted in `rows`, so that hot keys are
    salted by the `salt_by` column even if they are missing from the lookup table.
    """
    if fits_broadcast(lookup.count()):
        return rows.join(broadcast(lookup), key, "left")
    materialised = keep(rows)
    key_counts = keep(
        materialised.groupBy(key)
        .agg(count("*").alias("_load"))
        .join(lookup, key, "left")
    )
    return salted_join_groups(materialised, key_counts, [key], "_load", salt_by).drop(
        "_load"
    )


def mark_most_common_label(
    members: DataFrame,
    cell_keys: Sequence[str],
    label: str,
    id_column: str,
    scratch: ScratchStorage,
) -> DataFrame:
    """Add a `settled` flag to materialised `members`, true for rows with their cell's most common non-null `label`."""
    sort_key = when(col(label).isNotNull(), struct("count", label))
    label_counts = members.groupBy(*cell_keys, label).count()
    top_labels = scratch.keep(
        label_counts.groupBy(*cell_keys).agg(
            max_by(label, sort_key).alias("largest"), F.sum("count").alias("cell_rows")
        )
    )
    has_top_label = coalesce(col(label) == col("largest"), lit(False)).alias("settled")
    return salted_join_groups(
        members, top_labels, cell_keys, "cell_rows", id_column
    ).select(*members.columns, has_top_label)


def assign_blocks(
    members: DataFrame,
    cell_keys: Sequence[str],
    id_column: str,
    rows_per_block: Column,
    scratch: ScratchStorage,
) -> DataFrame:
    """Split each cell of materialised `members` into blocks of about `rows_per_block` rows for pairwise comparison.

    Rows flagged `settled` need no comparison with each other and go in the last blocks of their
    cell. Adds `block` and `partners`, the exclusive upper bound on the block numbers a row is
    compared with. Cells with nothing to compare are dropped.
    """
    cell_sizes = scratch.keep(
        members.groupBy(*cell_keys)
        .agg(count("*").alias("cell_rows"), count_if("settled").alias("settled_rows"))
        .filter((col("cell_rows") > 1) & (col("cell_rows") > col("settled_rows")))
    )
    unsettled_blocks = ceil((col("cell_rows") - col("settled_rows")) / rows_per_block)
    settled_blocks = ceil(col("settled_rows") / rows_per_block)
    id_hash = xxhash64(id_column)
    block = when(
        col("settled"), unsettled_blocks + pmod(id_hash, settled_blocks)
    ).otherwise(pmod(id_hash, unsettled_blocks))
    num_partners = unsettled_blocks + when(col("settled"), 0).otherwise(settled_blocks)
    return salted_join_groups(
        members, cell_sizes, cell_keys, "cell_rows", id_column
    ).select(
        *members.drop("settled").columns,
        block.alias("block"),
        num_partners.alias("partners"),
    )


def map_tiles(
    blocks: DataFrame, cell_keys: Sequence[str], compare: TileFunction, schema: str
) -> DataFrame:
    """Apply `compare` to every tile: a block paired with itself or with one of its partner blocks.

    `compare` receives the tile's rows and the row indices of the left and right blocks. When a
    block is paired with itself, both sides are the same array object.
    """
    tile_keys = [*cell_keys, "low", "high"]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_sorted_groups(batches, tile_keys):
            low = rows["low"][0].as_py()
            high = rows["high"][0].as_py()
            is_low = rows["block"].to_numpy() == low
            left = np.flatnonzero(is_low)
            right = left if low == high else np.flatnonzero(~is_low)
            if len(left) and len(right):
                yield from compare(rows, left, right)

    replicated = (
        blocks.withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "partners")
    )
    sorted_tiles = repartition_by_keys(replicated, *tile_keys).sortWithinPartitions(
        *tile_keys
    )
    return sorted_tiles.mapInArrow(
        lambda batches: coalesce_batches(compare_tiles(batches), 4_096), schema
    )
