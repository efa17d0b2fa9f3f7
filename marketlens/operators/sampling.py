"""Deterministic sampling, train/test splits and cross-validation folds.

Rows are ordered by a hash of their key, so results depend only on the keys and the seed,
not on input order, partitioning, cluster size or task retries.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, floor, lit, struct, when, xxhash64

from marketlens.defaults import NUM_FOLDS, SEED, TEST_FRACTION
from marketlens.operators.ranking import with_row_numbers
from marketlens.runtime import shuffle_partitions

# Slices are hash-partitioned, so many are needed per partition to avoid skew.
SLICES_PER_PARTITION = 64


def uniform_hash(key: str, seed: int = SEED) -> Column:
    """Hash each key to a uniform pseudo-random number between 0 and 1."""
    return xxhash64(lit(seed).cast("bigint"), key) / 2.0**64 + 0.5


def bottom_k_sample(
    rows: DataFrame, hash_value: Column, key: str, size: int, row_count: int
) -> DataFrame:
    """Return the `size` rows with the lowest `hash_value`, which must be a `uniform_hash` or bounded above by one.

    Sorting alone would make every task send `size` rows to a single task, so the input is prefiltered
    to about twice the sample size. The probability that too few rows remain is below 1e-40.
    """
    return (
        rows.filter(hash_value <= (2 * size + 200) / max(row_count, 1))
        .orderBy(hash_value, key)
        .limit(size)
    )


def uniform_sample(rows: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` rows without replacement, or return all rows if there are fewer."""
    return bottom_k_sample(rows, uniform_hash(key, seed), key, size, rows.count())


def assign_folds(
    rows: DataFrame,
    key: str,
    stratify: str | None = None,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based `fold` column. Fold sizes differ by at most one, overall and within each class of `stratify`.

    If `partitions` is given, each row is assigned to the same partition on any cluster.
    """
    _validate_num_folds(folds)
    fold = (col("position") % folds).cast("int")
    return (
        _with_stratified_position(rows, key, stratify, seed, partitions)
        .withColumn("fold", fold)
        .drop("position")
    )


def train_test_split(
    rows: DataFrame,
    key: str,
    stratify: str | None = None,
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Add `subset` ('train' or 'test') and, for training rows, a `fold` as in `assign_folds`.

    The test set has exactly ceil(`test_share` * row count) rows. They are sampled at regular intervals
    from the shuffled classes, so class proportions are preserved to within one row.
    """
    _validate_num_folds(folds)
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
    fraction = Fraction(test_share).limit_denominator(10_000)

    def count_test_rows_before(index: Column) -> Column:
        return call_function(
            "div",
            index * fraction.numerator + (fraction.denominator - 1),
            lit(fraction.denominator),
        )

    position = col("position")
    preceding_test_count = count_test_rows_before(position)
    is_test = count_test_rows_before(position + 1) > preceding_test_count
    split_cols = {
        "subset": when(is_test, "test").otherwise("train"),
        "fold": when(~is_test, (position - preceding_test_count) % folds).cast("int"),
    }
    return (
        _with_stratified_position(rows, key, stratify, seed, partitions)
        .withColumns(split_cols)
        .drop("position")
    )


def _validate_num_folds(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"At least two folds are needed, not {folds}.")


def _with_stratified_position(
    rows: DataFrame, key: str, stratify: str | None, seed: int, partitions: int | None
) -> DataFrame:
    """Add each row's global `position`, ordering by class and then pseudo-randomly within each class."""
    hash_value = uniform_hash(key, seed)
    stratify_cols = [stratify] if stratify else []
    # Hashes are uniform, so equal-width ranges split each class into evenly sized slices, several per task.
    slices_per_class = (
        SLICES_PER_PARTITION * partitions
        if partitions
        else 4 * shuffle_partitions(rows.sparkSession)
    )
    slice_key = struct(
        *stratify_cols, floor(hash_value * slices_per_class).alias("range")
    )
    return with_row_numbers(rows, [], [hash_value, key], slice_key, partitions).drop(
        "group_size"
    )
