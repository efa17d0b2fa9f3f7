"""Partitioning and sampling of training examples."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from marketlens.operators.sampling import uniform_sample
from marketlens.runtime import materialize

MAX_ROWS_PER_PARTITION = 500_000


def repartition_deterministically(examples: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort examples by id, then materialize them.

    Rounding errors depend on row order, so this makes a seeded fit reproducible on any cluster.
    """
    return materialize(
        examples.repartition(
            estimate_num_partitions(row_count), "id"
        ).sortWithinPartitions("id")
    )


def estimate_num_partitions(row_count: int) -> int:
    """Choose a partition count. Fits make hundreds of passes, so small tables get few to limit task overhead."""
    if not row_count:
        raise ValueError("There are no rows to learn from.")
    return max(
        math.ceil(math.sqrt(row_count) / 25),
        math.ceil(row_count / MAX_ROWS_PER_PARTITION),
    )


def sample_features(examples: DataFrame, size: int, seed: int) -> np.ndarray:
    """Return the distinct feature vectors in a seeded sample of at most `size` examples."""
    sampled_rows = (
        uniform_sample(examples, "id", size, seed).select("features").collect()
    )
    if not sampled_rows:
        raise ValueError("There are no rows to learn from.")
    return np.unique([row.features.toArray() for row in sampled_rows], axis=0)
