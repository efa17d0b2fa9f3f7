"""Arithmetic on feature vectors, for scoring fitted models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    lit,
    transform,
    unwrap_udt,
    zip_with,
)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def dot(vector: Column | str, weights: np.ndarray | Column) -> Column:
    """Compute the dot product of a vector column and a weight array, skipping a sparse vector's implicit zeros."""
    vector_struct = unwrap_udt(vector)
    weights_col = lit(weights)
    # A dense vector has no indices, so all weights apply to it.
    active_weights = coalesce(
        transform(vector_struct["indices"], lambda index: weights_col[index]),
        weights_col,
    )
    return array_sum(
        zip_with(
            vector_struct["values"],
            active_weights,
            lambda value, weight: value * weight,
        )
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability. Extreme inputs saturate at exactly 0 or 1 instead of producing NaN."""
    return 1 / (1 + exp(-log_odds))
