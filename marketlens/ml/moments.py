"""Compute means and covariances of feature vectors in a single pass over the data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marketlens.ml.batches import RowAggregator


@dataclass(frozen=True)
class Moments:
    """The row count, mean and population covariance of a set of variables."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of_products(cls, gram_matrix: np.ndarray) -> Moments:
        """Compute moments from the Gram matrix returned by `products`, summed over all rows."""
        count = gram_matrix[0, 0]
        mean = gram_matrix[0, 1:] / count
        return cls(int(count), mean, gram_matrix[1:, 1:] / count - np.outer(mean, mean))

    @property
    def variance(self) -> np.ndarray:
        return np.diag(self.covariance)

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant variables, allowing for floating-point error."""
        return self.variance > 1e-12 * self.mean**2


def feature_moments(examples: DataFrame, *columns: str) -> Moments:
    """Compute the moments of the features, followed by any additional numeric `columns`."""
    return Moments.of_products(RowAggregator(examples, *columns)(products))


def products(features: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the columns `[1, features, *others]`."""
    design = np.column_stack([np.ones(len(features)), features, *others])
    return design.T @ design
