"""Least squares and logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from marketlens.functions.vectors import dot
from marketlens.ml.moments import Moments, feature_moments
from marketlens.ml.stages import DataclassModel, DataclassEstimator

# A linear combination of standardised features is treated as constant if its variance is below this threshold.
COLLINEARITY_LIMIT = 1e-10


@dataclass(eq=False)
class PenalisedLogistic(DataclassEstimator):
    """L2-regularised logistic regression. Minimises `cost * sum(log loss) + ||w||^2 / 2`."""

    cost: float = 1.0
    max_iterations: int = 1_000

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        # Spark averages the loss instead of summing it, so divide the penalty by the row count.
        reg_param = 1 / (self.cost * dataset.count())
        estimator = LogisticRegression(
            regParam=reg_param, maxIter=self.max_iterations, standardization=False
        )
        # Clear the metadata: if it declares two classes but only class 0 is present, Spark always predicts class 1.
        return estimator.fit(dataset.withMetadata("label", {}))


@dataclass(eq=False)
class LeastSquares(DataclassEstimator):
    """Ordinary least squares with an intercept, fitted in a single pass over the data.

    Rare categories often make one-hot features collinear. Spark's `LinearRegression` then falls back to an
    iterative solver and stops at an arbitrary solution; this estimator returns the minimum-norm solution.
    """

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return self.solve(feature_moments(dataset, "label"))

    @staticmethod
    def solve(moments: Moments) -> LinearModel:
        """Fit a model from the joint moments of the features and the label, which must be the last variable."""
        non_constant = np.flatnonzero(moments.varies[:-1])
        coefs = np.zeros(len(moments.mean) - 1)
        coefs[non_constant] = _solve_min_norm(
            moments.covariance[np.ix_(non_constant, non_constant)],
            moments.covariance[non_constant, -1],
        )
        return LinearModel(coefs, float(moments.mean[-1] - moments.mean[:-1] @ coefs))


@dataclass(eq=False)
class LinearModel(DataclassModel):
    coefficients: np.ndarray
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction", dot("features", self.coefficients) + self.intercept
        )


def _solve_min_norm(
    covariance: np.ndarray, target_covariance: np.ndarray
) -> np.ndarray:
    """Solve the normal equations. Rank is based on correlations so rare one-hot features are not mistaken for noise."""
    std = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(std, std))
    eigenvectors = eigenvectors / std[:, None]
    in_null_space = eigenvalues < COLLINEARITY_LIMIT
    components = eigenvectors[:, ~in_null_space]
    null_basis = np.linalg.qr(eigenvectors[:, in_null_space]).Q
    solution = components @ (
        components.T @ target_covariance / eigenvalues[~in_null_space]
    )
    return solution - null_basis @ (null_basis.T @ solution)
