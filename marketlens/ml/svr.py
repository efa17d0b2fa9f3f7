"""Support-vector regression with a Gaussian (RBF) kernel that scales linearly with the number of rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marketlens.defaults import SEED
from marketlens.ml.batches import map_features, repeated_sums, squared_norms
from marketlens.ml.examples import sample_features
from marketlens.ml.moments import feature_moments
from marketlens.ml.newton import pad_penalty_for_intercept, sum_loss_terms, minimise
from marketlens.ml.stages import DataclassModel, DataclassEstimator

NUM_LANDMARKS = 384

# Smoothing width at the loss's non-differentiable points, as a fraction of the target's standard deviation.
_SMOOTHING = 0.01


@dataclass(eq=False)
class KernelSVR(DataclassEstimator):
    """Kernel SVR that minimises `cost` times the epsilon-insensitive loss, plus half the squared kernel norm.

    This approximates the exact solution, which needs the full kernel matrix. The regression function
    is a weighted sum of kernels centred on a sample of `landmarks` rows (the Nystrom method; Williams
    and Seeger, 2001). The weights are fitted on all rows by iteratively reweighted least squares.
    Gamma is 1 / (number of features * variance of all feature values).
    """

    cost: float = 10.0
    epsilon: float = 0.1
    landmarks: int = NUM_LANDMARKS
    max_iterations: int = 500
    tolerance: float = 2e-4
    seed: int = SEED

    def _fit(self, dataset: DataFrame) -> KernelSVRModel:
        moments = feature_moments(dataset, "label")
        means = moments.mean[:-1]
        variances = moments.variance[:-1]
        pooled_variance = variances.mean() + means.var()
        gamma = (
            float(1 / (len(means) * pooled_variance)) if pooled_variance > 0 else 1.0
        )
        landmarks = sample_features(dataset, self.landmarks, self.seed)
        cost = self.cost
        margins = np.array([[-self.epsilon], [self.epsilon]])
        smoothing = _SMOOTHING * (
            np.sqrt(moments.variance[-1]) if moments.varies[-1] else 1.0
        )

        def epsilon_insensitive_loss(
            _: int, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
        ) -> np.ndarray:
            # Up to a constant, the loss is the mean of the residual's distances from -epsilon and +epsilon.
            design = _build_design_matrix(features, landmarks, gamma)
            offsets = design @ weights - labels - margins
            distances = np.hypot(offsets, smoothing)
            loss, gradient, curvature = cost * np.mean(
                [distances, offsets / distances, 1 / distances], axis=1
            )
            return sum_loss_terms(design, loss, gradient, curvature)

        initial_weights = np.append(np.zeros(len(landmarks)), moments.mean[-1])
        penalty = pad_penalty_for_intercept(
            _build_design_matrix(landmarks, landmarks, gamma)[:, :-1]
        )
        with repeated_sums(dataset, "label") as aggregator:
            (weights,) = minimise(
                aggregator,
                epsilon_insensitive_loss,
                initial_weights[None],
                penalty,
                self.max_iterations,
                self.tolerance,
            )
        return KernelSVRModel(landmarks, gamma, weights[:-1], float(weights[-1]))


@dataclass(eq=False)
class KernelSVRModel(DataclassModel):
    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        landmarks = self.landmarks
        gamma = self.gamma
        weights = np.append(self.weights, self.intercept)
        prediction = map_features(
            lambda features: _build_design_matrix(features, landmarks, gamma) @ weights
        )[0]
        return dataset.withColumn("prediction", prediction)


def _build_design_matrix(
    features: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    """Return the RBF kernel between each row and each landmark, followed by an intercept column of ones.

    A single matrix product computes all exponents, including a zero exponent for the intercept.
    """
    augmented_features = np.column_stack(
        [features, squared_norms(features), np.ones(len(features))]
    )
    factors = -gamma * np.column_stack(
        [-2 * landmarks, np.ones(len(landmarks)), squared_norms(landmarks)]
    )
    exponents = augmented_features @ np.pad(factors, ((0, 1), (0, 0))).T
    return np.exp(np.minimum(exponents, 0, out=exponents), out=exponents)
