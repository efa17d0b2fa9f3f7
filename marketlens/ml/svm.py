"""A linear support-vector classifier with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marketlens.defaults import NUM_FOLDS, SEED
from marketlens.functions.vectors import dot, sigmoid
from marketlens.ml.batches import RowAggregator, repeated_sums
from marketlens.ml.examples import estimate_num_partitions
from marketlens.ml.newton import (
    pad_penalty_for_intercept,
    sum_loss_terms,
    minimise,
    add_intercept,
)
from marketlens.ml.stages import DataclassModel, DataclassEstimator, with_score
from marketlens.operators.sampling import assign_folds

_TOLERANCE = 1e-6


@dataclass(eq=False)
class CalibratedLinearSVM(DataclassEstimator):
    """Linear SVM with squared hinge loss, calibrated by Platt scaling (Platt, 1999).

    For each stratified fold, a classifier is trained on the other folds and a sigmoid mapping margins
    to probabilities is fitted on the held-out fold. The model averages these probabilities. All
    folds are fitted in the same passes over the data.
    """

    cost: float = 1.0
    max_iterations: int = 2_000
    folds: int = NUM_FOLDS
    seed: int = SEED

    def _fit(self, dataset: DataFrame) -> CalibratedLinearSVMModel:
        examples = dataset.select("id", "features", "label")
        folds_df = assign_folds(
            examples,
            "id",
            "label",
            self.folds,
            self.seed,
            estimate_num_partitions(examples.count()),
        )
        with repeated_sums(
            folds_df.sortWithinPartitions("id"), "label", "fold"
        ) as aggregator:
            hyperplanes = self._separate(
                aggregator, width=examples.first().features.size
            )
            platt_params = self._calibrate(aggregator, hyperplanes)
        # The calibrated log odds are linear in the features, so merge the calibration into the weights.
        scaled_weights = hyperplanes * platt_params[:, :1]
        return CalibratedLinearSVMModel(
            scaled_weights[:, :-1], scaled_weights[:, -1] + platt_params[:, 1]
        )

    def _separate(self, aggregator: RowAggregator, width: int) -> np.ndarray:
        """Fit the SVMs and return one row of weights per held-out fold, with the intercept last."""
        cost = self.cost

        def squared_hinge_loss(
            held_out_fold: int, weights: np.ndarray, *batch: np.ndarray
        ) -> np.ndarray:
            features, labels, folds = batch
            signs = 2 * labels - 1
            slack = 1 - signs * (features @ weights[:-1] + weights[-1])
            active_mask = (folds != held_out_fold) & (slack > 0)
            design = add_intercept(features[active_mask])
            slack = slack[active_mask]
            gradient = -2 * cost * signs[active_mask] * slack
            return sum_loss_terms(
                design, cost * slack**2, gradient, np.full(len(gradient), 2 * cost)
            )

        initial_weights = np.zeros((self.folds, width + 1))
        return minimise(
            aggregator,
            squared_hinge_loss,
            initial_weights,
            pad_penalty_for_intercept(np.eye(width)),
            self.max_iterations,
            _TOLERANCE,
        )

    def _calibrate(
        self, aggregator: RowAggregator, hyperplanes: np.ndarray
    ) -> np.ndarray:
        """Fit the Platt scaling slope and offset that map margins to log odds for each fold."""
        num_folds = self.folds
        class_counts = aggregator(
            lambda _, labels, folds: np.eye(num_folds)[folds].T
            @ np.column_stack([1 - labels, labels])
        )
        # Smooth the targets away from 0 and 1 to keep the slope finite on separable data.
        targets = np.column_stack(
            [
                1 / (class_counts[:, 0] + 2),
                (class_counts[:, 1] + 1) / (class_counts[:, 1] + 2),
            ]
        )

        def log_loss(fold: int, params: np.ndarray, *batch: np.ndarray) -> np.ndarray:
            features, labels, folds = batch
            design = add_intercept(
                add_intercept(features[folds == fold]) @ hyperplanes[fold]
            )
            target = targets[fold, labels[folds == fold].astype(int)]
            log_odds = design @ params
            probability = np.exp(-np.logaddexp(0, -log_odds))
            loss = np.logaddexp(0, log_odds) - target * log_odds
            return sum_loss_terms(
                design, loss, probability - target, probability * (1 - probability)
            )

        initial_params = np.tile([1.0, 0.0], (self.folds, 1))
        return minimise(
            aggregator,
            log_loss,
            initial_params,
            np.zeros((2, 2)),
            self.max_iterations,
            _TOLERANCE,
        )


@dataclass(eq=False)
class CalibratedLinearSVMModel(DataclassModel):
    """Fitted SVM ensemble. One row of `weights` and one offset define each fold's calibrated log odds."""

    weights: np.ndarray
    offsets: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities = [
            sigmoid(dot("features", row) + float(offset))
            for row, offset in zip(self.weights, self.offsets)
        ]
        return with_score(dataset, sum(probabilities) / len(probabilities))
