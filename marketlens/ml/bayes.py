"""Gaussian naive Bayes for binary classification."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, transform

from marketlens.functions.vectors import array_sum, sigmoid
from marketlens.ml.stages import DataclassModel, DataclassEstimator, with_score


@dataclass(eq=False)
class GaussianNaiveBayes(DataclassEstimator):
    """Models each feature as an independent normal variable within each class.

    Every variance is increased by `smoothing` times the largest feature variance. Spark's built-in
    `NaiveBayes` cannot be used here: it reindexes the classes when one is missing, and its variance
    for a constant feature is floating-point noise that can outweigh such a small smoothing term.
    """

    smoothing: float = 1e-9

    def _fit(self, dataset: DataFrame) -> GaussianNaiveBayesModel:
        summary = Summarizer.metrics("count", "mean", "variance").summary(
            col("features")
        )
        stats_by_label = dict(dataset.groupBy("label").agg(summary).take(3))
        if not stats_by_label or not set(stats_by_label) <= {0, 1}:
            raise ValueError("Naive Bayes needs rows labelled 0 or 1.")

        # A missing class falls back to the other class's statistics; its zero prior determines every score.
        class_stats = [
            stats_by_label.get(label) or stats_by_label[1 - label] for label in (0, 1)
        ]
        counts = np.array(
            [
                stats_by_label[label]["count"] if label in stats_by_label else 0
                for label in (0, 1)
            ]
        )
        priors = counts / counts.sum()
        means = np.array([stats["mean"].toArray() for stats in class_stats])
        variances = np.array(
            [
                stats["variance"].toArray() * (1 - 1 / stats["count"])
                for stats in class_stats
            ]
        )
        total_variances = priors @ (variances + (means - priors @ means) ** 2)
        return GaussianNaiveBayesModel(
            priors, means, variances + self.smoothing * (total_variances.max() or 1.0)
        )


@dataclass(eq=False)
class GaussianNaiveBayesModel(DataclassModel):
    """A fitted model with one row of `means` and `variances` per class."""

    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.priors.all():
            return with_score(dataset, lit(float(self.priors[1])))
        offset = (
            math.log(self.priors[1] / self.priors[0])
            - np.log(self.variances[1] / self.variances[0]).sum() / 2
        )
        return with_score(
            dataset,
            sigmoid((self._deviation(0) - self._deviation(1)) / 2 + float(offset)),
        )

    def _deviation(self, label: int) -> Column:
        """Return the sum of the features' squared z-scores for a class."""
        means = lit(self.means[label])
        variances = lit(self.variances[label])
        return array_sum(
            transform(
                vector_to_array("features"),
                lambda x, i: (x - means[i]) ** 2 / variances[i],
            )
        )
