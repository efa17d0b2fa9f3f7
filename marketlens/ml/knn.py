"""K-nearest-neighbour classification and regression using exact search."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when

from marketlens.functions.numbers import rounded_sort_key
from marketlens.ml.neighbour_search import NeighbourIndex, NeighbourIndexModel
from marketlens.ml.stages import with_score


class NeighbourPredictor(NeighbourIndexModel):
    """Base class for models that aggregate an example's neighbours into a prediction."""

    def transform_without_each_fold(
        self, dataset: DataFrame, num_folds: int
    ) -> DataFrame:
        """Predict each row once per `left_out` fold, as if fitted without that fold, using a single search."""
        return dataset.join(
            self._estimates(
                self.search_without_each_fold(dataset, num_folds), "id", "left_out"
            ),
            "id",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.join(self._estimates(self.search(dataset), "id"), "id", "left")

    @abstractmethod
    def _estimates(self, neighbours: DataFrame, *keys: str) -> DataFrame:
        """Group the neighbours by `keys` and return one `prediction` per group."""


@dataclass(eq=False)
class NeighbourVote(NeighbourIndex):
    """KNN classifier that scores an example by the fraction of its `k` nearest neighbours in class 1."""

    k: int = 5

    def _fit(self, dataset: DataFrame) -> NeighbourVoteModel:
        return self._build(NeighbourVoteModel, dataset)


class NeighbourVoteModel(NeighbourPredictor):
    def _estimates(self, neighbours: DataFrame, *keys: str) -> DataFrame:
        return with_score(
            neighbours.groupBy(*keys).agg(avg("neighbour_label").alias("score")),
            col("score"),
        )


@dataclass(eq=False)
class NeighbourMean(NeighbourIndex):
    """KNN regressor that predicts the mean label of the `k` nearest neighbours, weighted by inverse distance.

    If any neighbours are at distance 0, only their labels are averaged.
    """

    k: int = 7

    def _fit(self, dataset: DataFrame) -> NeighbourMeanModel:
        return self._build(NeighbourMeanModel, dataset)


class NeighbourMeanModel(NeighbourPredictor):
    def _estimates(self, neighbours: DataFrame, *keys: str) -> DataFrame:
        label = col("neighbour_label")
        distance = col("distance")
        weight = try_divide(lit(1.0), distance)
        exact_match_mean = avg(when(rounded_sort_key(distance) == 0, label))
        prediction = coalesce(
            exact_match_mean, try_divide(F.sum(weight * label), F.sum(weight))
        )
        return neighbours.groupBy(*keys).agg(prediction.alias("prediction"))
