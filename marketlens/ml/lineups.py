"""Default candidate models for each workload. Any mapping of names to estimators can be used instead."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from marketlens.defaults import SEED
from marketlens.ml.bayes import GaussianNaiveBayes
from marketlens.ml.knn import NeighbourMean, NeighbourVote
from marketlens.ml.linear import LeastSquares, PenalisedLogistic
from marketlens.ml.stages import DataclassModel
from marketlens.ml.svm import CalibratedLinearSVM
from marketlens.ml.svr import NUM_LANDMARKS, KernelSVR
from marketlens.ml.trees import Boosting, Forest

EstimatorMap = Mapping[str, Estimator]

# Adding two levels more than doubles training time and memory, and improves held-out error by only about 1%.
CHURN_FOREST_DEPTH = 12
DELIVERY_FOREST_DEPTH = 8
LEARNING_RATE = 0.1

_BOOSTING = {"maxIter": 100, "maxDepth": 3}


def build_classifiers(
    seed: int = SEED, forest_depth: int = CHURN_FOREST_DEPTH
) -> dict[str, Estimator]:
    """Build the seven churn classifiers."""
    forest = Forest(
        forest_depth,
        maxBins=64,
        classify=True,
        seed=seed,
        numTrees=100,
        sqrtFeatures=True,
    )
    boosting = Boosting(
        **_BOOSTING, stepSize=LEARNING_RATE, maxBins=128, classify=True, seed=seed
    )
    return {
        "LogisticRegression": PenalisedLogistic(),
        "DecisionTree": Pipeline(
            stages=[Forest(maxDepth=30, maxBins=256, classify=True, seed=seed)]
        ),
        "RandomForest": Pipeline(stages=[forest]),
        "GradientBoosting": Pipeline(stages=[boosting]),
        "SVM": CalibratedLinearSVM(seed=seed),
        "KNN": NeighbourVote(seed=seed),
        "NaiveBayes": GaussianNaiveBayes(),
    }


def build_regressors(
    seed: int = SEED,
    forest_depth: int = DELIVERY_FOREST_DEPTH,
    landmarks: int = NUM_LANDMARKS,
) -> dict[str, Estimator]:
    """Build the five delivery regressors. Each extra level of forest depth doubles the histogram data shuffled."""
    forest = Forest(forest_depth, seed=seed, numTrees=200)
    # Halve the step size: each tree is fitted to the gradient of the squared error, which is twice the residual.
    boosting = Boosting(**_BOOSTING, stepSize=LEARNING_RATE / 2, seed=seed)
    return {
        "LinearRegression": LeastSquares(),
        "RandomForestRegressor": Pipeline(stages=[forest]),
        "GradientBoostingRegressor": Pipeline(stages=[boosting]),
        "SVR": KernelSVR(landmarks=landmarks, seed=seed),
        "KNNRegressor": NeighbourMean(seed=seed),
    }


def get_estimator(estimators: EstimatorMap, name: str) -> Estimator:
    if name not in estimators:
        raise ValueError(
            f"Unknown model {name!r}; choose one of: {', '.join(estimators)}"
        )
    return estimators[name]


@dataclass(eq=False)
class SinglePrecision(DataclassModel):
    """Rounds features to float32 before a `pyspark.ml` tree model. Saved pipelines reference this class by name.

    This removes floating-point differences caused by summation order, which could otherwise shift
    a tree's candidate thresholds between runs.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "features", array_to_vector(vector_to_array("features", "float32"))
        )
