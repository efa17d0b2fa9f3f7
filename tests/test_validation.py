"""Tests for the scheduling of fitting and prediction across candidate models."""

from threading import Event

from pyspark.sql.functions import col

from marketlens.ml.knn import NeighbourMean
from marketlens.ml.linear import LeastSquares, LinearModel
from marketlens.ml.validation import (
    cross_validate_regressors,
    fit_and_predict,
    predict_all,
)
from tests.support import assert_same_rows, create_examples_df


def test_prediction_starts_while_other_models_are_still_fitting(spark, monkeypatch):
    transform_called = Event()
    original_transform = LinearModel._transform

    class BlockingLeastSquares(LeastSquares):
        def _fit(self, dataset):
            assert transform_called.wait(120)
            return super()._fit(dataset)

    monkeypatch.setattr(
        LinearModel,
        "_transform",
        lambda *args: transform_called.set() or original_transform(*args),
    )
    examples = create_examples_df(spark, [[0], [1], [3]], [1, 3, 8])
    models, predictions = fit_and_predict(
        {"slow": BlockingLeastSquares(), "quick": LeastSquares()}, examples, examples
    )
    assert list(models) == ["slow", "quick"]
    assert_same_rows(predictions, predict_all(models, examples))


def test_cross_validation_starts_with_one_knn_search_for_all_folds(spark, monkeypatch):
    fit_order = []

    def spy_on_fit(fit):
        return lambda learner, df: fit_order.append(type(learner)) or fit(learner, df)

    for learner_cls in LeastSquares, NeighbourMean:
        monkeypatch.setattr(learner_cls, "_fit", spy_on_fit(learner_cls._fit))
    monkeypatch.setattr("marketlens.runtime.MAX_CONCURRENT_ACTIONS", 1)
    train = create_examples_df(spark, [[0], [1], [3], [7]], [1, 3, 8, 9]).withColumn(
        "fold", (col("id") % 2).cast("int")
    )
    cross_validate_regressors(
        {"line": LeastSquares(), "neighbours": NeighbourMean()}, train, folds=2
    )
    assert fit_order == [NeighbourMean, LeastSquares, LeastSquares]
