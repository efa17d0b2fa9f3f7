"""Training, prediction and cross-validation for a set of named estimators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, get, lit, stddev_pop, when

from marketlens.defaults import NUM_FOLDS
from marketlens.ml.lineups import EstimatorMap
from marketlens.ml.neighbour_search import NeighbourIndex
from marketlens.operators import classification, regression
from marketlens.operators.ranking import rank_small_table
from marketlens.operators.reshape import union_with_label
from marketlens.runtime import (
    map_concurrently,
    materialize,
    shuffle_partitions,
    create_local_df,
)

MetricsFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def predict(model: Transformer, examples: DataFrame) -> DataFrame:
    """Add `prediction` and `score` columns. The score is the class 1 probability, else the margin, else null."""
    scored_df = model.transform(examples)
    per_class_columns = [
        name for name in ("probability", "rawPrediction") if name in scored_df.columns
    ]
    if "score" in scored_df.columns:
        score = col("score")
    elif per_class_columns:
        score = get(vector_to_array(per_class_columns[0]), 1)
    else:
        score = lit(None).cast("double")
    return scored_df.select(*examples.columns, score.alias("score"), "prediction")


def fit_all(estimators: EstimatorMap, train: DataFrame) -> dict[str, Transformer]:
    """Fit all estimators concurrently."""
    return map_concurrently(
        train.sparkSession, lambda name: estimators[name].copy().fit(train), estimators
    )


def predict_all(models: Mapping[str, Transformer], examples: DataFrame) -> DataFrame:
    """Return the materialized predictions of all models, labelled by `model` and without the features."""

    def predict_one(name: str) -> DataFrame:
        return predict(models[name], examples).drop("features")

    return materialize(
        union_with_label(
            map_concurrently(examples.sparkSession, predict_one, models), "model"
        )
    )


def fit_and_predict(
    estimators: EstimatorMap, train: DataFrame, examples: DataFrame
) -> tuple[dict[str, Transformer], DataFrame]:
    """Return the results of `fit_all` and `predict_all`, applying each model as soon as it is fitted.

    This lets a nearest-neighbour search use the cores left idle by the many short passes of other fits.
    """

    def fit_and_predict_one(name: str) -> tuple[Transformer, DataFrame]:
        model = estimators[name].copy().fit(train)
        return model, materialize(predict(model, examples).drop("features"))

    models, predictions = zip(
        *map_concurrently(train.sparkSession, fit_and_predict_one, estimators).values()
    )
    combined_df = union_with_label(dict(zip(estimators, predictions)), "model")
    return dict(zip(estimators, models)), materialize(
        combined_df.coalesce(shuffle_partitions(train.sparkSession))
    )


def cross_validate_classifiers(
    estimators: EstimatorMap, train: DataFrame, folds: int = NUM_FOLDS
) -> DataFrame:
    """Cross-validate classifiers on accuracy, precision, recall and F1, and check for overfitting."""
    results = cross_validate(
        estimators,
        train,
        folds,
        classification.classification_metrics,
        classification.METRICS,
    )
    return classification.with_overfit_verdict(
        results.drop("train_precision_mean", "train_recall_mean")
    )


def cross_validate_regressors(
    estimators: EstimatorMap, train: DataFrame, folds: int = NUM_FOLDS
) -> DataFrame:
    """Cross-validate regressors on MAE, RMSE and R-squared, and rank them by held-out RMSE."""
    results = cross_validate(
        estimators, train, folds, regression.regression_metrics, regression.METRICS
    )
    return rank_small_table(results, ["cv_rmse_mean", "model"]).select(
        "model", "rank", *results.columns[1:]
    )


def cross_validate(
    estimators: EstimatorMap,
    train: DataFrame,
    folds: int,
    metrics_fn: MetricsFn,
    metrics: Sequence[str],
) -> DataFrame:
    """Run k-fold cross-validation using the `fold` column of `train`, evaluating held-out and training rows.

    Returns one row per model with `train_rows` and these aggregates across folds: `cv_<metric>_mean`,
    `cv_<metric>_std` (population standard deviation) and `train_<metric>_mean`. Nearest-neighbour
    models evaluate all folds with a single search.
    """

    def run_trial(model_and_fold: tuple[str, int | None]) -> list[tuple]:
        name, fold = model_and_fold
        if fold is None:
            predictions = (
                estimators[name]
                .copy()
                .fit(train)
                .transform_without_each_fold(train, folds)
            )
        else:
            model = estimators[name].copy().fit(train.filter(col("fold") != fold))
            predictions = predict(model, train).withColumn("left_out", lit(fold))
        metrics_df = metrics_fn(
            predictions.withColumn("held_out", expr("fold = left_out")),
            ["left_out", "held_out"],
        )
        return [
            (name, *row) for row in metrics_df.select("held_out", *metrics).collect()
        ]

    spark = train.sparkSession
    train_rows = train.count()
    if train_rows < folds:
        raise ValueError(f"{train_rows} training rows are too few for {folds} folds.")
    # Neighbour searches cover all folds and take the longest, so schedule them first.
    neighbour_trials = [
        (name, None)
        for name, model in estimators.items()
        if isinstance(model, NeighbourIndex)
    ]
    fold_trials = [
        (name, fold)
        for name in estimators
        if (name, None) not in neighbour_trials
        for fold in range(folds)
    ]
    trial_results = map_concurrently(
        spark, run_trial, neighbour_trials + fold_trials
    ).values()
    schema = ", ".join(
        [
            "model string",
            "held_out boolean",
            *(f"{metric} double" for metric in metrics),
        ]
    )
    aggregates = [lit(train_rows).cast("bigint").alias("train_rows")]
    for metric in metrics:
        cv_metric = when(col("held_out"), col(metric))
        aggregates += [
            avg(cv_metric).alias(f"cv_{metric}_mean"),
            stddev_pop(cv_metric).alias(f"cv_{metric}_std"),
        ]
    aggregates += [
        avg(when(~col("held_out"), col(metric))).alias(f"train_{metric}_mean")
        for metric in metrics
    ]
    return (
        create_local_df(spark, [row for rows in trial_results for row in rows], schema)
        .groupBy("model")
        .agg(*aggregates)
    )
