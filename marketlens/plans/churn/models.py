"""Train, compare and explain churn classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit

from marketlens.ml.experiment import Experiment, Split
from marketlens.ml.explain import feature_importance
from marketlens.ml.lineups import (
    CHURN_FOREST_DEPTH,
    EstimatorMap,
    get_estimator,
    build_classifiers,
)
from marketlens.ml.pca import PrincipalComponents
from marketlens.ml.validation import (
    cross_validate_classifiers,
    fit_all,
    fit_and_predict,
    predict,
)
from marketlens.operators.classification import METRICS, roc_area, scorecard
from marketlens.operators.customers import CUSTOMER
from marketlens.plans.churn.datasets import load_encoded_customers
from marketlens.runtime import run_concurrently, materialize
from marketlens.sources.results import ResultStore

EXPLAINABLE_MODELS = (
    "LogisticRegression",
    "DecisionTree",
    "RandomForest",
    "GradientBoosting",
)
PCA_EXPLAINED_VARIANCE = 0.95


def fit_and_predict_test_set(
    estimators: EstimatorMap, experiment: Experiment
) -> DataFrame:
    """Fit each estimator on the training set and return its test set predictions."""
    return fit_and_predict(estimators, experiment.train, experiment.test)[1]


def classifier_leaderboard(predictions: DataFrame, experiment: Experiment) -> DataFrame:
    """Return each model's test metrics and ROC AUC, ranked by F1."""
    metrics = scorecard(predictions).join(roc_area(predictions), "model")
    return materialize(
        metrics.select("model", "rank", *experiment.sizes(), *METRICS, "auc")
    )


def apply_pca(
    experiment: Experiment, feature_names: list[str]
) -> tuple[Experiment, int]:
    """Return the experiment with PCA-reduced features, and the number of components.

    The number of components is chosen to reach `PCA_EXPLAINED_VARIANCE` on the full dataset. The
    components themselves are fitted on the training set only.
    """
    pca = PrincipalComponents(feature_names)
    num_components = pca.fit(experiment.examples).components_for(PCA_EXPLAINED_VARIANCE)
    return (
        Experiment(
            materialize(
                pca.fit(experiment.train)
                .leading(num_components)
                .transform(experiment.examples)
            )
        ),
        num_components,
    )


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    split: Split = Split(),
    **hyperparams: int,
) -> DataFrame:
    """Fit the named classifier on the training set and score every customer."""
    estimator = get_estimator(build_classifiers(split.seed, **hyperparams), model_name)
    experiment = load_encoded_customers(spark, data_dir).experiment(split)
    return _select_customer_scores(
        predict(estimator.fit(experiment.train), experiment.examples)
    )


def churn_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with regularised logistic regression."""
    return churn_scores(spark, data_dir, "LogisticRegression")


def churn_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with a fully grown decision tree."""
    return churn_scores(spark, data_dir, "DecisionTree")


def churn_random_forest(
    spark: SparkSession, data_dir: str, forest_depth: int = CHURN_FOREST_DEPTH
) -> DataFrame:
    """Predict each customer's churn probability with a random forest of 100 trees."""
    return churn_scores(spark, data_dir, "RandomForest", forest_depth=forest_depth)


def churn_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with 100 gradient-boosted trees."""
    return churn_scores(spark, data_dir, "GradientBoosting")


def churn_calibrated_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with a calibrated linear SVM."""
    return churn_scores(spark, data_dir, "SVM")


def churn_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with Gaussian naive Bayes."""
    return churn_scores(spark, data_dir, "NaiveBayes")


def churn_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test customers with k-nearest neighbours (k=5). Training customers get null scores."""
    experiment = load_encoded_customers(spark, data_dir).experiment(Split())
    predictions = predict(
        build_classifiers()["KNN"].fit(experiment.train), experiment.test
    )
    return _select_customer_scores(
        predictions.unionByName(experiment.train, allowMissingColumns=True)
    )


def churn_cross_validation(
    spark: SparkSession,
    data_dir: str,
    estimators: EstimatorMap | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Cross-validate `estimators` (default: all seven classifiers) on the training set and flag overfitting."""
    experiment = load_encoded_customers(spark, data_dir).experiment(split)
    return cross_validate_classifiers(
        estimators or build_classifiers(split.seed), experiment.train, split.folds
    )


def churn_feature_importance(
    spark: SparkSession, data_dir: str, n: int = 15
) -> DataFrame:
    """Return the top `n` features by importance for each classifier in `EXPLAINABLE_MODELS`."""
    encoded = load_encoded_customers(spark, data_dir)
    estimators = {
        name: estimator
        for name, estimator in build_classifiers().items()
        if name in EXPLAINABLE_MODELS
    }
    return feature_importance(
        spark,
        fit_all(estimators, encoded.experiment(Split()).train),
        encoded.feature_names,
        n,
    )


def churn_pca_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    estimators: EstimatorMap | None = None,
) -> DataFrame:
    """Compare each classifier's test F1 with and without PCA. Writes `churn_metrics_pca`."""
    estimators = estimators or build_classifiers()
    encoded = load_encoded_customers(spark, data_dir)
    experiment = encoded.experiment(Split())
    pca_experiment, num_components = apply_pca(experiment, encoded.feature_names)
    baseline_metrics, pca_metrics = run_concurrently(
        spark,
        lambda: scorecard(fit_and_predict_test_set(estimators, experiment)),
        lambda: scorecard(fit_and_predict_test_set(estimators, pca_experiment)),
    )
    ResultStore(spark, output_dir).write(
        "churn_metrics_pca", pca_metrics.select("model", *METRICS)
    )

    baseline_f1 = col("features.f1")
    pca_f1 = col("components.f1")
    return (
        baseline_metrics.alias("features")
        .join(pca_metrics.alias("components"), "model")
        .select(
            "model",
            lit(num_components).alias("components"),
            bround(baseline_f1, 4).alias("f1_without"),
            bround(pca_f1, 4).alias("f1_with"),
            bround(pca_f1 - baseline_f1, 4).alias("difference"),
        )
    )


def churn_without_recency(
    spark: SparkSession, data_dir: str, estimators: EstimatorMap | None = None
) -> DataFrame:
    """Return each classifier's test metrics without `recency_days`, which leaks the label."""
    encoded = load_encoded_customers(spark, data_dir, exclude=["recency_days"])
    experiment = encoded.experiment(Split())
    metrics = classifier_leaderboard(
        fit_and_predict_test_set(estimators or build_classifiers(), experiment),
        experiment,
    )
    return metrics.select(
        "model",
        lit(len(encoded.feature_names)).alias("features"),
        "test_rows",
        *METRICS,
        "auc",
    )


def _select_customer_scores(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        col("id").alias(CUSTOMER),
        "subset",
        col("label").cast("int").alias("churn"),
        "score",
        col("prediction").cast("int"),
    )
