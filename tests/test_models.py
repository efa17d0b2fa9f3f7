"""Test each model against its mathematical definition or by its error on held-out data."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC

from marketlens.ml.bayes import GaussianNaiveBayes
from marketlens.ml.encoding import MAX_LEVELS_CONF, FeatureEncoder, nominal_metadata
from marketlens.ml.knn import NeighbourMean, NeighbourVote
from marketlens.ml.linear import LeastSquares, PenalisedLogistic
from marketlens.ml.lineups import build_classifiers, build_regressors
from marketlens.ml.newton import NotConvergedWarning, sum_loss_terms
from marketlens.ml.svm import CalibratedLinearSVM
from marketlens.ml.svr import KernelSVR, _build_design_matrix
from marketlens.ml.validation import predict
from marketlens.operators.sampling import assign_folds
from tests.support import (
    assert_same_rows,
    create_examples_df,
    to_indexed_pandas,
    settings,
)

RNG = np.random.default_rng(5)
FEATURES = np.column_stack([RNG.normal(size=(400, 3)), RNG.random((400, 5)) < 0.05])
CLASSES = (FEATURES[:, 0] - FEATURES[:, 1] + RNG.logistic(size=400) > 0.5).astype(float)
TARGETS = FEATURES @ np.arange(8) + RNG.normal(size=400)


def collect_predictions(model, examples_df):
    return to_indexed_pandas(predict(model, examples_df).drop("features"), "id")


def test_least_squares_fit_on_single_row_predicts_its_label(spark):
    model = LeastSquares().fit(create_examples_df(spark, [[1, 2]], [9]))
    assert list(
        collect_predictions(model, create_examples_df(spark, [[5, 5]]))["prediction"]
    ) == [9]


def test_logistic_regression_minimises_penalised_loss(spark):
    examples_df = create_examples_df(spark, FEATURES, CLASSES)
    model = PenalisedLogistic().fit(examples_df)
    errors = collect_predictions(model, examples_df)["score"] - CLASSES
    np.testing.assert_allclose(
        errors @ FEATURES + list(model.coefficients), 0, atol=0.01
    )
    assert errors.sum() == pytest.approx(0, abs=0.01)


def test_svm_minimises_squared_hinge_loss_and_calibrates_scores(spark):
    examples_df = create_examples_df(spark, FEATURES, CLASSES)
    model = CalibratedLinearSVM().fit(examples_df)
    train_mask = (
        to_indexed_pandas(
            assign_folds(examples_df.drop("features"), "id", "label"), "id"
        )["fold"].to_numpy()
        != 0
    )

    design = np.column_stack([FEATURES, np.ones(400)])[train_mask]
    signs = 2 * CLASSES[train_mask] - 1
    weights = np.zeros(9)
    for _ in range(5_000):
        slack = np.maximum(0, 1 - signs * (design @ weights))
        weights -= 1e-3 * (np.append(weights[:-1], 0) - 2 * (signs * slack) @ design)
    direction = model.weights[0] / np.linalg.norm(model.weights[0])
    np.testing.assert_allclose(
        direction, weights[:-1] / np.linalg.norm(weights[:-1]), atol=1e-3
    )
    assert collect_predictions(model, examples_df)["score"].mean() == pytest.approx(
        CLASSES.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    "name", ["LogisticRegression", "DecisionTree", "SVM", "KNN", "NaiveBayes"]
)
@pytest.mark.parametrize("label", [0, 1])
def test_classifier_fit_on_single_class_predicts_that_class(spark, name, label):
    examples_df = create_examples_df(spark, FEATURES[:12], [label] * 12).withMetadata(
        "label", nominal_metadata(2)
    )
    predictions = collect_predictions(
        build_classifiers()[name].fit(examples_df), examples_df
    )
    assert set(predictions["prediction"]) == {label}
    assert predictions["score"].between(0, 1).all()


def test_kernel_svr_fits_nonlinear_target_despite_outliers(spark):
    features = np.random.default_rng(7).uniform(-2, 2, (700, 2))
    clean_targets = np.sin(2 * features[:, 0]) + features[:, 1] ** 2
    targets = clean_targets + 100 * (np.arange(700) % 50 == 0)
    model = KernelSVR(landmarks=100).fit(
        create_examples_df(spark, features[:500], targets[:500])
    )
    assert model.gamma == pytest.approx(1 / (2 * features[:500].var()))
    assert (
        np.abs(
            collect_predictions(model, create_examples_df(spark, features[500:]))[
                "prediction"
            ]
            - clean_targets[500:]
        ).mean()
        < 0.15
    )


def test_kernel_svr_fit_on_identical_rows_predicts_their_label(spark):
    examples_df = create_examples_df(spark, np.zeros((6, 2)), [4] * 6)
    np.testing.assert_allclose(
        collect_predictions(KernelSVR().fit(examples_df), examples_df)["prediction"], 4
    )


@pytest.mark.parametrize(
    "learner",
    [
        LeastSquares,
        GaussianNaiveBayes,
        CalibratedLinearSVM,
        KernelSVR,
        NeighbourVote,
        NeighbourMean,
    ],
)
def test_save_and_load_preserves_predictions(spark, tmp_path, learner):
    examples_df = create_examples_df(spark, FEATURES[:60], CLASSES[:60])
    model = PipelineModel([learner().fit(examples_df)])
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(
        predict(loaded_model, examples_df).drop("features"),
        predict(model, examples_df).drop("features"),
        1e-12,
    )


def test_classifier_without_probabilities_uses_margin_as_score(spark):
    examples_df = create_examples_df(spark, FEATURES, CLASSES)
    predictions = collect_predictions(
        LinearSVC(maxIter=3).fit(examples_df), examples_df
    )
    assert list(predictions["score"] > 0) == list(predictions["prediction"] == 1)


def test_gradient_boosting_effective_learning_rate_is_one_tenth(spark):
    # The first stump splits on the dominant feature, leaving residuals of -1 and 1 for the second.
    examples_df = create_examples_df(
        spark, [[0, 0], [0, 1], [1, 0], [1, 1]], [0, 2, 10, 12]
    )
    regressor = (
        build_regressors()["GradientBoostingRegressor"]
        .getStages()[-1]
        .setParams(maxIter=2, maxDepth=1)
    )
    assert list(
        collect_predictions(regressor.fit(examples_df), examples_df)["prediction"]
    ) == pytest.approx([0.9, 1.1, 10.9, 11.1])


def test_random_forest_supports_single_row_leaves_and_configurable_depth(spark):
    examples_df = create_examples_df(
        spark, np.arange(8)[:, None], [0, 0, 0, 100, 0, 0, 0, 0]
    )
    models = (
        build_regressors(forest_depth=depth)["RandomForestRegressor"].fit(examples_df)
        for depth in (1, 4)
    )
    shallow_prediction, deep_prediction = (
        collect_predictions(model, examples_df)["prediction"][3] for model in models
    )
    assert shallow_prediction < 45 < 55 < deep_prediction


def test_kernel_svr_warns_when_not_converged(spark):
    with pytest.warns(NotConvergedWarning, match="2 passes"):
        KernelSVR(landmarks=20, max_iterations=2).fit(
            create_examples_df(spark, FEATURES, TARGETS)
        )


def test_max_category_levels_is_configurable_per_session(spark):
    df = spark.range(5_001).selectExpr("string(id) AS shop")
    with pytest.raises(ValueError, match=MAX_LEVELS_CONF):
        FeatureEncoder(categories=["shop"]).fit(df)
    with settings(spark, {MAX_LEVELS_CONF: "6000"}):
        assert len(FeatureEncoder(categories=["shop"]).fit(df).feature_names) == 5_000


def test_kernel_svr_iteration_holds_one_kernel_matrix_in_memory():
    tracemalloc.start()
    design = _build_design_matrix(FEATURES, FEATURES[:300], 0.2)
    loss_terms = sum_loss_terms(design, TARGETS, TARGETS, np.full(400, 4.0))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < design.nbytes + 2.2 * loss_terms.nbytes
    kernel_matrix = np.exp(
        -0.2 * ((FEATURES[:, None] - FEATURES[:300]) ** 2).sum(axis=2)
    )
    expected = np.column_stack([kernel_matrix, np.ones(400)])
    np.testing.assert_allclose(
        loss_terms[1:], np.append(TARGETS @ expected, 4 * expected.T @ expected)
    )
