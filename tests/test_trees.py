"""Tests for histogram-based trees: parity with `pyspark.ml` and cluster resource usage."""

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor

from marketlens.ml import trees
from marketlens.ml.binning import BinnedExamples, Bins, Bitmaps
from marketlens.ml.histograms import (
    RowSample,
    LeafRouter,
    Tree,
    best_cuts,
    fill_implied_nodes,
    build_level_histograms,
)
from marketlens.ml.lineups import build_classifiers, build_regressors
from marketlens.ml.trees import Boosting, Forest
from marketlens.ml.validation import predict
from tests.support import create_examples_df, to_indexed_pandas

RNG = np.random.default_rng(11)
CONTINUOUS_FEATURES = RNG.normal(size=(601, 3)).astype(np.float32)
FEATURES = np.column_stack(
    [CONTINUOUS_FEATURES, RNG.poisson(1, 601), np.eye(12)[RNG.integers(0, 12, 601)]]
)
TARGETS = (
    np.sin(FEATURES[:, 0])
    + FEATURES[:, 1] * FEATURES[:, 3]
    + 3 * FEATURES[:, 6]
    + RNG.normal(size=601)
)
CLASSES = (TARGETS > 0).astype(float)


def collect_predictions(model, examples, column="prediction"):
    return to_indexed_pandas(predict(model, examples).drop("features"), "id")[
        column
    ].to_numpy()


@pytest.mark.parametrize(
    ("learner", "built_in", "labels", "column"),
    [
        (Forest(4), lambda: DecisionTreeRegressor(maxDepth=4), TARGETS, "prediction"),
        (
            Boosting(2, maxIter=5),
            lambda: GBTRegressor(maxDepth=2, maxIter=5),
            TARGETS,
            "prediction",
        ),
        (
            Boosting(2, classify=True, maxIter=5),
            lambda: GBTClassifier(maxDepth=2, maxIter=5),
            CLASSES,
            "score",
        ),
    ],
)
def test_trees_match_spark_ml(spark, monkeypatch, learner, built_in, labels, column):
    monkeypatch.setattr("marketlens.ml.trees.TREES_PER_MARGIN", 2)
    examples = create_examples_df(spark, FEATURES, labels)
    model = learner.fit(examples)
    expected = built_in().fit(examples)
    np.testing.assert_allclose(
        collect_predictions(model, examples, column),
        collect_predictions(expected, examples, column),
        atol=1e-8,
    )
    np.testing.assert_allclose(
        model.importances, expected.featureImportances.toArray(), atol=1e-8
    )


@pytest.mark.parametrize(
    "learner", [Forest(3, numTrees=3, sqrtFeatures=True), Boosting(2, maxIter=2)]
)
def test_predictions_are_unchanged_by_partitioning_and_save_load(
    spark, monkeypatch, tmp_path, learner
):
    examples = create_examples_df(spark, FEATURES, TARGETS)
    PipelineModel([learner.fit(examples)]).save(str(tmp_path / "model"))
    monkeypatch.setattr("marketlens.ml.binning.MIN_PARTITION_ROWS", 100)
    monkeypatch.setattr("marketlens.ml.binning.MAX_PARTITION_ROWS", 100)
    monkeypatch.setattr("marketlens.ml.trees.FAN_IN", 3)
    repartitioned_model = learner.fit(
        create_examples_df(spark, FEATURES, TARGETS, partitions=5)
    )
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    np.testing.assert_array_equal(
        collect_predictions(repartitioned_model, examples),
        collect_predictions(loaded_model, examples),
    )


def test_one_hot_features_are_bundled_into_one_column(spark):
    blocks = (
        BinnedExamples.of(
            create_examples_df(spark, FEATURES, CLASSES), 64, 0, classify=True
        )
        .blocks(1)
        .collect()
    )
    assert {len(block.codes) for block in blocks} == {5}
    assert sum(len(block.labels) for block in blocks) == len(FEATURES)


def test_splits_on_rare_indicator_missing_from_binning_sample(spark, monkeypatch):
    monkeypatch.setattr("marketlens.ml.binning._MAX_SAMPLE_VALUES", 10)
    rare_indicator = np.arange(601) == 17
    examples = create_examples_df(spark, rare_indicator[:, None], rare_indicator)
    assert list(
        collect_predictions(build_classifiers()["DecisionTree"].fit(examples), examples)
    ) == list(rare_indicator)


def test_histogram_subtraction_is_exact_and_counts_at_most_half_the_rows_below_root():
    bins = Bins(
        [np.unique(np.quantile(values, np.arange(16) / 16)) for values in FEATURES.T]
    )
    bitmaps = Bitmaps(
        bins, bins.block(*bins.entries(FEATURES), TARGETS, np.arange(601))
    )
    row_indices = np.arange(601)
    sample = RowSample(bitmaps, True, (1 + 1j * np.rint(1_000 * TARGETS)).take)
    tree = Tree.root()
    level_histograms = None
    leaves = np.zeros(601, int)
    for depth in range(10):
        ((_, partial_histograms),) = build_level_histograms(tree, bins, [sample])
        ((_, full_histograms),) = build_level_histograms(
            tree._replace(implied=Tree.root().implied), bins, [sample]
        )
        assert partial_histograms[1][partial_histograms[0] % bins.count == 0].sum() <= (
            300 if depth else 601
        )
        level_histograms = fill_implied_nodes(
            partial_histograms, level_histograms, tree.implied, bins
        )
        np.testing.assert_array_equal(level_histograms, full_histograms)
        tree = tree.split(best_cuts(level_histograms, bins, 0.001), kept_nodes=1_000)
        split_codes = tree.code[leaves]
        leaves = tree.child[leaves] + (
            FEATURES[row_indices, bins.feature[split_codes]]
            > bins.threshold[split_codes]
        )
        np.testing.assert_array_equal(
            LeafRouter(tree).leaves(bitmaps, row_indices), leaves
        )


def test_forest_is_unchanged_when_levels_exceed_page_size(spark, monkeypatch):
    examples = create_examples_df(spark, FEATURES, CLASSES)
    learner = Forest(5, classify=True, numTrees=3)
    single_page_model = learner.fit(examples)
    monkeypatch.setattr("marketlens.ml.trees.nodes_per_page", lambda bins: 2)
    multi_page_model = learner.fit(examples)
    for attribute in "feature", "threshold", "value":
        np.testing.assert_array_equal(
            getattr(single_page_model, attribute), getattr(multi_page_model, attribute)
        )


def test_boosting_caches_deserialized_blocks_without_sampling_keys(spark, monkeypatch):
    cache_calls, original_cached = [], trees._cached

    def cached_spy(blocks):
        cache_calls.append(
            (
                original_cached(blocks).getStorageLevel().deserialized,
                blocks.map(lambda block: len(block.tickets)).sum(),
            )
        )
        return blocks

    monkeypatch.setattr(trees, "_cached", cached_spy)
    Boosting(1, maxIter=1).fit(create_examples_df(spark, FEATURES, TARGETS))
    assert cache_calls == [(True, 0)]


def test_boosting_pickles_code_once_across_passes(spark, monkeypatch):
    examples = create_examples_df(spark, FEATURES, TARGETS)
    payloads = []
    original_dumps = cloudpickle.dumps

    def dumps_spy(*args):
        payloads.append(original_dumps(*args))
        return payloads[-1]

    monkeypatch.setattr(cloudpickle, "dumps", dumps_spy)
    Boosting(2, maxIter=2).fit(examples)
    code_payload, *pass_payloads = (
        payload for payload in payloads if b"count_level" in payload
    )
    assert len(pass_payloads) == 4 and all(
        b"count_level" not in payload.replace(code_payload, b"")
        for payload in pass_payloads
    )
