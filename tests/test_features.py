"""Tests for feature encoding and the aggregation passes underlying PCA."""

import numpy as np
import pytest

from marketlens.ml.batches import BatchAggregator, RowAggregator
from marketlens.ml.encoding import FeatureEncoder
from marketlens.runtime import create_local_df
from tests.support import create_examples_df, collect_sorted_rows

SCHEMA = "id int, size double, flat double, empty double, kind string, only string"


@pytest.fixture(scope="module")
def encoder(spark):
    rows = [(1, 1.0, "b"), (2, 3.0, ""), (3, 1.0, "a.b"), (4, 3.0, None)]
    train_df = create_local_df(
        spark, [(key, size, 0.1, None, kind, "x") for key, size, kind in rows], SCHEMA
    )
    return FeatureEncoder.of_columns(train_df, exclude=["id"]).fit(train_df)


def test_encoder_drops_all_null_columns_and_first_levels(encoder):
    assert encoder.feature_names == ["size", "flat", "kind_a.b", "kind_b"]


def test_encoder_scales_by_fitted_population_stats_and_ignores_unseen_levels(
    spark, encoder
):
    new_df = create_local_df(
        spark,
        [(8, 4.0, 9.0, 1.0, "b", "y"), (9, 2.0, 0.1, None, "unseen", "x")],
        SCHEMA,
    )
    encoded_rows = encoder.transform(new_df).orderBy("id").collect()
    assert [list(row.features.toArray()) for row in encoded_rows] == [
        [2, 0, 0, 1],
        [0, 0, 0, 0],
    ]
    assert collect_sorted_rows(encoder.explode(new_df, "id")) == [
        (8, "flat", 0),
        (8, "kind_b", 1),
        (8, "size", 2),
        (9, "flat", 0),
        (9, "size", 0),
    ]


def test_encoder_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="more than 10 levels"):
        FeatureEncoder(categories=["id"], max_levels=10).fit(spark.range(11))


def test_tree_aggregation_handles_multiple_levels_and_empty_partitions(spark):
    features = np.arange(24.0).reshape(8, 3)
    aggregator = RowAggregator(
        create_examples_df(spark, features, partitions=11), fan_in=3
    )
    np.testing.assert_array_equal(
        aggregator(lambda batch: batch.T @ batch), features.T @ features
    )


@pytest.mark.parametrize("fan_in", [2, 1_000])
def test_batch_aggregator_uses_one_partition_per_core(spark, fan_in):
    cores = spark.sparkContext.defaultParallelism
    aggregator = BatchAggregator(
        create_examples_df(spark, [[1, 2]] * 100, range(100), partitions=2 * cores),
        "label",
        fan_in=fan_in,
    )
    assert aggregator.rows.getNumPartitions() == cores
    assert list(aggregator(lambda features, labels: labels @ features)) == [
        4_950,
        9_900,
    ]
