import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, lit, rand
from marketlens.ml.knn import NeighbourMean
from marketlens.ml.neighbour_search import NeighbourIndex
from marketlens.operators.ranking import top_per_group
from marketlens.plans.churn.models import churn_nearest_neighbours
from tests.support import (
    create_examples_df,
    reference_feature_matrix,
    collect_sorted_rows,
)


def make_edge_case_points():
    """Return shuffled points covering nearest-neighbour edge cases.

    Includes a Gaussian cluster, a grid with tied distances, sparse vectors, extreme outliers,
    and duplicates of one vector that make up a third of the data.
    """
    rng = np.random.default_rng(8)
    point_groups = [
        rng.normal(size=(200, 6)),
        rng.integers(0, 3, (120, 6)) * 0.1,
        np.eye(6)[rng.integers(0, 6, 70)] * rng.integers(0, 4, (70, 1)),
        1e4 + rng.normal(size=(10, 6)) * 1e-3,
        np.full((200, 6), 0.1),
    ]
    return rng.permutation(np.vstack(point_groups))


def test_index_drops_excess_duplicate_vectors(spark):
    assert (
        NeighbourIndex(4)
        .fit(create_examples_df(spark, np.ones((300, 2))))
        .candidates.count()
        == 5
    )


def test_knn_uses_all_candidates_when_fewer_than_k_and_gives_exact_matches_full_weight(
    spark,
):
    model = NeighbourMean().fit(
        create_examples_df(spark, [[0], [0], [4]], [10, 20, 90])
    )
    predictions = dict(
        collect_sorted_rows(
            model.transform(create_examples_df(spark, [[0], [3]])), "id", "prediction"
        )
    )
    assert predictions == pytest.approx({0: 15, 1: 60})


def test_comparison_count_scales_subquadratically(spark, medium_dir, large_dir):
    comparisons_per_query = []
    for data_dir in medium_dir, large_dir:
        examples_df = create_examples_df(
            spark, reference_feature_matrix("delivery_features", data_dir, "order_id")
        )
        comparisons_per_query.append(
            NeighbourIndex(7)
            .fit(examples_df)
            .comparisons(examples_df.filter("id < 500"))
            / 500
        )
    assert (
        comparisons_per_query[1] < 3 * comparisons_per_query[0]
        and comparisons_per_query[1] < 0.07 * examples_df.count()
    )


def test_block_count_is_capped_to_limit_query_replication(spark):
    examples_df = spark.range(300_000).select(
        "id", array_to_vector(array(rand(1), rand(2))).alias("features")
    )
    index = NeighbourIndex(3).fit(examples_df.withColumn("label", lit(0.0)))
    block_sizes = [
        size for _, size in index.candidates.groupBy("node").count().collect()
    ]
    assert sum(block_sizes) == 300_000 and len(block_sizes) <= 24


def test_deduplication_shuffles_only_frequent_vectors(spark, monkeypatch):
    ranked_row_counts = []

    def spy_top_per_group(df, *args):
        ranked_row_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(
        "marketlens.ml.neighbour_search.top_per_group", spy_top_per_group
    )
    points = [[0, 0]] * 20 + [[1, 0]] * 3 + [[i, 1] for i in range(100)]
    candidates_df = NeighbourIndex(2).fit(create_examples_df(spark, points)).candidates
    assert [row_id for (row_id,) in collect_sorted_rows(candidates_df, "id")] == [
        0,
        1,
        2,
        *range(20, 123),
    ]
    assert ranked_row_counts == [20]
