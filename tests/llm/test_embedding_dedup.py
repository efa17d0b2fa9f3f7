import math

import numpy as np
import pytest

from marketlens.llm import embedding_dedup
from marketlens.llm.embedding_dedup import (
    Calibration,
    SortedProjections,
    near_duplicate_vectors,
)
from tests.llm.made_up import reference_components
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int, node string"


def create_embeddings_df(spark, vectors, labels):
    rows = [
        (n, vector.tolist(), int(label), None)
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]


@pytest.mark.parametrize("cell_rows", [2048, 16])
def test_neighbor_counts_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(0)
    # One cluster has a third of the rows, with similarities near the threshold. Some rows are exact duplicates.
    centroids = rng.standard_normal((120, 16))[
        np.append(np.zeros(200, int), rng.integers(0, 120, 400))
    ]
    vectors = centroids + 0.13 * rng.standard_normal(centroids.shape)
    vectors[::10] = vectors[1::10]
    labels = rng.integers(0, 2, len(vectors))
    result_df = near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels),
        0.98,
        "label",
        1 - 1e-6,
        cell_rows=cell_rows,
    )
    expected = brute_force_dedup(vectors, labels)
    assert sum(row[1] for row in expected) > 2000
    assert collect_sorted_rows(result_df) == expected


def test_counts_dense_cluster_neighbors_without_enumerating_pairs(
    spark, rows_sent_to_tiles, monkeypatch
):
    monkeypatch.setattr("marketlens.llm.dense_cores.SAMPLE_ROWS", 300)
    shuffled_counts = rows_sent_to_tiles(embedding_dedup)
    rng = np.random.default_rng(1)
    # One dense cluster split across two labels, border points matching only part of it, and unrelated vectors.
    noise_scale = np.repeat([0.02, 0.2, 50.0], [1900, 40, 20])[:, None]
    vectors = rng.standard_normal(32) + noise_scale * rng.standard_normal(
        (len(noise_scale), 32)
    )
    vectors[::10] = vectors[2::10]
    labels = np.arange(len(vectors)) % 2
    result_df = near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels),
        0.98,
        "label",
        1 - 1e-6,
        cell_rows=16,
    )
    expected = brute_force_dedup(vectors, labels)
    assert sum(10 < row[1] < 900 for row in expected) > 3
    assert collect_sorted_rows(result_df) == expected
    # Evaluating every tile would shuffle each vector up to 30 times per LSH table.
    assert (
        sum(shuffled_counts)
        < 2
        * len(vectors)
        * Calibration.of(0.98, 1 - 1e-6, 24, cells=980 / 16, seed=0).cuts
    )


def test_recall_at_threshold_meets_target():
    angle = math.acos(0.98)
    pair = np.array([[1, 0, 0], [math.cos(angle), math.sin(angle), 0]])
    hits = 0
    for seed in range(600):
        calibration = Calibration.of(
            0.98, recall=0.9, projections=24, cells=1000, seed=seed
        )
        codes = calibration.codes(pair)
        projections = pair @ calibration.lines(3)
        collisions = SortedProjections(projections[:1]).collisions(
            projections[1:], calibration.window
        )[0, 0]
        hits += (codes[0] == codes[1]).any() and collisions >= calibration.collisions
    assert 0.9 <= hits / 600 < 1


def test_collision_counts_are_exact_and_prune_unrelated_vectors():
    calibration = Calibration.of(0.98, recall=0.9999, projections=24, cells=1, seed=1)
    projections = (
        np.random.default_rng(0).standard_normal((556, 64)) / 8 @ calibration.lines(64)
    )
    points = projections[:256]
    queries = projections[256:]
    counts = SortedProjections(points).collisions(queries, calibration.window)
    assert (
        counts == (np.abs(queries[:, None] - points) <= calibration.window).sum(axis=2)
    ).all()
    assert (counts >= calibration.collisions).mean() < 0.001


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((10 + n, vector, 1, "x") for n, vector in enumerate(invalid_vectors * 2)),
        *((n, [1.0, 2.0], None, "x") for n in (30, 31)),
        (32, [1.0, 2.0, 0.0], 1, "x"),
        (33, [1.0, 2.0], 2, "x"),
        (None, [1.0, 2.0], 1, "x"),
        *(
            (n, [scale, 2 * scale], 1, "x")
            for n, scale in [(-5, 1e300), (2, 1e-300), (3, 1.0), (3, 1.0)]
        ),
    ]
    singletons = [(n, 0, n, True) for n in [*range(10, 22), 30, 31, 32, 33]]
    actual = collect_sorted_rows(
        near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), within="label")
    )
    assert actual == [
        (-5, 3, -5, True),
        (2, 3, -5, False),
        (3, 3, -5, False),
        (3, 3, -5, False),
        *singletons,
    ]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
