import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import jaccard_join
from marketlens.llm.jaccard_join import JaccardJoin
from marketlens.llm.shingles import ShingleSets
from tests.llm.made_up import (
    reference_components,
    create_documents_df,
    edge_case_rows,
    random_text,
    drop_null_ids,
    words_of,
)
from tests.support import collect_sorted_rows


def make_near_duplicate_rows():
    """Generate clusters of incrementally edited texts of varying lengths, plus texts that share one passage."""
    rng, texts = random.Random(3), []
    for length in (2, 4, 7, 12, 20, 33, 50, 80, 130, 400):
        variants = [random_text(rng, length).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            edit_pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
            words[edit_pos : edit_pos + rng.randint(0, 1)] = random_text(
                rng, rng.randint(0, 1 + length // 8)
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    passage = random_text(rng, 60)
    texts += [f"{passage} {random_text(rng, rng.randint(1, 30))}" for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def get_shingles(text, size):
    words = words_of(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


@pytest.mark.parametrize(
    ("size", "threshold", "block"), [(3, "0.9", 1024), (5, "0.8", 4), (1, "0.5", 16)]
)
def test_pairs_and_components_match_brute_force(spark, size, threshold, block):
    rows = [*make_near_duplicate_rows(), *edge_case_rows()]
    shingles = {
        doc_id: get_shingles(text, size) for doc_id, text in sorted(drop_null_ids(rows))
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    similarity = {
        (a, b): Fraction(n, len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    edges = [pair for pair, value in similarity.items() if value >= Fraction(threshold)]
    canonical_ids = reference_components(
        shingles, [pair for pair in edges if similarity[pair] == 1]
    )
    component_ids = reference_components(shingles, edges)

    join = JaccardJoin(create_documents_df(spark, rows), size, float(threshold), block)
    ids = sorted(doc_id for doc_id, _ in drop_null_ids(rows))
    assert collect_sorted_rows(join.components()) == [
        (n, len(shingles[n]), component_ids[n]) for n in ids
    ]
    assert collect_sorted_rows(join.membership()) == [
        (n, len(shingles[n]), canonical_ids[n]) for n in ids
    ]
    canonical_pairs = [
        (a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert len(canonical_pairs) > 50 and collect_sorted_rows(join.pairs()) == [
        (*pair, float(similarity[pair])) for pair in canonical_pairs
    ]


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    assert collect_sorted_rows(
        JaccardJoin(create_documents_df(spark, rows), 1, 0.9).pairs()
    ) == [(1, 2, 0.9)]


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    shingles = ShingleSets.of(
        pa.array([text for _, text in make_near_duplicate_rows() if text]), 2
    )
    bitmaps = shingles.bitmaps(2)
    row_indices = np.arange(len(shingles.sizes))
    for row in row_indices:
        differences = (
            shingles.sizes
            + shingles.sizes[row]
            - 2 * shingles.intersections(row, row_indices)
        )
        assert (
            np.bitwise_count(bitmaps ^ bitmaps[row]).sum(axis=1) <= differences
        ).all()


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, rows_sent_to_tiles
):
    shuffled_counts = rows_sent_to_tiles(jaccard_join)
    text = random_text(random.Random(0), 110)
    rows = [(doc_id, f"{text} visitor{doc_id}") for doc_id in range(2000)]
    components_df = JaccardJoin(
        create_documents_df(spark, rows), block_documents=20
    ).components()
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 2000)
    ]
    # Evaluating every tile would shuffle each document 100 times.
    assert sum(shuffled_counts) < 6 * len(rows)


def make_overlapping_clusters(cluster_size):
    """Generate two near-duplicate clusters from templates with a word Jaccard similarity of about 0.75."""
    words = [f"word{word_id}" for word_id in range(114)]
    templates = [" ".join(words[:100]), " ".join(words[14:])]
    return [
        (doc_id, f"{templates[doc_id % 2]} visitor{doc_id}")
        for doc_id in range(2 * cluster_size)
    ]


def test_two_large_clusters_in_one_bucket_avoid_all_pairs_comparison(
    spark, rows_sent_to_tiles
):
    shuffled_counts = rows_sent_to_tiles(jaccard_join)
    rows = make_overlapping_clusters(1000)
    components_df = JaccardJoin(
        create_documents_df(spark, rows), 1, 0.8, block_documents=20
    ).components()
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 1000),
        (1, 1000),
    ]
    # The second pass computes pivot distances, which confirms that the clusters shared a bucket.
    assert len(shuffled_counts) == 3 and sum(shuffled_counts) < 9 * len(rows)


def test_finds_single_edge_to_dense_cluster_core(spark):
    rows = make_overlapping_clusters(150)
    for doc_id, text in rows[10], rows[11], rows[11]:
        # The visitor token gives a Jaccard similarity of 81/101 with one cluster member, versus 80/102 with the rest.
        *words, visitor_token = text.split()
        rows.append(
            (
                1000 + doc_id,
                " ".join([*(words[20:] if doc_id % 2 else words[:80]), visitor_token]),
            )
        )
    components_df = JaccardJoin(
        create_documents_df(spark, rows), 1, 0.8, block_documents=4
    ).components()
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 2) for doc_id, _ in rows
    ]


def test_empty_table(spark):
    assert JaccardJoin(create_documents_df(spark, [])).components().collect() == []
