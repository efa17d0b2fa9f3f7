import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.string_kernel import LandmarkSvm, SubsequenceKernel
from marketlens.llm.toxicity import ToxicityModel, TrainingConfig, split_terms
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    random_text,
    drop_null_ids,
)
from tests.support import collect_sorted_rows

# These insults are made up for the test.
INSULTS = ("snarfwit", "blockgub", "dribnoz", "kotemurg")
FAST_TRAINING = TrainingConfig(negatives=300, landmarks=150, mining_passes=1)


def make_labelled_rows(seed, count):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        sentences = [
            random_text(rng, rng.randint(3, 12)) for _ in range(rng.randint(1, 8))
        ]
        if is_toxic := doc_id % 6 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        rows.append((100 + doc_id, ". ".join(sentences), int(is_toxic)))
    return rows


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        [(row[0], row[2]) for row in rows], "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_edge_cases = [
        (*row, label) for row, label in zip(edge_case_rows(), [1, 0, None] * 4)
    ]
    rows = [
        *make_labelled_rows(0, 400),
        *(row for row in labelled_edge_cases if row[0] in (None, 1, 2, 3)),
    ]
    return ToxicityModel.fit_documents(
        create_documents_df(spark, rows),
        create_labels_df(spark, rows),
        training=FAST_TRAINING,
    )


def test_subsequence_kernel_matches_brute_force():
    def compute_unit_vector(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gaps := indices[2] - indices[0] - 2) <= 3:
                weights["".join(padded[index] for index in indices)] += 0.7**gaps
        return Counter(
            {
                key: value / math.hypot(*weights.values())
                for key, value in weights.items()
            }
        )

    words = ["a", "banana", "bandana", "cat", "cart", "größe", "grüße"]
    vectors = list(map(compute_unit_vector, words))
    expected = [
        [sum(left[key] * right[key] for key in left) for right in vectors]
        for left in vectors
    ]
    np.testing.assert_allclose(
        SubsequenceKernel().matrix(pa.array(words), pa.array(words)),
        expected,
        atol=1e-12,
    )


def test_margins_match_kernel_expansion_and_separate_classes():
    words = pa.array([*INSULTS, "snack", "block", "drip", "note"])
    labels = np.repeat([1.0, -1.0], 4)
    svm = LandmarkSvm.fit(
        SubsequenceKernel(), words, labels, np.full(8, 100.0), words[:6], bias=-2.0
    )
    expansion = svm.kernel.matrix(words, svm.landmarks) @ svm.coefficients + svm.bias
    np.testing.assert_allclose(svm.margins(words), expansion, atol=1e-5)
    assert (labels * expansion > 0.9).all()


def test_split_terms_handles_punctuation_and_spaced_letters():
    vocabulary, row_indices, term_ids = split_terms(
        pa.array(["You,FOOL! -- x y", "", "z w v."])
    )
    actual = sorted(zip(row_indices.tolist(), vocabulary.take(term_ids).to_pylist()))
    assert actual == [(0, t) for t in ("fool", "x", "y", "you", "youfool")] + [
        (2, t) for t in ("v", "w", "z", "zwv")
    ]


def test_classifies_held_out_documents(spark, model):
    rows = make_labelled_rows(1, 300)
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, rows)), "doc_id", "predicted"
    ) == [(row[0], row[2]) for row in rows]


def test_out_of_distribution_words_score_as_non_toxic(spark, model):
    rng = random.Random(3)
    rows = [
        (n, " ".join("".join(rng.choices("aehijqyzñø", k=7)) for _ in range(500)))
        for n in range(20)
    ]
    assert (
        max(
            score
            for _, score, _ in collect_sorted_rows(
                model.score(create_documents_df(spark, rows))
            )
        )
        < 0.05
    )


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    # Deliberately obfuscated spellings, made up for the test.
    obfuscated_insults = [
        "snarxfwit",
        "blocckgub",
        "DRIB7NOZ",
        "s.n.a.r.f.w.i.t",
        "d r i b n o z",
        "ko,dribnoz",
        "snarfwits",
    ]
    rows = [
        (n, f"{random_text(random.Random(n), 10 if n else 50_000)} {word}")
        for n, word in enumerate(obfuscated_insults)
    ]
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, rows)), "doc_id", "predicted"
    ) == [(n, 1) for n, _ in rows]


def test_rare_insult_occurrences_are_not_flagged_when_labelled_non_toxic(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{random_text(rng, 20)} snarfwit. {random_text(rng, 20)} snarfwit", 1)
        for n in range(100)
    ]
    rows += [
        (n, random_text(rng, 1200) + " snarfwit" * (n % 4 == 0), 0)
        for n in range(100, 180)
    ]
    documents_df = create_documents_df(spark, rows)
    lenient_model = ToxicityModel.fit_documents(
        documents_df, create_labels_df(spark, rows), training=FAST_TRAINING
    )
    assert collect_sorted_rows(
        lenient_model.score(documents_df), "doc_id", "predicted"
    ) == [(row[0], row[2]) for row in rows]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    documents_df = create_documents_df(spark, make_labelled_rows(2, 60))
    assert collect_sorted_rows(
        ToxicityModel.load(spark, str(tmp_path)).score(documents_df)
    ) == collect_sorted_rows(model.score(documents_df))


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored_rows = collect_sorted_rows(
        model.score(
            create_documents_df(
                spark, [*edge_case_rows(), (8, "x" * 200_000), (9, "?!")]
            )
        )
    )
    assert [row[0] for row in scored_rows] == sorted(
        [8, 9, *(doc_id for doc_id, _ in drop_null_ids(edge_case_rows()))]
    )
    assert all(
        0 <= score < 0.5 and predicted == 0 for _, score, predicted in scored_rows
    )


def test_empty_tables(spark, model):
    assert model.score(create_documents_df(spark, [])).collect() == []
    empty_model = ToxicityModel.fit_documents(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert collect_sorted_rows(
        empty_model.score(create_documents_df(spark, [(1, INSULTS[0]), (2, None)])),
        "predicted",
    ) == [(0,), (0,)]
