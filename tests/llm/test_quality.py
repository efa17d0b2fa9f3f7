import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.additive_model import AdditiveModel, BoostingConfig
from marketlens.llm.corpus import sample_labelled_documents
from marketlens.llm.quality import QualityModel
from marketlens.llm.text_features import FEATURES, text_features
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    random_text,
    drop_null_ids,
)
from tests.support import collect_sorted_rows


def make_labelled_rows(seed, num_docs):
    """Generate labelled documents, corrupting every third text to create low-quality examples."""
    rng, rows = random.Random(seed), []
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text[:30]}\n" * 9,
    ]
    for doc_id in range(num_docs):
        text = ".\n".join(
            random_text(rng, rng.randint(5, 20)) for _ in range(rng.randint(2, 6))
        )
        rows.append(
            (100 + doc_id, text, 1)
            if doc_id % 3
            else (100 + doc_id, rng.choice(corruptions)(text), 0)
        )
    return rows


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        [(row[0], row[2]) for row in rows], "doc_id bigint, quality int"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(0, 300),
        *((*row, label) for row, label in zip(edge_case_rows(), [0, 0, None] * 4)),
    ]
    return QualityModel.fit(
        create_documents_df(spark, rows), create_labels_df(spark, rows)
    )


def test_text_features_match_known_values():
    empty_features, sample_features = text_features(
        pa.array(["", "Go on.\n\nGo on.\n12 go"])
    )
    actual = dict(zip(FEATURES, sample_features, strict=True))
    expected = {
        "upper_share": 2 / 20,
        "digit_share": 2 / 20,
        "words": 6,
        "mean_word_bytes": 14 / 6,
        "distinct_word_share": 3 / 6,
        "top_word_share": 3 / 6,
        "top_pair_share": 2 / 5,
        "lines": 3,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not empty_features.any()


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    models = [
        AdditiveModel.fit(features[:3000], labels[:3000], BoostingConfig(pairs=pairs))
        for pairs in (0, 1)
    ]
    baseline_accuracy, interaction_accuracy = (
        ((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]).mean()
        for model in models
    )
    assert (
        baseline_accuracy < 0.6
        and interaction_accuracy > 0.95
        and models[1].terms[-1].features == (1, 3)
    )


def test_classifies_held_out_documents(spark, model):
    rows = make_labelled_rows(1, 300)
    predictions = collect_sorted_rows(
        model.score(create_documents_df(spark, rows)), "doc_id", "predicted"
    )
    assert (
        sum(
            prediction == (row[0], row[2])
            for prediction, row in zip(predictions, rows, strict=True)
        )
        >= 295
    )


def test_term_tables_show_lower_log_odds_for_uppercase_text(spark, model):
    uppercase_bins = collect_sorted_rows(
        model.tables(spark).filter("features = array('upper_share')"),
        "upper_edges",
        "log_odds",
    )
    assert uppercase_bins[0][1] > uppercase_bins[-1][1]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = make_labelled_rows(0, 60)
    samples = [
        sample_labelled_documents(
            create_documents_df(spark, rows * 2, n),
            create_labels_df(spark, rows),
            "quality",
            25,
        )
        for n in (1, 5)
    ]
    assert samples[0].count() == 25 and collect_sorted_rows(
        samples[0]
    ) == collect_sorted_rows(samples[1])


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    documents_df = create_documents_df(spark, make_labelled_rows(2, 60))
    assert collect_sorted_rows(
        QualityModel.load(spark, str(tmp_path)).score(documents_df)
    ) == collect_sorted_rows(model.score(documents_df))


def test_edge_case_rows(spark, model):
    actual = collect_sorted_rows(
        model.score(create_documents_df(spark, edge_case_rows()))
    )
    assert [row[0] for row in actual] == sorted(
        doc_id for doc_id, _ in drop_null_ids(edge_case_rows())
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert actual[1][1:] == actual[2][1:]


def test_empty_tables(spark, model):
    assert model.score(create_documents_df(spark, [])).collect() == []
    empty_model = QualityModel.fit(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert collect_sorted_rows(
        empty_model.score(create_documents_df(spark, [(1, "any")]))
    ) == [(1, 0.5, 1)]
