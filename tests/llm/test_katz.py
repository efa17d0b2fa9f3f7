import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from marketlens.llm import katz, parcels
from marketlens.llm.katz import Discounts, KatzModel
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    drop_null_ids,
    words_of,
)
from tests.support import collect_sorted_rows

END_TOKEN = " "


def make_markov_rows(seed, num_docs):
    """Generate documents from a Markov chain with skewed word frequencies and a preferred successor per word."""
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        word_ids = [0]
        for _ in range(rng.randint(0, 40)):
            word_ids.append(
                (word_ids[-1] * 7 + 1) % 50
                if rng.random() < 0.4
                else int(rng.paretovariate(0.4))
            )
        rows.append((100 + doc_id, " ".join(f"W{word_id}" for word_id in word_ids[1:])))
    return rows


def build_reference_scorer(train_rows, order):
    """Return a function that scores text with reference add-one unigram and Katz backoff models."""

    def get_ngrams(text):
        tokens = [END_TOKEN] * (order - 1) + words_of(text) + [END_TOKEN]
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    next_word_counts = defaultdict(Counter)
    for ngram in (
        ngram for _, text in drop_null_ids(train_rows) for ngram in get_ngrams(text)
    ):
        for start in range(order):
            next_word_counts[ngram[start:-1]][ngram[-1]] += 1
    counts_of_counts = [
        Counter(
            n
            for key, counts in next_word_counts.items()
            if len(key) == size
            for n in counts.values()
        )
        for size in range(order)
    ]
    discounts = [
        dict(enumerate(Discounts.good_turing(frequencies, 5).amounts, 1))
        for frequencies in counts_of_counts
    ]

    @cache
    def get_discounted_probs(context):
        discounted_counts = {
            word: count - discounts[len(context)].get(count, 0)
            for word, count in next_word_counts[context].items()
        }
        total = next_word_counts[context].total() + (
            discounted_counts == dict(next_word_counts[context])
        )
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def get_backoff_weight(context):
        lower_order_mass = (
            sum(get_prob(context[1:], word) for word in get_discounted_probs(context))
            if context
            else 0
        )
        return (1 - sum(get_discounted_probs(context).values())) / (
            1 - lower_order_mass
        )

    def get_prob(context, word):
        return get_discounted_probs(context).get(word) or get_backoff_weight(
            context
        ) * (get_prob(context[1:], word) if context else 1)

    def score_text(text):
        ngrams = get_ngrams(text)
        unigram_counts = next_word_counts[()]
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        return (
            len(ngrams),
            sum(ngram[-1] in unigram_counts for ngram in ngrams),
            sum(
                math.log10((unigram_counts[ngram[-1]] + 1) / smoothed_total)
                for ngram in ngrams
            ),
            sum(math.log10(get_prob(ngram[:-1], ngram[-1])) for ngram in ngrams),
        )

    return score_text


@pytest.fixture(scope="module")
def model(spark):
    return KatzModel.fit(create_documents_df(spark, make_markov_rows(0, 300)), order=3)


def test_good_turing_discounts_match_known_values():
    # r* = 2 * 40 / 100 and 3 * 20 / 40; the Katz correction for counts above the cutoff is 3 * 20 / 100.
    assert Discounts.good_turing({1: 100, 2: 40, 3: 20}, 2).amounts == pytest.approx(
        [0.2 / 0.4, 0.5 / 0.4]
    )
    assert Discounts.good_turing({1: 2, 2: 40}, 5).amounts == [0.5]


@pytest.mark.parametrize(("order", "fan_out"), [(2, 4), (4, 1024)])
def test_scores_match_reference_implementation(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 4_000)
    train_rows = [*make_markov_rows(0, 300), *edge_case_rows()[:-2]]
    test_rows = [*make_markov_rows(1, 40), *edge_case_rows()]
    actual = collect_sorted_rows(
        KatzModel.fit(create_documents_df(spark, train_rows), order).score(
            create_documents_df(spark, test_rows)
        )
    )
    score_text = build_reference_scorer(train_rows, order)
    expected = sorted(
        (doc_id, *score_text(text)) for doc_id, text in drop_null_ids(test_rows)
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def test_probabilities_sum_to_one_for_each_context(spark, model):
    next_words = [
        "",
        "unknown",
        *{word for _, text in make_markov_rows(0, 300) for word in text.split()},
    ]
    contexts = ["w1 w1", "w1 w8", "w9 w2", "unknown w1", "w1 unknown"]
    rows = [
        (context_id, f"{context} {word}")
        for context_id, context in enumerate(contexts)
        for word in next_words
    ]
    prob_sums = Counter()
    for row in model.score(create_documents_df(spark, rows), per_token=True).collect():
        prob_sums[row.doc_id] += 10 ** row.token_scores[2]
    assert list(prob_sums.values()) == pytest.approx([1] * len(contexts), abs=1e-12)


def test_reloaded_model_beats_unigram_baseline_on_held_out_text(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    held_out_df = create_documents_df(spark, make_markov_rows(2, 100))
    actual = collect_sorted_rows(
        KatzModel.load(spark, str(tmp_path / "model")).score(held_out_df)
    )
    assert actual == collect_sorted_rows(model.score(held_out_df))
    assert sum(row[4] for row in actual) > 0.85 * sum(row[3] for row in actual)


def test_empty_tables(spark, model):
    assert model.score(create_documents_df(spark, [])).collect() == []
    empty_model = KatzModel.fit(create_documents_df(spark, []), order=2)
    assert collect_sorted_rows(
        empty_model.score(create_documents_df(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
