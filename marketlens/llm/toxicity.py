"""Toxicity scoring using a support vector machine with a subsequence string kernel.

A sentence is treated as a bag of terms and scored by its most toxic term, so a single insult is not
diluted by a long text. Training uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann,
2003): every term of a clean sentence is a negative example, and a toxic sentence is represented by
its trigger term (the "witness" in the literature), the term with the strongest evidence of toxicity.
No word list is used. If labelled documents show that toxic terms also have benign uses, a small
fraction of each text's highest-scoring terms is ignored.

The kernel tolerates inserted characters ("idxiot"). Terms are also extracted with punctuation
removed ("i.d.i.o.t"), and runs of single letters are joined into one term ("i d i o t").
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, split

from marketlens.llm.arrays import (
    get_string_buffers,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_bytes,
    iter_text_chunks,
)
from marketlens.llm.corpus import sample_labelled_documents, null_to_empty, select_texts
from marketlens.llm.scratch import ScratchStorage
from marketlens.llm.string_kernel import LandmarkSvm, SubsequenceKernel
from marketlens.llm.words import hash_ranges
from marketlens.sources.files import StoragePath

CHUNK_BYTES = 8 << 20
MAX_TERM_CHARACTERS = 64
NGRAM_BYTES = 5
TRIGGER_TERMS_PER_DOCUMENT = 3
STRONG_EVIDENCE_THRESHOLD = 0.7
SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
# Change in the score's log-odds per unit of SVM margin.
SCORE_SLOPE = 4.0
CLEAN_MARGIN = -1.0
# Nearly all terms are benign, so a term unlike any training example gets a strongly negative margin.
UNKNOWN_TERM_MARGIN = -1.5
TOLERANCES = (0.0, 0.001, 0.002, 0.004, 0.008)


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters. The driver holds at most `max_suspects` candidate features and a
    matrix of roughly `10 * max_witnesses + (1 + mining_passes) * negatives` examples by `landmarks`.
    """

    max_rows: int = 20_000
    max_suspects: int = 100_000
    max_witnesses: int = 384
    negatives: int = 1_500
    mining_passes: int = 3
    landmarks: int = 768
    cost: float = 30.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text by its highest term margin after ignoring the top `tolerance` fraction of its terms."""

    svm: LandmarkSvm
    tolerance: float = 0.0

    @classmethod
    def fit_sentences(
        cls, sentences: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> ToxicityModel:
        """Fit on all rows of `text` and a binary `label`, skipping rows with a null label.

        The initial negative examples are the most frequent clean terms. Each hard negative mining pass
        scores the whole clean vocabulary and adds the highest-margin terms, stopping early if no new
        one exceeds `CLEAN_MARGIN / 2`. With no toxic rows, the model predicts every text as clean.
        """
        labelled_df = sentences.select(
            null_to_empty(col("text")).alias("text"), col("label").cast("int")
        ).dropna()
        trigger_terms = _find_trigger_terms(labelled_df, 1, training)
        if not trigger_terms:
            return cls(
                LandmarkSvm(
                    training.kernel,
                    pa.array([], pa.string()),
                    np.zeros(0),
                    CLEAN_MARGIN,
                )
            )
        with ScratchStorage() as scratch:
            clean_terms = scratch.keep(
                _count_document_frequencies(labelled_df, split_terms, "string").filter(
                    "clean > toxic"
                )
            )
            rankings = [_top_terms(clean_terms, col("clean"), training.negatives)]
            svm = _fit_svm(
                trigger_terms, negatives := _interleave_rankings(rankings), training
            )
            for _ in range(training.mining_passes):
                rankings.append(
                    _top_terms(
                        clean_terms, _term_margin(svm, col("item")), training.negatives
                    )
                )
                if {
                    term
                    for term, margin in rankings[-1].items()
                    if margin > CLEAN_MARGIN / 2
                } <= set(negatives):
                    break
                svm = _fit_svm(
                    trigger_terms, negatives := _interleave_rankings(rankings), training
                )
        return cls(svm)

    @classmethod
    def fit_documents(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Fit on the sentences of at most `training.max_rows` documents, joined to their labels on `doc_id`.

        All sentences of a clean document are labelled clean. In a toxic document, sentences containing
        a trigger term from any document are labelled toxic, and the rest are dropped.
        """
        with ScratchStorage() as scratch:
            # Deduplicate so that repeated texts do not inflate the evidence for their rare words.
            sample_df = (
                sample_labelled_documents(
                    documents, labels, label_column, training.max_rows
                )
                .drop("doc_id")
                .distinct()
            )
            sample_df = scratch.keep(sample_df)
            trigger_terms = pa.array(
                _find_trigger_terms(
                    sample_df, TRIGGER_TERMS_PER_DOCUMENT, training
                ).keys(),
                pa.string(),
            )

            def filter_by_trigger_terms(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for chunk in iter_text_chunks(batches, CHUNK_BYTES):
                    vocabulary, row_ids, term_ids = split_terms(chunk["text"])
                    yield chunk.take(
                        np.unique(
                            row_ids[
                                pc.is_in(vocabulary, trigger_terms).to_numpy(False)[
                                    term_ids
                                ]
                            ]
                        )
                    )

            sentences = sample_df.select(
                explode(split("text", SENTENCE_END_PATTERN)).alias("text"), "label"
            )
            toxic_df = (
                sentences.filter("label = 1")
                .mapInArrow(filter_by_trigger_terms, "text string, label int")
                .distinct()
            )
            svm = cls.fit_sentences(
                sentences.filter("label = 0").union(scratch.keep(toxic_df)), training
            ).svm
            return cls(svm, _select_tolerance(svm, sample_df))

    def score_of(self, text: Column) -> Column:
        """Return a toxicity score from 0 to 1, computed over the full text."""
        svm, tolerance = self.svm, self.tolerance

        @arrow_udf("double")
        def score(strings: pa.Array) -> pa.Array:
            return pa.array(
                (
                    1
                    + np.tanh(
                        SCORE_SLOPE * _text_margins(svm, strings, [tolerance])[0] / 2
                    )
                )
                / 2
            )

        return score(null_to_empty(text))

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (1 if `score` >= 0.5) for every row with a non-null id.

        The score depends only on the text. Null and empty texts score as clean. Duplicate rows are preserved.
        """
        scored_df = select_texts(documents, id_column, text_column).select(
            "doc_id", self.score_of(col("text")).alias("score")
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as `model.json` to a new directory."""
        model_data = {"svm": self.svm.as_dict(), "tolerance": self.tolerance}
        StoragePath(spark, f"{path}/model.json").write_text(json.dumps(model_data))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        model_data = json.loads(StoragePath(spark, f"{path}/model.json").read_text())
        return cls(LandmarkSvm.from_dict(model_data["svm"]), model_data["tolerance"])


def split_terms(strings: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercase terms, plus the row index and term index of each occurrence.

    A word with internal punctuation yields both its parts and their concatenation. Very long terms are split.
    """
    word_lists = pc.utf8_split_whitespace(strings)
    row_ids = pc.list_parent_indices(word_lists).to_numpy()
    words = word_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    parts = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(
            pc.utf8_lower(words.dictionary), r"[^\pL\pN\pM]+", " "
        )
    )
    joined = pc.replace_substring(parts, " ", "")

    letter_indices = np.flatnonzero((pc.utf8_length(joined).to_numpy() == 1)[word_ids])
    run_offsets = np.append(
        np.flatnonzero(
            run_start_mask(
                letter_indices - np.arange(len(letter_indices)), row_ids[letter_indices]
            )
        ),
        len(letter_indices),
    )
    joined_runs = pc.binary_join(
        list_array(joined.take(word_ids[letter_indices]), run_offsets), ""
    ).filter(np.diff(run_offsets) >= 3)
    row_ids = np.append(
        row_ids, row_ids[letter_indices[run_offsets[:-1][np.diff(run_offsets) >= 3]]]
    )
    word_ids = np.append(word_ids, len(joined) + np.arange(len(joined_runs)))

    word_variants = pc.if_else(
        pc.equal(parts, joined), joined, pc.binary_join_element_wise(joined, parts, " ")
    )
    variants = pa.concat_arrays([word_variants, joined_runs])
    is_long = pc.greater(pc.utf8_length(variants), MAX_TERM_CHARACTERS)
    split_variants = pc.replace_substring_regex(
        variants.filter(is_long), rf"(\S{{{MAX_TERM_CHARACTERS}}})", r"\1 "
    )
    term_lists = pc.split_pattern(
        pc.replace_with_mask(variants, is_long, split_variants), " "
    )
    is_non_empty = pc.binary_length(term_lists.flatten()).to_numpy() > 0
    terms = term_lists.flatten().filter(is_non_empty).dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[term_lists.offsets.to_numpy()]
    counts = np.diff(offsets)[word_ids]
    return (
        terms.dictionary,
        np.repeat(row_ids, counts),
        terms.indices.to_numpy()[concat_ranges(offsets[word_ids], counts)],
    )


def _text_margins(
    svm: LandmarkSvm, strings: pa.Array, tolerances: Sequence[float]
) -> np.ndarray:
    """Return one row of text margins per tolerance, floored at `CLEAN_MARGIN`."""
    text_margins = np.full((len(tolerances), len(strings)), CLEAN_MARGIN)
    for row_slice in slice_by_bytes(strings, CHUNK_BYTES):
        vocabulary, row_ids, term_ids = split_terms(strings[row_slice])
        term_counts = np.bincount(row_ids)
        margins = svm.margins(vocabulary)[term_ids]
        candidates = np.flatnonzero(margins > CLEAN_MARGIN)
        candidates = candidates[np.lexsort((-margins[candidates], row_ids[candidates]))]
        row_ids = row_ids[candidates]
        margins = margins[candidates]
        rank_in_row = concat_ranges(0, np.bincount(row_ids))
        for slice_margins, tolerance in zip(text_margins[:, row_slice], tolerances):
            is_selected = rank_in_row == np.floor(tolerance * term_counts[row_ids])
            slice_margins[row_ids[is_selected]] = margins[is_selected]
    return text_margins


def _select_tolerance(svm: LandmarkSvm, sample_df: DataFrame) -> float:
    """Return the smallest tolerance whose error count is within sampling noise of the minimum."""

    def count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_misclassified = (
                _text_margins(svm, batch["text"], TOLERANCES) >= 0
            ) != batch["label"].to_numpy()
            yield pa.record_batch(
                {"tolerance": TOLERANCES, "errors": is_misclassified.sum(axis=1)}
            )

    partial_counts = sample_df.mapInArrow(
        count_errors, "tolerance double, errors bigint"
    )
    errors = dict(partial_counts.groupBy("tolerance").sum("errors").collect())
    min_errors = min(errors.values(), default=0)
    return min(
        (
            tol
            for tol in errors
            if errors[tol] <= min_errors + 2 * math.sqrt(min_errors + 1)
        ),
        default=0.0,
    )


def _hash_term_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each term and its byte n-grams, so that variants of the same word share features."""
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(" ", vocabulary, " ", "")
    )
    counts = np.maximum(np.diff(offsets) - NGRAM_BYTES + 1, 0)
    ngram_hashes = hash_ranges(
        data, concat_ranges(offsets[:-1], counts), np.full(counts.sum(), NGRAM_BYTES)
    )
    hashes = np.insert(
        ngram_hashes,
        lengths_to_offsets(counts)[:-1],
        hash_ranges(data, offsets[:-1], np.diff(offsets)),
    )
    return hashes.view(np.int64), lengths_to_offsets(counts + 1)


def _extract_term_features(
    strings: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    vocabulary, row_ids, term_ids = split_terms(strings)
    hashes, offsets = _hash_term_features(vocabulary)
    unique_hashes, feature_ids = np.unique(hashes, return_inverse=True)
    counts = np.diff(offsets)[term_ids]
    return (
        pa.array(unique_hashes),
        np.repeat(row_ids, counts),
        feature_ids[concat_ranges(offsets[term_ids], counts)],
    )


def _count_document_frequencies(
    df: DataFrame, extract_items: Callable[[pa.Array], tuple], item_type: str
) -> DataFrame:
    """Count the `clean` and `toxic` rows that contain each `item`."""

    def count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES // 4):
            items, row_ids, item_ids = extract_items(chunk["text"])
            pairs = np.sort(item_ids.astype(np.int64) * len(chunk) + row_ids)
            item_ids, row_ids = np.divmod(pairs[run_start_mask(pairs)], len(chunk))
            counts = np.bincount(
                2 * item_ids + (chunk["label"].to_numpy()[row_ids] > 0),
                minlength=2 * len(items),
            )
            yield pa.record_batch(
                {"item": items, "clean": counts[0::2], "toxic": counts[1::2]}
            )

    partial_counts = df.mapInArrow(
        count_items, f"item {item_type}, clean bigint, toxic bigint"
    )
    return partial_counts.groupBy("item").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _find_trigger_terms(
    df: DataFrame, max_per_row: int, training: TrainingConfig
) -> dict[str, int]:
    """Return the trigger terms, each with the number of toxic rows it was selected for.

    Each row contributes the term with its highest-ranked feature. Further terms, up to `max_per_row`
    in total, are included if their evidence reaches `STRONG_EVIDENCE_THRESHOLD`.
    """
    # Smooth with two clean pseudo-counts so that a feature seen once or twice cannot outrank a well-supported one.
    evidence = (col("toxic") / (col("toxic") + col("clean") + 2)).alias("evidence")
    toxic_features = (
        _count_document_frequencies(df, _extract_term_features, "bigint")
        .filter("toxic > clean")
        .select("item", evidence)
    )
    ranked = (
        toxic_features.orderBy(desc("evidence"), "item")
        .limit(training.max_suspects)
        .toArrow()
    )
    candidates = ranked["item"].combine_chunks()
    num_strong = (ranked["evidence"].to_numpy() >= STRONG_EVIDENCE_THRESHOLD).sum()

    def select_trigger_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            vocabulary, row_ids, term_ids = split_terms(chunk["text"])
            feature_hashes, offsets = _hash_term_features(vocabulary)
            feature_ranks = pc.fill_null(
                pc.index_in(feature_hashes, candidates), len(candidates)
            ).to_numpy()
            ranks = np.minimum.reduceat(feature_ranks, offsets[:-1])[term_ids]
            row_ids, ranks, term_ids = np.unique(
                np.stack([row_ids, ranks, term_ids])[:, ranks < len(candidates)], axis=1
            )
            rank_in_row = concat_ranges(0, np.bincount(row_ids))
            is_selected = (rank_in_row == 0) | (rank_in_row < max_per_row) & (
                ranks < num_strong
            )
            yield pa.record_batch({"term": vocabulary.take(term_ids[is_selected])})

    term_counts = (
        df.filter(col("label") > 0)
        .mapInArrow(select_trigger_terms, "term string")
        .groupBy("term")
        .count()
    )
    return dict(
        term_counts.orderBy(desc("count"), "term")
        .limit(training.max_witnesses)
        .collect()
    )


def _top_terms(term_counts: DataFrame, metric: Column, limit: int) -> dict[str, float]:
    ranked_df = (
        term_counts.select("item", metric.alias("measure"))
        .orderBy(desc("measure"), "item")
        .limit(limit)
    )
    return dict(ranked_df.collect())


def _term_margin(svm: LandmarkSvm, term: Column) -> Column:
    @arrow_udf("double")
    def margins(terms: pa.Array) -> pa.Array:
        return pa.array(svm.margins(terms))

    return margins(term)


def _interleave_rankings(rankings: list[dict[str, float]]) -> list[str]:
    ranked = sorted(
        (rank, term) for ranking in rankings for rank, term in enumerate(ranking)
    )
    return list(dict.fromkeys(term for _, term in ranked))


def _fit_svm(
    trigger_terms: dict[str, int], negatives: list[str], training: TrainingConfig
) -> LandmarkSvm:
    """Fit the SVM, augmenting trigger terms with a `*` inserted at interior positions to widen their margin.

    A trigger term supported by few rows may be benign, so it gets a lower misclassification cost.
    """
    positives = {}
    for term, row_count in trigger_terms.items():
        for variant in [
            term,
            *(f"{term[:pos]}*{term[pos:]}" for pos in range(1, min(len(term), 12))),
        ]:
            positives[variant] = row_count / (row_count + 2)
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    costs = training.cost * np.append(list(positives.values()), np.ones(len(negatives)))
    landmarks = pa.array([*trigger_terms, *negatives][: training.landmarks])
    examples = pa.array([*positives, *negatives])
    return LandmarkSvm.fit(
        training.kernel, examples, labels, costs, landmarks, UNKNOWN_TERM_MARGIN
    )
