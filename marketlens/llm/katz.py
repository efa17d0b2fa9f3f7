"""An n-gram language model with Good-Turing discounts and Katz back-off (Katz, 1987).

Texts are tokenized by `words.py`, and each gets one end token, which also pads the context before
the start of a text. Words are identified by 64-bit hashes. All training n-grams are counted, with
no pruning. The model is stored in sharded tables; only its discounts are held on the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.arrays import (
    unique_index_and_inverse,
    list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from marketlens.llm.corpus import select_texts
from marketlens.llm.parcels import PARTS_SCHEMA, Columns
from marketlens.llm.scratch import ScratchStorage, keep
from marketlens.llm.sharded import (
    ShardedAggregator,
    ShardedTable,
    serialize_part,
    count_entries,
    look_up,
    map_parts,
    estimate_num_shards,
    build_text_parts,
)
from marketlens.llm.words import split_words
from marketlens.sources.files import StoragePath

BLOCK_BYTES = 10 << 20
END_HASH = 0
FALLBACK_DISCOUNT = 0.5

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_WORD_VALUES = (np.int64, np.int64)
_COUNT_VALUES = (np.int64,)
_CONTEXT_VALUES = (np.int64, np.float64)


@dataclass(frozen=True)
class Discounts:
    """`amounts[r - 1]` is subtracted from a count of r and reserved for unseen n-grams. Larger counts are unchanged."""

    amounts: list[float]

    @classmethod
    def good_turing(cls, frequencies: dict[int, int], max_count: int) -> Discounts:
        """Estimate Good-Turing discounts from the number of n-grams with each count.

        Estimates can be out of range on small corpora, so the largest cutoff that gives valid ones is
        used. If there is none, only singletons are discounted, by `FALLBACK_DISCOUNT`.
        """
        n = np.array(
            [frequencies.get(count, 0) for count in range(1, max_count + 2)], float
        )
        for cutoff in range(max_count, 1, -1):
            if (
                n[: cutoff + 1].all()
                and (correction := (cutoff + 1) * n[cutoff] / n[0]) < 1
            ):
                counts = np.arange(1, cutoff + 1)
                amounts = (counts - (counts + 1) * n[1 : cutoff + 1] / n[:cutoff]) / (
                    1 - correction
                )
                if ((amounts > 0) & (amounts < counts)).all():
                    return cls(amounts.tolist())
        return cls([FALLBACK_DISCOUNT])

    def given_up(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self.amounts, 0.0])[
            np.minimum(counts, len(self.amounts) + 1)
        ]

    def probability(self, counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
        return (counts - self.given_up(counts)) / np.maximum(totals, 1)


@dataclass(frozen=True)
class KatzModel:
    """A Katz back-off language model stored in sharded tables.

    `vocabulary` maps a word's hash to its id and count. For each order n >= 2, `counts[n]` maps n word ids to their
    count, and `contexts[n]` maps n - 1 word ids to the denominator for their continuations' counts and the
    back-off weight that normalizes their distribution. All out-of-vocabulary words are treated as one word.
    """

    vocabulary: ShardedTable
    counts: dict[int, ShardedTable]
    contexts: dict[int, ShardedTable]
    discounts: dict[int, Discounts]
    train_tokens: int
    word_total: int
    unknown_probability: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 3,
        max_discounted_count: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> KatzModel:
        """Train the model on untruncated texts.

        A null text contributes one end token, and duplicate rows are counted each time. Empty input
        produces a model with an empty vocabulary that assigns probability 1 to every token.
        """
        if order < 2:
            raise ValueError("The order must be at least 2.")
        with ScratchStorage() as scratch:
            with ScratchStorage() as staging:
                blocks_df = staging.keep(
                    build_text_parts(
                        select_texts(documents, id_column, text_column),
                        BLOCK_BYTES,
                        _build_hashed_block,
                    )
                )
                aggregator = ShardedAggregator(estimate_num_shards(blocks_df), [np.add])
                vocabulary = _build_vocabulary(blocks_df, aggregator)
                blocks_df = scratch.keep(_with_word_ids(blocks_df, vocabulary))
            counts = {
                n: _count_ngrams(blocks_df, n, aggregator) for n in range(2, order + 1)
            }

        frequencies = {
            n: _count_frequencies(table)
            for n, table in {1: vocabulary, **counts}.items()
        }
        discounts = {
            n: Discounts.good_turing(histogram, max_discounted_count)
            for n, histogram in frequencies.items()
        }
        word_counts, num_words = (
            np.array(list(frequencies[1].items()), np.int64).reshape(-1, 2).T
        )
        word_total, unknown_prob = _total_and_backoff_mass(
            num_words @ word_counts, num_words @ discounts[1].given_up(word_counts)
        )

        contexts: dict[int, ShardedTable] = {}
        with ScratchStorage() as scratch:
            unigrams_df = aggregator.gather(
                map_parts(
                    vocabulary.parts, lambda part: aggregator.send(part[1:2], part[2:])
                )
            )
            counts_by_order = {
                1: ShardedTable(
                    scratch.keep(unigrams_df), aggregator.shards, _COUNT_VALUES
                ),
                **counts,
            }
            for n in counts:
                contexts[n] = _build_context_table(
                    n,
                    counts[n],
                    counts_by_order[n - 1],
                    contexts.get(n - 1),
                    discounts,
                    int(word_total),
                )
        return cls(
            vocabulary,
            counts,
            contexts,
            discounts,
            int(num_words @ word_counts),
            int(word_total),
            float(unknown_prob),
        )

    def score(
        self,
        documents: DataFrame,
        per_token: bool = False,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `score` and `base_score` for each row with a non-null id.

        `score` is the log10 probability of the whole text, and `base_score` is the same under a baseline
        unigram model with add-one smoothing. `per_token` adds the array column `token_scores`. Null
        and empty texts have only the end token. Duplicate input rows are all returned.
        """
        with ScratchStorage() as staging:
            hashed_df = staging.keep(
                build_text_parts(
                    select_texts(documents, id_column, text_column),
                    BLOCK_BYTES,
                    _build_hashed_block,
                )
            )
            blocks_df = keep(_with_word_ids(hashed_df, self.vocabulary))
        lookups = []
        for n in self.counts:
            lookups.append((self.counts[n], partial(_extract_ngrams, order=n)))
            lookups.append(
                (self.contexts[n], lambda block, n=n: _extract_ngrams(block, n)[:-1])
            )
        discounts = self.discounts
        word_total = self.word_total
        unknown_prob = self.unknown_probability
        add_one_total = self.train_tokens + count_entries(self.vocabulary.parts) + 1

        def score_block(
            _: int, block: Columns, lookup_results: list[Columns]
        ) -> pa.RecordBatch:
            doc_ids, lengths, tokens, _, word_counts = block

            def compute_probability(n: int) -> np.ndarray:
                if n == 1:
                    return np.where(
                        word_counts > 0,
                        discounts[1].probability(word_counts, word_total),
                        unknown_prob,
                    )[tokens]
                (count,), (total, weight) = lookup_results[2 * n - 4 : 2 * n - 2]
                backoff_prob = np.where(total > 0, weight, 1.0) * compute_probability(
                    n - 1
                )
                return np.where(
                    count > 0, discounts[n].probability(count, total), backoff_prob
                )

            offsets = lengths_to_offsets(lengths)
            scores = np.log10(compute_probability(max(discounts)))
            columns = {
                "doc_id": doc_ids,
                "n_tokens": lengths,
                "n_known": list_sums((word_counts > 0)[tokens], offsets),
                "base_score": list_sums(
                    np.log10((word_counts + 1) / add_one_total)[tokens], offsets
                ),
                "score": list_sums(scores, offsets),
            }
            return pa.record_batch(
                columns
                | ({"token_scores": list_array(scores, offsets)} if per_token else {})
            )

        return look_up(
            blocks_df,
            lookups,
            score_block,
            _SCORES_SCHEMA + (", token_scores array<double>" if per_token else ""),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory. It can be loaded once `model.json` exists."""
        self.vocabulary.parts.write.parquet(f"{path}/vocabulary")
        for n in self.counts:
            self.counts[n].parts.write.parquet(f"{path}/counts_{n}")
            self.contexts[n].parts.write.parquet(f"{path}/contexts_{n}")
        metadata = {
            "shards": self.vocabulary.shards,
            "discounts": [discounts.amounts for discounts in self.discounts.values()],
            "words": [self.train_tokens, self.word_total, self.unknown_probability],
        }
        StoragePath(
            self.vocabulary.parts.sparkSession, f"{path}/model.json"
        ).write_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        metadata = json.loads(StoragePath(spark, f"{path}/model.json").read_text())
        discounts = {
            n: Discounts(amounts) for n, amounts in enumerate(metadata["discounts"], 1)
        }

        def read_table(name: str, value_types: tuple[type, ...]) -> ShardedTable:
            return ShardedTable(
                spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/{name}"),
                metadata["shards"],
                value_types,
            )

        counts = {
            n: read_table(f"counts_{n}", _COUNT_VALUES) for n in discounts if n > 1
        }
        contexts = {n: read_table(f"contexts_{n}", _CONTEXT_VALUES) for n in counts}
        return cls(
            read_table("vocabulary", _WORD_VALUES),
            counts,
            contexts,
            discounts,
            *metadata["words"],
        )


def _build_hashed_block(chunk: pa.RecordBatch) -> Columns:
    """Tokenize and dictionary-encode a chunk into doc ids, token counts, token indices and distinct word hashes."""
    batches = [
        split_words(chunk["text"][rows])
        for rows in slice_by_bytes(chunk["text"], 1 << 20)
    ]
    lengths = np.concatenate([np.diff(batch.offsets) for batch in batches])
    hashes = np.insert(
        np.concatenate([batch.hashes for batch in batches]).view(np.int64),
        np.cumsum(lengths),
        END_HASH,
    )
    del batches
    unique_indices, tokens = unique_index_and_inverse(hashes)
    return [chunk["doc_id"].to_numpy(), lengths + 1, tokens, hashes[unique_indices]]


def _with_word_ids(blocks_df: DataFrame, vocabulary: ShardedTable) -> DataFrame:
    """Replace each block's word hashes with word ids and training counts; both are 0 for out-of-vocabulary words."""
    return look_up(
        blocks_df,
        [(vocabulary, lambda block: block[3:])],
        lambda part_id, block, lookup_results: serialize_part(
            part_id, len(block[2]), [*block[:3], *lookup_results[0]]
        ),
    )


def _build_vocabulary(
    blocks_df: DataFrame, aggregator: ShardedAggregator
) -> ShardedTable:
    def assign_word_ids(shard: int, columns: Columns) -> Columns:
        # Each shard assigns ids independently. Frequent words get small ids, which compress well.
        hashes, counts = columns
        ids = np.empty(len(counts), np.int64)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(len(counts)) * aggregator.shards + shard + 1
        )
        return [hashes, ids, counts]

    partial_counts_df = map_parts(
        blocks_df, lambda block: aggregator.send(block[3:], [np.bincount(block[2])])
    )
    return ShardedTable(
        keep(aggregator.gather(partial_counts_df, assign_word_ids)),
        aggregator.shards,
        _WORD_VALUES,
    )


def _extract_ngrams(block: Columns, order: int) -> Columns:
    """Return the word ids of the n-gram ending at each token."""
    _, lengths, tokens, word_ids, _ = block
    ids = word_ids[tokens]
    positions = concat_ranges(0, lengths)
    return [
        *(
            np.where(positions >= lag, np.roll(ids, lag), ids[-1])
            for lag in range(order - 1, 0, -1)
        ),
        ids,
    ]


def _count_ngrams(
    blocks_df: DataFrame, order: int, aggregator: ShardedAggregator
) -> ShardedTable:
    partial_counts_df = map_parts(
        blocks_df,
        lambda block: aggregator.send(
            _extract_ngrams(block, order), [np.ones_like(block[2])]
        ),
    )
    return ShardedTable(
        keep(aggregator.gather(partial_counts_df)), aggregator.shards, _COUNT_VALUES
    )


def _count_frequencies(table: ShardedTable) -> dict[int, int]:
    """Return the number of entries with each count.

    The result is safe to collect because N tokens produce fewer than sqrt(2N) distinct counts.
    """

    def build_histogram(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(columns[-1], return_counts=True)), ["seen", "entries"]
        )

    histograms_df = map_parts(table.parts, build_histogram, "seen long, entries long")
    return dict(sorted(histograms_df.groupBy("seen").sum("entries").collect()))


def _total_and_backoff_mass(
    total: np.ndarray, discount: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a context's denominator and the probability mass for unseen words, adding a pseudocount if `discount` is 0."""
    pseudocount = discount == 0
    return total + pseudocount, (discount + pseudocount) / (total + pseudocount)


def _build_context_table(
    order: int,
    counts: ShardedTable,
    lower_order_counts: ShardedTable,
    lower_order_contexts: ShardedTable | None,
    discounts: dict[int, Discounts],
    word_total: int,
) -> ShardedTable:
    """Compute each context's denominator and back-off weight.

    The weight is the context's back-off mass divided by the lower-order probability of the words not seen after it.
    """
    aggregator = ShardedAggregator(counts.shards, [np.add] * 3)
    lookups = [(lower_order_counts, lambda ngram: ngram[1:order])]
    if lower_order_contexts:
        lookups.append((lower_order_contexts, lambda ngram: ngram[1 : order - 1]))

    def emit_partial_sums(
        _: int, ngram: Columns, lookup_results: list[Columns]
    ) -> pa.RecordBatch:
        lower_order_prob = discounts[order - 1].probability(
            lookup_results[0][0], lookup_results[1][0] if order > 2 else word_total
        )
        return aggregator.send(
            ngram[: order - 1],
            [ngram[order], discounts[order].given_up(ngram[order]), lower_order_prob],
        )

    def compute_backoff_weights(_: int, sums: Columns) -> Columns:
        *context, count, discount, lower_order_prob = sums
        total, backoff_mass = _total_and_backoff_mass(count, discount)
        return [
            *context,
            total,
            backoff_mass / np.maximum(1 - lower_order_prob, np.finfo(float).eps),
        ]

    weights_df = aggregator.gather(
        look_up(counts.parts, lookups, emit_partial_sums), compute_backoff_weights
    )
    return ShardedTable(keep(weights_df), counts.shards, _CONTEXT_VALUES)
