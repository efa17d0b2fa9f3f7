"""Pack documents into training sequences, ordered along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions, and the resulting point is
mapped to a Hilbert key. Documents are range-sorted by that key and concatenated, so a sequence holds
documents with similar vocabulary. Only the final sequence can need padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketlens.llm.arrays import (
    get_string_buffers,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_by_bytes,
    string_array,
)
from marketlens.llm.corpus import select_texts
from marketlens.llm.hilbert import hilbert_keys
from marketlens.llm.scratch import keep
from marketlens.llm.tokenizer import AutomatonTokenizer
from marketlens.runtime import shuffle_partitions

TOKENS_PER_RANGE = 64_000_000
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 20

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, ids binary"
)
_EXACT_DOUBLE_BITS = 53


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve on a grid of 2^`bits` cells per axis, over a seeded random projection of `buckets` token counts."""

    dimensions: int = 4
    bits: int = 9
    buckets: int = 1 << 14
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.dimensions * self.bits <= 40:
            raise ValueError("dimensions * bits must be from 1 to 40.")

    def keys(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each list of token ids."""
        buckets = (
            mix64(np.arange(ids.max(initial=0) + 1)) % np.uint64(self.buckets)
        ).astype(np.int64)
        flat_indices, counts = np.unique(
            parent_indices(lengths) * self.buckets + buckets[ids], return_counts=True
        )
        row, bucket = np.divmod(flat_indices, self.buckets)
        # Square roots of relative frequencies form a unit vector, so each projection is roughly standard normal.
        weights = np.sqrt(counts / lengths[row])
        axes = np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, self.buckets)
        )
        points = np.stack(
            [np.bincount(row, weights * axis[bucket], len(lengths)) for axis in axes],
            axis=1,
        )
        grid_size = 1 << self.bits
        return hilbert_keys(
            np.minimum((1 + np.tanh(points * 0.85)) / 2 * grid_size, grid_size - 1),
            self.bits,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: AutomatonTokenizer,
    end_id: int,
    sequence_length: int = 2048,
    curve: HilbertCurve = HilbertCurve(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (a slice of one document within one sequence).

    Columns: `doc_id`; `start` and `length` within the document's `doc_tokens` ids, which end with
    `end_id`; `sequence_id` and the `offset` within that sequence, both contiguous from 0; `curve_key`;
    and `ids`, as little-endian unsigned 32-bit integers.

    A null or empty text yields only `end_id`, and a long text spans as many sequences as needed. Ties
    on the curve key are broken by a hash of the id, so results do not depend on partitioning.
    Duplicate rows are each packed. Rows with a null id are dropped.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "sequence_length must be positive, and end_id must not be negative."
        )
    id_dtype = np.dtype("<u2" if max(tokenizer.size - 1, end_id) < 1 << 16 else "<u4")

    def tokenize_with_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in tokenizer.encode_batches(batches):
            ids = batch["ids"].flatten().to_numpy()
            lengths = batch["ids"].value_lengths().to_numpy().astype(np.int64)
            terminated_ids = np.insert(ids.astype(id_dtype), np.cumsum(lengths), end_id)
            binary_ids = string_array(
                terminated_ids,
                lengths_to_offsets(lengths + 1) * id_dtype.itemsize,
                pa.binary(),
            )
            columns = [
                batch["doc_id"],
                curve.keys(ids, lengths),
                lengths + 1,
                binary_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "curve_key", "doc_tokens", "ids"])

    tokenized = select_texts(documents, id_column, text_column).mapInArrow(
        tokenize_with_keys,
        "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )
    # Salt the low bits with a hash so that even duplicates of one text can be split across ranges.
    num_salts = 1 << (_EXACT_DOUBLE_BITS - curve.dimensions * curve.bits)
    sort_key = col("curve_key") * num_salts + pmod(xxhash64("doc_id"), lit(num_salts))
    bucketed = _with_range_id(
        keep(tokenized).withColumn("place", sort_key.cast("double"))
    )
    range_totals = sorted(
        bucketed.groupBy("stretch").agg(F.sum("doc_tokens")).collect()
    )
    range_offsets = dict(
        zip(
            (row[0] for row in range_totals),
            accumulate((row[1] for row in range_totals), initial=0),
        )
    )
    ordered = bucketed.repartition("stretch").sortWithinPartitions("place", "doc_id")
    return ordered.mapInArrow(
        lambda batches: _split_into_pieces(
            batches, range_offsets, sequence_length, id_dtype
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Columns: `sequence_id`, `n_tokens`, `doc_ids` in order, and `ids` in the same encoding as the pieces.
    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("all")
    )
    n_tokens = col("n_tokens")
    ids = aggregate("all", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)
    padded_ids = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id",
        n_tokens,
        col("all.doc_id").alias("doc_ids"),
        padded_ids.alias("ids"),
    )


def _with_range_id(df: DataFrame) -> DataFrame:
    """Add a range id from sampled sort keys. Unlike those of Spark's own sort, the ranges are stable across jobs."""
    num_documents, num_tokens = df.agg(count("*"), F.sum("doc_tokens")).first()
    target_ranges = max(
        math.ceil((num_tokens or 0) / TOKENS_PER_RANGE),
        8 * shuffle_partitions(df.sparkSession),
    )
    sample_size = min(target_ranges, MAX_RANGES) * SAMPLES_PER_RANGE
    sample = (
        df.select("place")
        .sample(min(1.0, sample_size / max(num_documents, 1)), seed=0)
        .toArrow()
    )
    boundaries = np.unique(
        np.append(np.sort(sample["place"].to_numpy())[::SAMPLES_PER_RANGE], 0.0)
    )
    splits = [-math.inf, *boundaries.tolist(), math.inf]
    return Bucketizer(splits=splits, inputCol="place", outputCol="stretch").transform(
        df
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    range_offsets: dict[float, int],
    sequence_length: int,
    id_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    next_offsets = dict(range_offsets)
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in slice_by_bytes(input_batch["ids"], 4 << 20)
    ):
        range_ids = batch["stretch"].to_numpy()
        doc_lengths = batch["doc_tokens"].to_numpy()
        doc_starts = np.empty(len(doc_lengths), np.int64)
        for rows in np.split(
            np.arange(len(doc_lengths)), np.flatnonzero(run_start_mask(range_ids))[1:]
        ):
            offsets = next_offsets[range_ids[rows[0]]] + lengths_to_offsets(
                doc_lengths[rows]
            )
            doc_starts[rows], next_offsets[range_ids[rows[0]]] = (
                offsets[:-1],
                offsets[-1],
            )

        first_sequence_ids = doc_starts // sequence_length
        piece_counts = (
            (doc_starts + doc_lengths - 1) // sequence_length - first_sequence_ids + 1
        )
        doc_indices = parent_indices(piece_counts)
        sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        lengths = (
            np.minimum(
                (doc_starts + doc_lengths)[doc_indices],
                (sequence_ids + 1) * sequence_length,
            )
            - piece_starts
        )
        ids = get_string_buffers(batch["ids"])[0].view(id_dtype).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts - sequence_ids * sequence_length,
                "curve_key": batch["curve_key"].take(doc_indices),
                "ids": string_array(ids, 4 * lengths_to_offsets(lengths), pa.binary()),
            }
        )
