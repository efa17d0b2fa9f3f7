"""Exact substring deduplication with a distributed, sparse suffix array.

Only suffixes at anchors are sorted (see `suffix_anchors.py`), and only those whose prefix (`lead`)
occurs more than once. Each has two contexts: the bytes after the prefix (`ahead`) and the reversed
bytes before it (`behind`). Two windows are equal if and only if their anchors share a prefix and
match far enough in both directions. Every match is verified on the raw bytes.

Suffixes are range-partitioned by prefix using sampled boundaries, with one context as the
tie-breaker. Each bucket is then sorted on the other context by multikey quicksort. For every common
prefix length, this groups the matching suffixes while preserving their order by the first context,
so each suffix is adjacent to its best match for that length.

A prefix shared by many documents can span buckets. Suffixes with a long enough common prefix with
the first or last suffix of their bucket are therefore truncated to it and compared again with the
two contexts swapped. After a second truncation only combinations of bucket boundary contexts
remain, which are few enough to be compared one prefix group at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from marketlens.llm.arrays import coalesce_batches, iter_sorted_groups, iter_text_chunks
from marketlens.llm.corpus import select_texts
from marketlens.llm.multikey_sort import ByteRows, multikey_quicksort
from marketlens.llm.scratch import ScratchStorage, keep
from marketlens.llm.skew import salted_join_groups
from marketlens.llm.suffix_anchors import (
    ANCHORS_SCHEMA,
    MAX_WINDOW,
    find_anchors,
    anchor_prefix_length,
)
from marketlens.runtime import shuffle_partitions, with_broadcast_hint

BUCKET_SUFFIXES = 30_000

# Per pass: (context to partition by, context to sort each bucket by, whether it is the last pass).
_PASSES = (
    ("behind", "ahead", False),
    ("ahead", "behind", False),
    ("behind", "ahead", True),
)
_SUFFIXES_SCHEMA = (
    "doc_id bigint, position int, lead binary, ahead binary, behind binary"
)
_SUFFIXES_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "position": pa.int32(),
        "lead": pa.binary(),
        "ahead": pa.binary(),
        "behind": pa.binary(),
    }
)


def repeated_spans(
    documents: DataFrame,
    min_bytes: int = 400,
    bucket_size: int = BUCKET_SUFFIXES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and `spans` for each document with a repeated substring of at least `min_bytes` UTF-8 bytes.

    `spans` lists, in order, the `start` and exclusive `end` of the maximal byte ranges covered by such
    substrings. Every occurrence counts, including overlapping ones and those within a single text. Matches
    never cross document boundaries. Texts are searched in full; null, empty and short ones have no spans.
    A duplicate row counts as a second occurrence of its text. Rows with a null id are dropped.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}.")
    corpus = select_texts(documents, id_column, text_column)

    def find_partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            find_anchors(chunk, min_bytes)
            for chunk in iter_text_chunks(batches, 8 << 20)
        )

    with ScratchStorage() as scratch:
        anchors = scratch.keep(
            corpus.mapInArrow(find_partition_anchors, ANCHORS_SCHEMA)
        )
        span_dfs = [anchors.filter(col("fingerprint").isNull())]
        suffixes = scratch.keep(
            _extract_suffixes(
                corpus,
                _find_shared_anchors(anchors, scratch),
                anchor_prefix_length(min_bytes),
            )
        )
        for partition_key, sort_key, last_pass in _PASSES:
            matched = scratch.keep(
                _sort_and_match(
                    suffixes, partition_key, sort_key, last_pass, min_bytes, bucket_size
                )
            )
            span_dfs.append(matched.filter(col("end").isNotNull()))
            suffixes = matched.filter(col("lead").isNotNull()).drop("start", "end")
        return keep(
            _merged(
                reduce(
                    DataFrame.union,
                    (spans.select("doc_id", "start", "end") for spans in span_dfs),
                )
            )
        )


def remaining_bytes(
    documents: DataFrame,
    spans: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `spans` and `kept` (the bytes outside the spans) for each row with a non-null id."""
    joined = select_texts(documents, id_column, text_column).join(
        _broadcast_if_small(spans), "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _bytes_outside_spans(
            col("text"), col("spans"), whole_characters=False, min_words=0
        ).alias("kept"),
    )


def remove_spans(
    documents: DataFrame,
    spans: DataFrame,
    min_words: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove spans of at least `min_words` words from each document's text, preserving all columns.

    Partially covered characters are kept, so texts remain valid UTF-8. A document is dropped if
    removal leaves only whitespace in a previously non-blank text. Null texts stay null.
    """
    tmp_id, tmp_spans, tmp_had_text = (
        f"{name}_{uuid.uuid4().hex}" for name in ("id", "spans", "text")
    )
    joined = documents.join(
        _broadcast_if_small(spans).toDF(tmp_id, tmp_spans),
        col(id_column) == col(tmp_id),
        "left",
    )
    remaining = _bytes_outside_spans(
        col(text_column), col(tmp_spans), whole_characters=True, min_words=min_words
    )
    rewritten = joined.withColumns(
        {
            tmp_had_text: col(text_column).rlike(r"\S"),
            text_column: remaining.cast("string"),
        }
    )
    became_blank = col(tmp_had_text) & ~col(text_column).rlike(r"\S")
    return rewritten.filter(~coalesce(became_blank, lit(False))).drop(
        tmp_id, tmp_spans, tmp_had_text
    )


def _broadcast_if_small(spans: DataFrame) -> DataFrame:
    """Broadcast `spans` if it is small enough, to avoid shuffling the corpus."""
    return with_broadcast_hint(spans, spans.agg(F.sum(size("spans"))).first()[0] or 0)


def _find_shared_anchors(anchors: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Collect, per document, the `anchors` whose prefix fingerprint occurs more than once in the corpus."""
    fingerprinted = anchors.filter(col("fingerprint").isNotNull())
    duplicate_counts = scratch.keep(
        fingerprinted.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    anchor_list = collect_list(struct("start", "position", "end")).alias("anchors")
    return scratch.keep(
        salted_join_groups(
            fingerprinted, duplicate_counts, ["fingerprint"], "count", "doc_id"
        )
        .groupBy("doc_id")
        .agg(anchor_list)
    )


def _extract_suffixes(
    corpus: DataFrame, anchors: DataFrame, prefix_length: int
) -> DataFrame:
    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 4 << 20):
            rows, flat_anchors = (
                pc.list_parent_indices(chunk["anchors"]),
                chunk["anchors"].flatten(),
            )
            contents = chunk["text"].cast(pa.large_binary()).to_pylist()
            offsets = (field.to_numpy().tolist() for field in flat_anchors.flatten())
            anchor_records = list(
                zip((contents[row] for row in rows.to_numpy()), *offsets)
            )
            columns = [
                chunk["doc_id"].take(rows),
                flat_anchors.field("position"),
                [
                    text[position : position + prefix_length]
                    for text, _, position, _ in anchor_records
                ],
                [
                    text[position + prefix_length : end]
                    for text, _, position, end in anchor_records
                ],
                [
                    text[start:position][::-1]
                    for text, start, position, _ in anchor_records
                ],
            ]
            yield pa.record_batch(columns, _SUFFIXES_ARROW_SCHEMA)

    return corpus.join(anchors, "doc_id").mapInArrow(
        extract_partition, _SUFFIXES_SCHEMA
    )


def _sort_and_match(
    suffixes: DataFrame,
    partition_key: str,
    sort_key: str,
    last_pass: bool,
    window: int,
    bucket_size: int,
) -> DataFrame:
    """Run one pass. Each output row has a repeat's `start` and `end`, a suffix to compare across buckets, or both."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if last_pass:
            runs = iter_sorted_groups(batches, ["lead"])
        else:
            runs = (
                batch.slice(offset, bucket_size)
                for batch in batches
                for offset in range(0, len(batch), bucket_size)
            )
        for bucket in coalesce_batches(runs, bucket_size):
            yield _match_bucket(bucket, partition_key, sort_key, last_pass, window)

    if last_pass:
        partitioned = suffixes.repartition("lead")
    else:
        num_partitions = shuffle_partitions(suffixes.sparkSession)
        partitioned = suffixes.repartitionByRange(
            num_partitions, "lead", partition_key, "doc_id", "position"
        )
    return partitioned.sortWithinPartitions("lead", partition_key).mapInArrow(
        match_partition, f"{_SUFFIXES_SCHEMA}, start int, end int"
    )


def _match_bucket(
    bucket: pa.RecordBatch,
    partition_key: str,
    sort_key: str,
    last_pass: bool,
    window: int,
) -> pa.RecordBatch:
    prefix_length = anchor_prefix_length(window)
    min_context_bytes = window - prefix_length
    context = {name: ByteRows(bucket[name]) for name in (partition_key, sort_key)}
    match_lengths = {name: np.full(len(bucket), -1) for name in context}

    def record_matches(left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> None:
        lengths = {
            partition_key: context[partition_key].common_prefix(left, right),
            sort_key: lcp,
        }
        is_match = lengths[partition_key] + lcp >= min_context_bytes
        for name in match_lengths:
            for rows in left[is_match], right[is_match]:
                match_lengths[name][rows] = np.maximum(
                    match_lengths[name][rows], lengths[name][is_match]
                )

    is_group_start = np.append(
        True,
        pc.not_equal(bucket["lead"][1:], bucket["lead"][:-1]).to_numpy(
            zero_copy_only=False
        ),
    )
    multikey_quicksort(context[sort_key], is_group_start, record_matches)

    next_pass = {
        name: np.full(len(bucket), None) for name in ("lead", partition_key, sort_key)
    }
    in_next_pass = np.zeros(len(bucket), bool)
    if not last_pass:
        max_lcp = _max_cross_bucket_lcp(context[partition_key], is_group_start)
        candidates = []
        for row in np.flatnonzero(
            (max_lcp >= 0) & (max_lcp + context[sort_key].lengths >= min_context_bytes)
        ):
            strings = [bucket[name][row].as_py() for name in next_pass]
            candidates.append((strings[0], strings[1][: max_lcp[row]], strings[2], row))
        for *strings, row in _drop_dominated_suffixes(candidates):
            in_next_pass[row] = True
            (
                next_pass["lead"][row],
                next_pass[partition_key][row],
                next_pass[sort_key][row],
            ) = strings

    position = bucket["position"].to_numpy()
    unmatched = match_lengths[partition_key] < 0
    columns = {
        "doc_id": bucket["doc_id"],
        "position": position,
        **{
            name: pa.array(next_pass[name], pa.binary())
            for name in ("lead", "ahead", "behind")
        },
        "start": pa.array(
            position - match_lengths["behind"], pa.int32(), mask=unmatched
        ),
        "end": pa.array(
            position + prefix_length + match_lengths["ahead"],
            pa.int32(),
            mask=unmatched,
        ),
    }
    return pa.record_batch(columns).filter(in_next_pass | ~unmatched)


def _max_cross_bucket_lcp(context: ByteRows, is_group_start: np.ndarray) -> np.ndarray:
    """Bound each context's longest common prefix (LCP) with any in another bucket; -1 if its `lead` cannot occur there."""
    group_ids = np.cumsum(is_group_start)
    max_lcp = np.full(len(is_group_start), -1)
    for boundary in 0, len(is_group_start) - 1:
        rows = np.flatnonzero(group_ids == group_ids[boundary])
        max_lcp[rows] = np.maximum(max_lcp[rows], context.common_prefix(rows, boundary))
    return max_lcp


def _drop_dominated_suffixes(suffixes: list[tuple]) -> list[tuple]:
    """Drop each (prefix, context, context, row) made redundant by an otherwise equal suffix that extends one context."""
    for equal_idx, extended_idx in (1, 2), (2, 1):
        ordered = sorted(suffixes, key=itemgetter(0, equal_idx, extended_idx))
        suffixes = [
            suffix
            for suffix, successor in pairwise(ordered)
            if (suffix[0], suffix[equal_idx]) != (successor[0], successor[equal_idx])
            or not successor[extended_idx].startswith(suffix[extended_idx])
        ] + ordered[-1:]
    return suffixes


def _merged(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    runs = spans.withColumn("opens", is_run_start).withColumn(
        "run", F.sum("opens").over(doc_window)
    )
    merged = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool, min_words: int
) -> Column:
    """Return the bytes of `text` outside `spans`. Only texts that have spans are sent to the Python UDF."""
    strip_spans = partial(
        _remove_byte_spans, whole_characters=whole_characters, min_words=min_words
    )

    @arrow_udf("binary")
    def strip_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(contents.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                strip_spans(content, doc_spans) if content else None
                for content, doc_spans in pairs
            ],
            pa.binary(),
        )

    content = text.cast("binary")
    return coalesce(
        strip_spans_udf.asNondeterministic()(when(spans.isNotNull(), content), spans),
        content,
    )


def _remove_byte_spans(
    content: bytes, spans: list[dict[str, int]], whole_characters: bool, min_words: int
) -> bytes:
    segments, cursor = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        while (
            whole_characters
            and start < min(end, len(content))
            and content[start] & 0xC0 == 0x80
        ):
            start += 1
        while (
            whole_characters
            and start < end < len(content)
            and content[end] & 0xC0 == 0x80
        ):
            end -= 1
        if not min_words or len(content[start:end].split(None, min_words)) >= min_words:
            segments.append(content[cursor:start])
            cursor = end
    return b"".join([*segments, content[cursor:]])
