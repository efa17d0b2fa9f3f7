"""Exact deduplication by a tree merge of sorted digest runs.

Each task sorts the digests of its texts into runs, which are then shuffled between 2^b nodes in binomial
exchanges. Each exchange partitions on the next few leading bits of the digest, and a node merges the runs
of the peers whose ids differ from its own only in those bits. Each digest range therefore has its own
merge tree, load stays balanced across nodes, and duplicates of a text collapse to one record per run.
Texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lower, substring

from marketlens.llm.arrays import (
    get_string_buffers,
    coalesce_batches,
    run_start_mask,
    string_array,
    iter_text_chunks,
)
from marketlens.llm.corpus import select_texts
from marketlens.llm.scratch import keep
from marketlens.llm.skew import salted_join_groups
from marketlens.runtime import shuffle_partitions

NODE_RECORDS = 1_000_000
FIRST_RUN_RECORDS = 50_000

# A key is a text's SHA-256 digest, followed by its length and CRC-32 to guard against hash collisions.
DIGEST_BYTES, KEY_BYTES = 32, 40
RECORD_DTYPE = np.dtype([("key", f"S{KEY_BYTES}"), ("rank", "<i8"), ("copies", "<i8")])

_RUNS_SCHEMA = "node bigint, run binary"
_GROUPS_SCHEMA = "key binary, rank bigint, group_size bigint"


def exact_duplicates(
    documents: DataFrame,
    stays: Literal["smallest", "largest"] = "smallest",
    ignore_ascii_case: bool = False,
    fan_in: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group identical texts and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    `stays` selects whether each group keeps its smallest or largest id. A node merges runs from at most
    `fan_in` peers. `text_sha256` is computed after any case folding, and texts are never truncated.
    Null and empty texts form one group. Duplicate input rows are all returned and counted. Rows with
    a null id are dropped.
    """
    if stays not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            "stays must be 'smallest' or 'largest', and fan_in at least 2."
        )
    # The merge keeps the smallest rank, and bitwise NOT reverses the order of ids without overflow.
    rank_fn = col if stays == "smallest" else bitwise_not
    compute_keys = partial(_compute_dedup_keys, ignore_ascii_case=ignore_ascii_case)
    keyed_df = keep(
        select_texts(documents, id_column, text_column).mapInArrow(
            compute_keys, "doc_id bigint, key binary"
        )
    )
    num_nodes = max(
        keyed_df.count() / NODE_RECORDS, shuffle_partitions(documents.sparkSession), 2
    )
    groups_df = keep(
        _tree_merge(
            keyed_df.select("key", rank_fn("doc_id").alias("rank")),
            math.ceil(math.log2(num_nodes)),
            fan_in,
        )
    )
    return salted_join_groups(
        keyed_df, groups_df, ["key"], "group_size", "doc_id"
    ).select(
        "doc_id",
        rank_fn("rank").alias("keep_id"),
        "group_size",
        (col("doc_id") == rank_fn("rank")).alias("kept"),
        lower(F.hex(substring("key", 1, DIGEST_BYTES))).alias("text_sha256"),
    )


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run, deduplicating on the full key to the minimum rank and total copy count."""
    records = np.concatenate(runs)
    # NumPy's stable sort of byte strings is a natural merge sort, so it detects and merges the existing runs.
    records = records[np.argsort(records["key"], kind="stable")]
    group_starts = np.flatnonzero(run_start_mask(records["key"]))
    merged = records[group_starts]
    merged["rank"] = np.minimum.reduceat(records["rank"], group_starts)
    merged["copies"] = np.add.reduceat(records["copies"], group_starts)
    return merged


def _compute_dedup_keys(
    batches: Iterator[pa.RecordBatch], ignore_ascii_case: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 4 << 20):
        normalized = (
            pc.ascii_lower(chunk["text"]) if ignore_ascii_case else chunk["text"]
        )
        keys = [
            hashlib.sha256(text).digest()
            + struct.pack(">II", len(text), zlib.crc32(text))
            for text in normalized.cast(pa.large_binary()).to_pylist()
        ]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "key": pa.array(keys, pa.binary())}
        )


def _tree_merge(records_df: DataFrame, bits: int, fan_in: int) -> DataFrame:
    step_bits = int(math.log2(fan_in))
    first_mask, *remaining_masks = [
        (1 << high) - (1 << max(high - step_bits, 0))
        for high in range(bits, 0, -step_bits)
    ]

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, FIRST_RUN_RECORDS):
            unsorted = np.ones(batch.num_rows, RECORD_DTYPE)
            unsorted["key"] = get_string_buffers(batch["key"])[0].view(
                RECORD_DTYPE["key"]
            )
            unsorted["rank"] = batch["rank"].to_numpy()
            node = zlib.crc32(unsorted["rank"].tobytes()) % (1 << bits)
            yield _partition_run(merge_runs([unsorted]), node, bits, first_mask)

    def exchange_runs(runs_df: DataFrame, mask: int) -> DataFrame:
        return runs_df.groupBy("node").applyInArrow(
            lambda key, received: pa.table(
                _partition_run(_merged(received), key[0].as_py(), bits, mask)
            ),
            _RUNS_SCHEMA,
        )

    runs_df = records_df.mapInArrow(build_initial_runs, _RUNS_SCHEMA)
    for mask in remaining_masks:
        runs_df = exchange_runs(runs_df, mask)
    return runs_df.groupBy("node").applyInArrow(_build_duplicate_groups, _GROUPS_SCHEMA)


def _partition_run(run: np.ndarray, node: int, bits: int, mask: int) -> pa.RecordBatch:
    """Partition a run by target node, found by replacing the `mask` bits of `node` with those of the digest prefix."""
    prefixes = np.ndarray(len(run), ">u4", run, strides=RECORD_DTYPE.itemsize).astype(
        np.int64
    ) >> (32 - bits)
    target_nodes = (node & ~mask) | (prefixes & mask)
    starts = np.flatnonzero(run_start_mask(target_nodes))
    partitions = [
        run[start:stop].tobytes() for start, stop in pairwise([*starts, len(run)])
    ]
    return pa.record_batch(
        {"node": target_nodes[starts], "run": pa.array(partitions, pa.binary())}
    )


def _merged(received: pa.Table) -> np.ndarray:
    return merge_runs(
        [np.frombuffer(run.as_buffer(), RECORD_DTYPE) for run in received["run"]]
    )


def _build_duplicate_groups(received: pa.Table) -> pa.Table:
    run = _merged(received)
    keys = string_array(
        run["key"].copy().view(np.uint8),
        KEY_BYTES * np.arange(len(run) + 1),
        pa.binary(),
    )
    return pa.table(
        {"key": keys, "rank": run["rank"].copy(), "group_size": run["copies"].copy()}
    )
