"""Feature binning for tree training: examples are stored compactly as bin codes in cached blocks."""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, xxhash64

from marketlens.ml.batches import as_matrix, iter_chunks, vector_to_struct
from marketlens.operators.sampling import uniform_hash

CHUNKS_PER_BLOCK = 32
# Smaller blocks are merged, since every tree makes on the order of a hundred array calls per block and level.
MIN_BLOCK_ROWS = 49_152
# A partition emits one histogram per node regardless of its row count, so partitions are large: about 70 MB.
MAX_PARTITION_ROWS = 1_000_000
MIN_PARTITION_ROWS = 100_000

_MIN_SAMPLE_ROWS = 10_000
_MAX_SAMPLE_VALUES = 10_000_000


class Block(NamedTuple):
    """A block of binned examples. Feature f is stored in `codes[slots[f]]`; mutually exclusive features share a slot.

    `tickets` are seeded hashes of the row ids, used as random numbers. `margins` are the current boosting predictions.
    """

    codes: np.ndarray
    slots: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray
    margins: np.ndarray | float = 0.0


class Bins:
    """Indexes the thresholds of all features from 1. A value's code is the index of the last threshold below it, or 0.

    Values are cast to single precision, so sums that differ only in summation order compare equal
    and cannot shift a threshold between runs.
    """

    def __init__(self, thresholds: Sequence[np.ndarray]) -> None:
        sizes = [len(feature_thresholds) for feature_thresholds in thresholds]
        self.width = len(sizes)
        self.count = 1 + sum(sizes)
        self.dtype = np.min_scalar_type(self.count)
        self.first = np.cumsum([1, *sizes])
        self.feature = np.append(0, np.repeat(np.arange(self.width), sizes))
        self.threshold = np.concatenate([[np.inf], *thresholds])
        # For each code, the number of remaining codes of the same feature, including itself.
        self.span = np.concatenate(
            [[0], *(np.arange(size, 0, -1) for size in sizes)]
        ).astype(self.dtype)

    def entries(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of nonzero bin codes per row, and those codes in row-major order."""
        values = features.astype(np.float32)
        sizes = np.diff(self.first)
        # Most features have a single threshold, so one comparison bins all of those.
        min_thresholds = np.where(
            sizes > 0, self.threshold.take(self.first[:-1], mode="clip"), np.nan
        )
        has_code = ~(values <= min_thresholds) & ~np.isnan(min_thresholds)
        codes = np.tile(self.first[:-1].astype(self.dtype), (len(values), 1))
        for feature in np.flatnonzero(sizes > 1):
            start, end = self.first[feature : feature + 2]
            codes[:, feature] = (
                np.searchsorted(self.threshold[start:end], values[:, feature])
                + start
                - 1
            )
        return np.count_nonzero(has_code, axis=1), codes[has_code]

    def block(
        self,
        row_sizes: np.ndarray,
        entries: np.ndarray,
        labels: np.ndarray,
        row_hashes: np.ndarray,
    ) -> Block:
        """Pack `entries` into a block. Consecutive features share a slot unless a row has a nonzero code in two."""
        rows = np.repeat(np.arange(len(row_sizes)), row_sizes)
        features = self.feature[entries]
        same_row = rows[1:] == rows[:-1]
        last_conflict = np.full(self.width, -1)
        np.maximum.at(last_conflict, features[1:][same_row], features[:-1][same_row])
        slot_starts = [0]
        for feature, conflict in enumerate(last_conflict):
            if conflict >= slot_starts[-1]:
                slot_starts.append(feature)
        slots = np.searchsorted(slot_starts, np.arange(self.width), "right") - 1
        codes = np.zeros((len(slot_starts), len(row_sizes)), self.dtype)
        codes[slots[features], rows] = entries
        return Block(codes, slots, labels, row_hashes.view(np.uint64))


class Bitmaps:
    """Bitmaps of the rows in a block that exceed each threshold, built lazily and shared by all trees."""

    def __init__(self, bins: Bins, block: Block) -> None:
        self.bins, self.block = bins, block
        self._exceeding = np.empty(
            (bins.count, math.ceil(len(block.labels) / 8)), np.uint8
        )
        self._made: set[int] = set()

    def paths(self, levels: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's decision path through up to eight levels of split codes.

        Bit d is set if the row exceeds its split on level d. The path so far indexes that level's split codes.
        """
        num_rows = len(self.block.labels)
        paths = np.zeros(num_rows, np.uint8)
        node_masks = np.empty((1 << len(levels), self._exceeding.shape[1]), np.uint8)
        node_masks[0] = 255
        for codes in levels:
            left = node_masks[: len(codes)]
            right = node_masks[len(codes) : 2 * len(codes)]
            left ^= np.bitwise_and(left, self._of(codes), out=right)
            paths += np.unpackbits(np.bitwise_or.reduce(right), count=num_rows) * len(
                codes
            )
        return paths

    def _of(self, codes: np.ndarray) -> np.ndarray:
        bins, block = self.bins, self.block
        for code in set(codes.tolist()) - self._made:
            # Codes are unsigned, so the subtraction wraps a lower code around to a value outside the span.
            self._exceeding[code] = np.packbits(
                block.codes[block.slots[bins.feature[code]]] - code < bins.span[code]
            )
            self._made.add(code)
        return self._exceeding.take(codes, axis=0)


@dataclass(frozen=True)
class BinnedExamples:
    """A DataFrame of examples with its bins, row count, and label range and mean."""

    examples: DataFrame
    bins: Bins
    seed: int
    count: int
    lowest: float
    highest: float
    mean: float

    @classmethod
    def of(
        cls, examples: DataFrame, max_bins: int, seed: int, classify: bool
    ) -> BinnedExamples:
        """Fit thresholds to quantiles of a bounded, seeded sample. Every non-constant feature gets at least one."""
        feature_stats, non_binary_count, count, *label_stats = examples.agg(
            Summarizer.metrics("min", "max").summary(col("features")),
            count_if(~col("label").isin(0, 1)),
            F.count("*"),
            *(agg_func("label") for agg_func in (F.min, F.max, avg)),
        ).first()
        if classify and non_binary_count:
            raise ValueError("A classifier needs rows labelled 0 or 1.")
        bounds = np.array([bound.toArray() for bound in feature_stats], np.float32)
        sample_size = min(
            max(max_bins**2, _MIN_SAMPLE_ROWS), _MAX_SAMPLE_VALUES // bounds.shape[1]
        )
        sample_table = (
            examples.filter(uniform_hash("id", seed + 1) * count <= sample_size)
            .select(vector_to_struct())
            .toArrow()
        )
        sample = (
            as_matrix(sample_table["features"]).astype(np.float32)
            if sample_table.num_rows
            else bounds
        )
        columns = (
            values if values.min() < values.max() else min_max
            for values, min_max in zip(sample.T, bounds.T)
        )
        return cls(
            examples,
            Bins([_compute_bin_thresholds(values, max_bins) for values in columns]),
            seed,
            count,
            *label_stats,
        )

    def blocks(self, num_tasks: int) -> RDD[Block]:
        """Return all rows as blocks, in the fewest partitions that keep `num_tasks` parallel tasks busy."""
        bins = self.bins

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            binned = (
                (*bins.entries(features), *rest)
                for batch in batches
                for features, *rest in iter_chunks(batch)
            )
            while chunks := list(islice(binned, CHUNKS_PER_BLOCK)):
                yield pa.record_batch(
                    {
                        "block": [
                            pickle.dumps(
                                tuple(bins.block(*map(np.concatenate, zip(*chunks))))
                            )
                        ]
                    }
                )

        num_waves = math.ceil(self.count / (num_tasks * MAX_PARTITION_ROWS))
        num_partitions = min(
            num_waves * num_tasks, math.ceil(self.count / MIN_PARTITION_ROWS)
        )
        input_df = self.examples.select(
            vector_to_struct(),
            col("label").cast("double"),
            xxhash64("id", lit(self.seed)),
        )
        blocks_df = input_df.mapInArrow(encode_blocks, "block binary").repartition(
            num_partitions
        )
        return blocks_df.rdd.map(
            lambda row: Block(*pickle.loads(row.block))
        ).mapPartitions(_coalesce_blocks)

    def unit(self, max_target: float) -> float:
        """Return the power-of-two quantization step for targets up to `max_target`.

        Sums of quantized targets over all rows are integers that a double represents exactly, so they
        are identical in any summation order and on any cluster.
        """
        return 2.0 ** (math.frexp(max_target)[1] + (self.count + 32).bit_length() - 52)


def _coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Merge small blocks that have the same slot layout."""

    def concat_blocks(group: list[Block]) -> Block:
        codes, slots, labels, row_hashes, _ = zip(*group)
        return Block(
            np.hstack(codes), slots[0], np.hstack(labels), np.hstack(row_hashes)
        )

    pending = defaultdict(list)
    for block in blocks:
        pending[layout := block.slots.tobytes()].append(block)
        if sum(len(part.labels) for part in pending[layout]) >= MIN_BLOCK_ROWS:
            yield concat_blocks(pending.pop(layout))
    yield from map(concat_blocks, pending.values())


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints that form equal-frequency bins. Duplicate thresholds at a frequent value are shifted up."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    steps = np.arange(1, max_bins)
    quantile_indices = np.searchsorted(
        (np.cumsum(counts) - counts / 2)[1:], steps * len(values) / max_bins, "right"
    )
    split_indices = np.maximum.accumulate(quantile_indices - steps) + steps
    return midpoints[split_indices[split_indices < len(midpoints)]]
