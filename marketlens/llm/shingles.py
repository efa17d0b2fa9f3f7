"""Word shingle sets and bounds on their Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import (
    GOLDEN,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from marketlens.llm.words import split_words

MIN_BAND_RATIO = Fraction(3, 2)
PART_COUNT_FACTOR = 1.25


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build each text's shingle set. A text under `shingle_words` words yields one shingle, or none if it has no words."""
        words = split_words(texts)
        lengths = np.diff(words.offsets)
        padding = shingle_words - 1
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
        rolling = padded[: len(padded) - padding]
        for step in range(1, shingle_words):
            rolling = rolling * GOLDEN + padded[step : len(padded) - padding + step]
        counts = np.maximum(lengths - padding, lengths > 0)
        hashes = mix64(
            rolling[
                concat_ranges(
                    words.offsets[:-1] + padding * np.arange(len(lengths)), counts
                )
            ]
        )
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct = run_start_mask(hashes)
        distinct[offsets[:-1][counts > 0]] = True
        sizes = list_sums(distinct, offsets)
        return cls(hashes[distinct], lengths_to_offsets(sizes), sizes)

    def digests(self) -> list[np.ndarray]:
        """Return two independent 64-bit hashes of each set."""
        return [
            list_sums(hashes, self.offsets).view(np.int64)
            for hashes in (self.hashes, mix64(self.hashes))
        ]

    def part_signatures(
        self, rows: np.ndarray, part_counts: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Split each set in `rows` into `part_counts` hash ranges and return one signature per range."""
        hashes = self.hashes[concat_ranges(self.offsets[rows], self.sizes[rows])]
        part_idx = (hashes >> 32).view(np.int64) * np.repeat(
            part_counts, self.sizes[rows]
        ) >> 32
        sums = mix64(concat_ranges(seeds << 32, part_counts))
        np.add.at(
            sums,
            part_idx
            + np.repeat(lengths_to_offsets(part_counts)[:-1], self.sizes[rows]),
            hashes,
        )
        return (mix64(sums) >> 8).view(np.int64)

    def bitmaps(self, num_words: int) -> np.ndarray:
        """Build an XOR bitmap per set. Hamming distance is a lower bound on the size of the symmetric difference."""
        bitmaps = np.zeros(len(self.sizes) * num_words, np.uint64)
        word_idx = (self.hashes >> 6).view(np.int64) % num_words
        np.bitwise_xor.at(
            bitmaps,
            parent_indices(self.sizes) * num_words + word_idx,
            np.uint64(1) << (self.hashes & np.uint64(63)),
        )
        return bitmaps.reshape(-1, num_words)

    def intersections(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the non-empty set at `row` with each candidate set."""
        row_hashes = self.hashes[self.offsets[row] : self.offsets[row + 1]]
        candidate_hashes = self.hashes[
            concat_ranges(self.offsets[candidates], self.sizes[candidates])
        ]
        is_shared = (
            row_hashes[
                np.minimum(
                    np.searchsorted(row_hashes, candidate_hashes), len(row_hashes) - 1
                )
            ]
            == candidate_hashes
        )
        return list_sums(is_shared, lengths_to_offsets(self.sizes[candidates]))


class SizeBands:
    """Geometric bands of set sizes, wide enough that similar sets fall in the same or adjacent bands.

    A pair is compared in the band of its larger set. `differences[band]` is the maximum symmetric
    difference size of a similar pair in that band, and the part count `parts[band]` is somewhat larger.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._shared = ratio.numerator
        self._whole = ratio.denominator
        lower_bounds = [1]
        while lower_bounds[-1] < 1 << 31:
            lower_bounds.append(
                math.ceil(lower_bounds[-1] * max(MIN_BAND_RATIO, 1 / ratio))
            )
        self.lowest = np.array(lower_bounds[:-1])
        self.highest = np.array(lower_bounds[1:]) - 1
        self.differences = self.most_differences(
            self.highest, np.arange(len(self.highest))
        )
        self.parts = (
            np.ceil(PART_COUNT_FACTOR * (self.differences + 1)).astype(np.int64) + 1
        )

    def are_similar(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair meets the Jaccard threshold, using exact integer arithmetic."""
        return (
            intersection_sizes * self._whole
            >= (size_sums - intersection_sizes) * self._shared
        )

    def visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (rows, bands), assigning each non-empty set to its band and to the next if it could match there."""
        rows = np.flatnonzero(sizes)
        bands = np.searchsorted(self.highest, sizes[rows])
        can_match_next = (
            sizes[rows] * self._whole >= (self.highest[bands] + 1) * self._shared
        )
        return np.append(rows, rows[can_match_next]), np.append(
            bands, bands[can_match_next] + 1
        )

    def most_differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between each set and a similar set in the given band."""
        distance_numerator = self._whole - self._shared
        return np.minimum(
            sizes * distance_numerator // self._shared,
            (sizes + self.highest[bands])
            * distance_numerator
            // (self._whole + self._shared),
        )
