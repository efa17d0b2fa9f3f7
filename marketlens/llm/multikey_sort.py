"""Multikey quicksort of byte strings (Bentley and Sedgewick, 1997), vectorized across all unsorted partitions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marketlens.llm.arrays import get_string_buffers, run_start_mask


class ByteRows:
    """Short byte strings stored as matrix rows. Bytes past the end of a string are unspecified."""

    def __init__(self, strings: pa.Array) -> None:
        data, offsets = get_string_buffers(strings)
        self.lengths = np.diff(offsets)
        width = int(self.lengths.max(initial=0)) + 1
        self._matrix = sliding_window_view(
            np.append(data, np.zeros(width, np.uint8)), width
        )[offsets[:-1]]

    def common_prefix(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        mismatches = self._matrix[left] != self._matrix[right]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self.lengths[left], self.lengths[right]),
        )

    def byte_at(self, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return each row's byte at the given depth, or -1 past the end of the string."""
        return np.where(
            depths < self.lengths[rows], self._matrix[rows, depths].astype(np.int16), -1
        )


def multikey_quicksort(
    strings: ByteRows,
    is_start: np.ndarray,
    on_adjacent: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
) -> np.ndarray:
    """Return the indices that stably sort each run of strings. `is_start` marks the first row of each run.

    Each partition skips its common prefix and is split three ways, using the next byte of its middle
    string as the pivot. Whenever rows become adjacent within a partition, `on_adjacent` is called with
    their indices and longest common prefix (LCP) length. All strings with a given prefix form a single
    partition at some point, and are then still in input order.
    """
    order = np.arange(len(is_start))
    positions = order.copy()
    last_compared = np.full(len(is_start), -1)
    lcp = np.zeros(len(is_start), np.int64)
    while (unsorted := ~(is_start & np.append(is_start[1:], True))).any():
        positions = positions[unsorted]
        is_start = is_start[unsorted]
        rows = order[positions]
        starts = np.flatnonzero(is_start)
        partition_ids = np.cumsum(is_start) - 1

        newly_adjacent = np.flatnonzero(
            ~is_start & (last_compared[rows] != np.roll(rows, 1))
        )
        left = rows[newly_adjacent - 1]
        right = rows[newly_adjacent]
        last_compared[right], lcp[right] = left, strings.common_prefix(left, right)
        on_adjacent(left, right, lcp[right])

        depth = np.minimum.reduceat(
            np.where(is_start, strings.lengths[rows], lcp[rows]), starts
        )
        byte = strings.byte_at(rows, depth[partition_ids])
        pivot = byte[(starts + np.append(starts[1:], len(rows))) // 2]
        # Exhausted strings sort before the less, equal and greater buckets, and are then in their final positions.
        buckets = 4 * partition_ids + np.where(
            byte < 0, 0, 2 + np.sign(byte - pivot[partition_ids])
        )
        permutation = np.argsort(buckets, kind="stable")
        order[positions] = rows[permutation]
        is_active = byte[permutation] >= 0
        positions = positions[is_active]
        is_start = run_start_mask(buckets[permutation][is_active])
    return order
