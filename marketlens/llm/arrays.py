"""Vectorised helpers for processing Arrow batches in Spark tasks.

Variable-length lists are stored as a flat array plus `offsets`: list i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN
    hashes ^= hashes >> 30
    hashes *= _MIX_FIRST
    hashes ^= hashes >> 27
    hashes *= _MIX_SECOND
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of 64-bit integers, using a much faster plain sort with indices in the low bits."""
    index_bits = len(keys).bit_length()
    indices = np.arange(len(keys), dtype=np.uint64)
    order = None
    digits = (keys - keys.min(initial=0)).view(np.uint64)
    while order is None or digits.any():
        packed = (digits if order is None else digits[order]) << index_bits
        packed |= indices
        packed.sort()
        packed &= np.uint64((1 << index_bits) - 1)
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
        digits >>= 64 - index_bits
    return order


def unique_index_and_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct 64-bit key, in ascending key order, and each key's dense rank."""
    order = stable_argsort(keys)
    is_run_start = run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], ranks


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def slice_by_bytes(strings: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return evenly sized row slices of up to roughly `max_bytes` each. A longer string is never split."""
    cumulative_sizes = get_string_buffers(strings)[1] + np.arange(len(strings) + 1)
    num_slices = -(-cumulative_sizes[-1] // max_bytes)
    boundaries = np.unique(
        np.searchsorted(
            cumulative_sizes, np.linspace(0, cumulative_sizes[-1], num_slices + 1)
        )
    )
    return (slice(int(start), int(stop)) for start, stop in pairwise(boundaries))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to bound task memory."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by `keys`. Much cheaper than a Spark call per small group."""
    buffer: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(*columns)).tolist(), batch.num_rows]
        ):
            key = [column[start] for column in columns]
            if buffer and key != current_key:
                yield _concat_batches(buffer)
                buffer = []
            current_key = key
            buffer.append(batch.slice(start, stop - start))
    if buffer:
        yield _concat_batches(buffer)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_rows` rows. Never splits a batch or yields an empty one."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield _concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
