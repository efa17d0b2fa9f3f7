"""Select the sparse set of suffixes to sort when searching for long repeated substrings.

Each window of a text is anchored at its minimum-hash substring of `anchor_prefix_length` bytes
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). The choice depends only on the window's content,
so equal windows have their anchor at the same offset, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import (
    get_string_buffers,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)
from marketlens.llm.words import hash_ranges

ANCHORS_SCHEMA = "doc_id bigint, start int, position int, end int, fingerprint bigint"

# A hash and an offset are packed into 32 bits, so texts are scanned in pieces whose offsets fit in 16 bits.
PIECE_BYTES = 1 << 16
MAX_WINDOW = PIECE_BYTES // 2
_MULTIPLIERS = mix64(np.arange(8)).astype(np.uint32) | np.uint32(1)


def anchor_prefix_length(window: int) -> int:
    """Return a power-of-two prefix length, long enough to be selective but leaving many candidate offsets per window."""
    return min(64, 1 << max(window // 4, 1).bit_length() - 1)


def find_anchors(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return one row per anchor: its byte `position`, prefix `fingerprint`, and the `start` and `end` of its windows.

    Text that repeats with a short period would produce one anchor per period. Such a span is
    guaranteed to be a repeat, so all but its beginning is collapsed into one row with a null fingerprint.
    """
    data, bounds = get_string_buffers(chunk["text"])
    offsets = np.arange(PIECE_BYTES, dtype=np.uint32)
    piece_starts = range(0, len(data) - window + 1, PIECE_BYTES - window + 1)
    anchors = [
        _scan(data[base : base + PIECE_BYTES], bounds - base, window, offsets)
        for base in piece_starts
    ]
    row, start, position, end, periodic = np.concatenate(
        [np.zeros((5, 0), np.int32), *anchors], axis=1, dtype=np.int32
    )
    fingerprints = hash_ranges(
        data, bounds[row] + position, np.full(len(row), anchor_prefix_length(window))
    ).view(np.int64)
    columns = [
        chunk["doc_id"].take(row),
        start,
        position,
        end,
        pa.array(fingerprints, mask=periodic == 1),
    ]
    return pa.record_batch(
        columns, ["doc_id", "start", "position", "end", "fingerprint"]
    )


def _scan(
    piece: np.ndarray, bounds: np.ndarray, window: int, offsets: np.ndarray
) -> np.ndarray:
    prefix_length = anchor_prefix_length(window)
    hashes = piece.astype(np.uint32)
    for level in range(prefix_length.bit_length() - 1):
        hashes = hashes[: -(1 << level)] * _MULTIPLIERS[level] + hashes[1 << level :]
    hashes *= _MULTIPLIERS[-1]
    minima = _sliding_minimum(
        hashes & np.uint32(0xFFFF0000) | offsets[: len(hashes)],
        window - prefix_length + 1,
    )

    local_bounds = bounds[
        np.searchsorted(bounds, 0) : np.searchsorted(bounds, len(piece))
    ]
    splits = np.concatenate(
        [
            np.flatnonzero(run_start_mask(minima)),
            local_bounds,
            local_bounds - window + 1,
            [len(minima)],
        ]
    )
    splits = np.unique(np.clip(splits, 0, len(minima)))
    start, end = splits[:-1], splits[1:] - 1 + window
    row = np.searchsorted(bounds, start, "right") - 1
    in_one_text = end <= bounds[row + 1]
    row = row[in_one_text]
    start = start[in_one_text]
    end = end[in_one_text]
    position = (minima[start] & 0xFFFF).astype(np.int64)

    period = np.diff(position, prepend=position[:1])
    periodic = ~run_start_mask(row, hashes[position]) & (
        start - period >= np.maximum(bounds[row], 0)
    )
    for shift in np.unique(period[periodic]):
        mismatches = lengths_to_offsets(piece[shift:] != piece[:-shift])
        is_candidate = periodic & (period == shift)
        periodic[is_candidate] = (
            mismatches[end[is_candidate] - shift]
            == mismatches[start[is_candidate] - shift]
        )
    run_starts = np.flatnonzero(run_start_mask(row, periodic) | ~periodic)
    start = np.minimum.reduceat(start - period * periodic, run_starts)
    end = np.maximum.reduceat(end, run_starts)
    text_start = bounds[row[run_starts]]
    return np.stack(
        [
            row[run_starts],
            start - text_start,
            position[run_starts] - text_start,
            end - text_start,
            periodic[run_starts],
        ]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
