"""Features measuring how closely a text resembles prose. They use no word lists, so they are language-agnostic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import (
    GOLDEN,
    get_string_buffers,
    list_sums,
    mix64,
    parent_indices,
    run_start_mask,
    slice_by_bytes,
)
from marketlens.llm.words import hash_ranges, split_words

# Every byte that is not listed here counts as a symbol.
BYTE_CLASSES = {
    "symbol": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t\v\f\r",
    "line_break": b"\n",
    "full_stop": b".",
    "exclaiming": b"!?",
    "punctuation": b",;:'\"()-",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *(f"{name}_share" for name in BYTE_CLASSES),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "lines",
    "words_per_line",
    "distinct_line_share",
    "top_line_share",
    "finished_line_share",
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 15

_HASH_BITS = 40


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text, without truncation. Ratios with a zero denominator are 0."""
    features = np.empty((len(texts), len(FEATURES)))
    for chunk in slice_by_bytes(texts, 1 << 20):
        features[chunk] = np.column_stack(_compute_feature_columns(texts[chunk]))
    return features


def _compute_feature_columns(texts: pa.Array) -> list[np.ndarray]:
    data, bounds = get_string_buffers(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        class_lookup[list(class_bytes)] = class_id
    class_ids = class_lookup[data]
    sizes = np.diff(bounds)
    flat_indices = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * len(BYTE_CLASSES), sizes)
        + class_ids
    )
    byte_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(BYTE_CLASSES)
    ).reshape(len(texts), -1)

    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    text_indices = parent_indices(word_counts)
    is_bigram = text_indices[1:] == text_indices[:-1]
    word_metrics = (
        words.lengths,
        words.lengths <= SHORT_WORD_BYTES,
        words.lengths >= LONG_WORD_BYTES,
    )

    line_bounds = np.union1d(np.flatnonzero(data == ord("\n")) + 1, bounds)
    starts = line_bounds[:-1]
    ends = line_bounds[1:] - (data[line_bounds[1:] - 1] == ord("\n"))
    starts, ends = starts[ends > starts], ends[ends > starts]
    line_offsets = np.searchsorted(starts, bounds)
    line_counts = np.diff(line_offsets)

    return [
        *(_safe_ratio(counts, sizes) for counts in byte_counts.T),
        word_counts,
        *(
            _safe_ratio(list_sums(values, words.offsets), word_counts)
            for values in word_metrics
        ),
        *_repetition_ratios(words.hashes, text_indices, len(texts)),
        *_repetition_ratios(
            (words.hashes[:-1] * GOLDEN + words.hashes[1:])[is_bigram],
            text_indices[1:][is_bigram],
            len(texts),
        ),
        line_counts,
        _safe_ratio(word_counts, line_counts),
        *_repetition_ratios(
            hash_ranges(data, starts, ends - starts),
            parent_indices(line_counts),
            len(texts),
        ),
        _safe_ratio(
            list_sums(np.isin(data[ends - 1], list(b'.!?"')), line_offsets), line_counts
        ),
    ]


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct items and the relative frequency of its most common item."""
    packed_keys = np.sort(
        text_indices << _HASH_BITS | (mix64(hashes) >> 64 - _HASH_BITS).view(np.int64)
    )
    run_starts = np.flatnonzero(run_start_mask(packed_keys))
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_counts,
        text_indices[run_starts],
        np.diff(run_starts, append=len(packed_keys)),
    )
    totals = np.bincount(text_indices, minlength=num_texts)
    return _safe_ratio(
        np.bincount(text_indices[run_starts], minlength=num_texts), totals
    ), _safe_ratio(max_counts, totals)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
