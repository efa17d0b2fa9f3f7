"""64-bit word hashing. Text is ASCII-lowercased and split into words on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import (
    GOLDEN,
    get_string_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word hashes and byte lengths for a batch of texts, with the word offsets of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    data, row_offsets = get_string_buffers(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[row_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return Words(
        hash_ranges(data, starts, lengths),
        lengths,
        np.searchsorted(starts, row_offsets),
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte range of `data`, reading in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) // 8
    block_offsets = 8 * concat_ranges(1, tail_counts)
    block_lengths = np.minimum(
        np.repeat(lengths[long_indices], tail_counts) - block_offsets, 8
    )
    tail_blocks = (
        blocks[np.repeat(starts[long_indices], tail_counts) + block_offsets]
        & _LOW_BYTE_MASKS[block_lengths]
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(tail_blocks ^ mix64(block_offsets)), lengths_to_offsets(tail_counts)[:-1]
    )
    hashes += lengths.astype(np.uint64) * GOLDEN
    return hashes
