"""Vectorized word splitting for the two common BPE pre-tokenization patterns."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from marketlens.llm.arrays import code_points, get_string_buffers

# The patterns exactly as they appear in tokenizer files. The first attaches a space to the following
# word. The second drops whitespace and treats each digit as a separate word.
KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

OTHER, LETTER, NUMBER, BLANK = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using the tokenizers library's Unicode tables."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    classes = np.full(len(codepoints), OTHER, np.uint8)
    for chunk in np.array_split(
        codepoints[(codepoints < 0xD800) | (codepoints > 0xDFFF)], 17
    ):
        characters = chunk.tobytes().decode("utf-32-le")
        for char_class, negated_pattern in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (BLANK, r"\S+"),
        ):
            class_members = normalizers.Replace(
                Regex(negated_pattern), ""
            ).normalize_str(characters)
            classes[np.frombuffer(class_members.encode("utf-32-le"), "<u4")] = (
                char_class
            )
    return classes


@dataclass(frozen=True)
class WordSplitter:
    classes: np.ndarray
    keeps_spaces: bool

    def split(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated word bytes, the byte length of each word, and the word offsets of each string."""
        data, row_byte_offsets = get_string_buffers(strings)
        codepoints = code_points(data)
        char_byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        row_char_offsets = np.searchsorted(char_byte_offsets, row_byte_offsets)
        char_classes = self.classes[codepoints]

        is_row_boundary = np.zeros(len(codepoints) + 1, bool)
        is_row_boundary[row_char_offsets] = True
        is_word_start = is_row_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        if self.keeps_spaces:
            whitespace_run_ends = np.flatnonzero(
                (char_classes == BLANK) & is_word_start[1:] & ~is_row_boundary[1:]
            )
            is_word_start[whitespace_run_ends] = True
            is_word_start[
                whitespace_run_ends[codepoints[whitespace_run_ends] == ord(" ")] + 1
            ] = False
        else:
            is_word_start[:-1] |= char_classes == NUMBER
        _mark_contraction_boundaries(codepoints, is_row_boundary, is_word_start)

        starts = np.flatnonzero(is_word_start)
        lengths = np.diff(char_byte_offsets[starts])
        starts = starts[:-1]
        if not self.keeps_spaces:
            is_non_space = char_classes[starts] != BLANK
            data = data[np.repeat(is_non_space, lengths)]
            lengths = lengths[is_non_space]
            starts = starts[is_non_space]
        return data, lengths, np.searchsorted(starts, row_char_offsets)


def _mark_contraction_boundaries(
    codepoints: np.ndarray, is_row_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_row_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
