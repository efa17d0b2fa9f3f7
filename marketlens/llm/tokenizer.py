"""Byte-pair encoding (BPE) and decoding of documents using a merge automaton.

The vocabulary is loaded from a Hugging Face tokenizers JSON file, and the output matches that
library with `add_special_tokens=False` and `skip_special_tokens=False`. Truncation and padding are
never applied. The file is read on the driver; executors receive the compiled tables. No shuffle is needed.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import normalizers

from marketlens.llm.arrays import (
    get_string_buffers,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    string_array,
    iter_text_chunks,
)
from marketlens.llm.corpus import select_texts
from marketlens.llm.merge_automaton import MergeAutomaton
from marketlens.llm.word_splitting import (
    DROP_WHITESPACE_PATTERN,
    KEEP_WHITESPACE_PATTERN,
    WordSplitter,
    character_classes,
)

# Words are deduplicated and encoded once per SHARED_BYTES of text; ids are emitted per CHUNK_BYTES of text.
SHARED_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20

_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NORMALIZER_CONFIG = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
}
# ASCII and lowercase Latin-1 letters are unchanged by NFC, and among them only A-Z need lowercasing.
_NEEDS_UNICODE_NORMALIZATION = r"[^\x{00}-\x{7F}\x{DF}-\x{FF}]"


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, file_name)


@dataclass(frozen=True)
class AutomatonTokenizer:
    """A byte-level BPE tokenizer. `byte_ids` has one row for non-final bytes and one for word-final bytes."""

    automaton: MergeAutomaton
    splitter: WordSplitter
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    folds_case: bool
    arc_labels: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str) -> AutomatonTokenizer:
        """Load and compile a tokenizer file. Raise `ValueError` for settings that cannot be reproduced exactly."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pattern = _get_validated_split_pattern(config)
        model = config["model"]
        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_ids).items()
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        suffixes = ("", model.get("end_of_word_suffix") or "")
        char_to_byte = (
            {symbol: byte for byte, symbol in enumerate(alphabet)}
            if config["decoder"]
            else {}
        )
        return cls(
            automaton=MergeAutomaton.compile(merges, len(tokens)),
            splitter=WordSplitter(
                character_classes(), keeps_spaces=pattern == KEEP_WHITESPACE_PATTERN
            ),
            byte_ids=np.array(
                [
                    [vocabulary[symbol + suffix] for symbol in alphabet]
                    for suffix in suffixes
                ],
                np.int32,
            ),
            special_ids=special_ids,
            folds_case=config["normalizer"] is not None,
            arc_labels=pa.array(
                [token and _label(token, char_to_byte) for token in tokens], pa.binary()
            ),
            separator=b"" if config["decoder"] else b" ",
        )

    @property
    def size(self) -> int:
        return len(self.arc_labels)

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode batches of `doc_id` and `text` into batches of `doc_id` and `ids`. Runs on executors."""
        for chunk in iter_text_chunks(batches, SHARED_BYTES):
            fragments, fragment_offsets = self._fragments(chunk["text"])
            ids, starts, counts = self._encode_fragments(fragments.dictionary)
            fragment_indices = fragments.indices.to_numpy()
            for row_slice in slice_by_bytes(chunk["text"], CHUNK_BYTES):
                slice_offsets = fragment_offsets[row_slice.start : row_slice.stop + 1]
                slice_indices = fragment_indices[slice_offsets[0] : slice_offsets[-1]]
                id_offsets = lengths_to_offsets(counts[slice_indices])[
                    slice_offsets - slice_offsets[0]
                ]
                encoded = list_array(
                    ids[concat_ranges(starts[slice_indices], counts[slice_indices])],
                    id_offsets,
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"][row_slice], "ids": encoded}
                )

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text by joining the tokens' bytes. Runs on executors."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        tokens = self.arc_labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        offsets = lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        joined = pc.binary_join(list_array(tokens, offsets), pa.scalar(self.separator))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _fragments(self, strings: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at guaranteed word boundaries: around special tokens and at spaces followed by non-whitespace."""
        data, row_offsets = get_string_buffers(strings)
        split_mask = np.zeros(len(data) + 1, bool)
        # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
        next_bytes = data[1:]
        next_is_non_space = (
            (next_bytes > 0x20)
            & (next_bytes != 0xC2)
            & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
        )
        split_mask[: len(next_bytes)] = (data[:-1] == 0x20) & next_is_non_space
        forced_splits = np.concatenate(
            [row_offsets, self._special_edges(strings, data, row_offsets)]
        )
        split_mask[forced_splits - 1] = False
        split_mask[forced_splits] = True
        offsets = np.flatnonzero(split_mask)
        return string_array(data, offsets).dictionary_encode(), np.searchsorted(
            offsets, row_offsets
        )

    def _special_edges(
        self, strings: pa.Array, data: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        boundaries: list[int] = []
        if self.special_ids:
            pattern = "|".join(
                map(re.escape, sorted(self.special_ids, key=len, reverse=True))
            )
            regex = re.compile(pattern.encode())
            for row in np.flatnonzero(pc.match_substring_regex(strings, pattern)):
                boundaries += [
                    pos
                    for match in regex.finditer(data, *row_offsets[row : row + 2])
                    for pos in match.span()
                ]
        return np.array(boundaries, np.int64)

    def _encode_fragments(
        self, fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus the start offset and token count of each fragment."""
        data, lengths, word_offsets = self.splitter.split(
            _normalize_text(fragments) if self.folds_case else fragments
        )
        symbols = self.byte_ids[0][data]
        last_byte_indices = np.cumsum(lengths) - 1
        symbols[last_byte_indices] = self.byte_ids[1][data[last_byte_indices]]
        ids, id_offsets = self.automaton.encode(symbols, lengths)
        offsets = id_offsets[word_offsets]
        special_indices = pc.fill_null(
            pc.index_in(fragments, pa.array(self.special_ids.keys(), pa.string())), -1
        ).to_numpy()
        return (
            np.append(ids, np.fromiter(self.special_ids.values(), np.int32)),
            np.where(special_indices < 0, offsets[:-1], len(ids) + special_indices),
            np.where(special_indices < 0, np.diff(offsets), 1),
        )


def encode(
    documents: DataFrame,
    tokenizer: AutomatonTokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and the untruncated token `ids` for every row with a non-null id.

    Null and empty texts produce an empty list. Special tokens in the text are mapped to their ids.
    Duplicate rows are preserved.
    """
    return select_texts(documents, id_column, text_column).mapInArrow(
        lambda batches: tokenizer.encode_batches(batches),
        "doc_id bigint, ids array<int>",
    )


def decode(
    encoded_df: DataFrame,
    tokenizer: AutomatonTokenizer,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return `doc_id` and the decoded `text` for every row with a non-null id.

    A null list is treated as empty, null and unknown token ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": tokenizer.decode_lists(batch["ids"]),
                }
            )

    ids_df = encoded_df.select(
        col(id_column).cast("bigint"), col(ids_column).cast("array<int>")
    ).toDF("doc_id", "ids")
    return ids_df.filter(col("doc_id").isNotNull()).mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


def encode_and_decode(
    documents: DataFrame,
    tokenizer: AutomatonTokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the output of `encode` plus the round-tripped text in `decoded`, computed in a single pass."""

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in tokenizer.encode_batches(batches):
            yield batch.append_column("decoded", tokenizer.decode_lists(batch["ids"]))

    schema = "doc_id bigint, ids array<int>, decoded string"
    return select_texts(documents, id_column, text_column).mapInArrow(
        round_trip_batches, schema
    )


def _normalize_text(fragments: pa.Array) -> pa.Array:
    """Apply NFC normalization and lowercasing. Whitespace is not collapsed because the splitter drops it."""
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    needs_normalization = pc.match_substring_regex(
        fragments, _NEEDS_UNICODE_NORMALIZATION
    )
    normalized = [
        normalizer.normalize_str(fragment)
        for fragment in fragments.filter(needs_normalization).to_pylist()
    ]
    return pc.replace_with_mask(
        pc.ascii_lower(fragments),
        needs_normalization,
        pa.array(normalized, pa.string()),
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, otherwise the next unused one from U+0100."""
    unused_codepoints = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_codepoints)
        )
        for byte in range(256)
    ]


def _label(token: str, char_to_byte: dict[str, int]) -> bytes:
    return (
        bytes(map(char_to_byte.get, token))
        if char_to_byte.keys() >= set(token)
        else token.encode()
    )


def _get_validated_split_pattern(config: dict[str, Any]) -> str:
    """Validate that the tokenizer config is supported and return its split pattern."""
    match config["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            pattern = KEEP_WHITESPACE_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            pass
        case _:
            pattern = None
    model = config["model"]
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    model_flags = ("dropout", "continuing_subword_prefix", "ignore_merges")
    supported = {
        "pre_tokenizer": pattern in (KEEP_WHITESPACE_PATTERN, DROP_WHITESPACE_PATTERN),
        "normalizer": config["normalizer"]
        in (None, _NORMALIZER_CONFIG if pattern == DROP_WHITESPACE_PATTERN else None),
        "model": model["type"] == "BPE" and not any(map(model.get, model_flags)),
        "added_tokens": not any(
            token[flag] for token in config["added_tokens"] for flag in token_flags
        ),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
    }
    if not all(supported.values()):
        raise ValueError(
            f"Unsupported tokenizer settings: {', '.join(k for k, ok in supported.items() if not ok)}"
        )
    return pattern
