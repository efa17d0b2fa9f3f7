"""Compile byte-pair encoding (BPE) merges into a deterministic finite automaton (DFA) over tokens.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state that accepts every symbol and adds a gadget per merge, in priority
order. The gadget for (u, v) points the new token uv at the target state of v, and points u at a copy
of its state in which v is no longer accepted. Here that transition is labelled with uv instead of
being deleted, so the automaton also gives the merge to apply to a rejected sequence. The only accepted
tokenization of a word is its byte-pair encoding.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from marketlens.llm.arrays import lengths_to_offsets, concat_ranges

ACCEPT = -1

# Words are encoded in vectorized batches. The few longest would be stragglers, so they use a scalar loop.
_BATCH_WORDS = 32_768
_LONG_WORD, _MAX_WALKED_ALONE = 512, 24


@dataclass(frozen=True)
class MergeAutomaton:
    """DFA transition table. An accepted token always leads to `target[token]`, whatever the source state.

    A copied state inherits all merge transitions of its parent. States are numbered so that each
    subtree is a contiguous range, so one table row covers the cells `first <= token * states + state <
    after`. There is at most one row per merge. `width` is the number of symbols in each token. The id
    just past the vocabulary is the start-of-word sentinel.
    """

    states: int
    target: np.ndarray
    width: np.ndarray
    first: np.ndarray
    after: np.ndarray
    merged: np.ndarray

    @classmethod
    def compile(
        cls, merges: Sequence[tuple[int, int, int]], vocab_size: int
    ) -> MergeAutomaton:
        """Build the automaton from (left, right, merged) ids below `vocab_size`, highest priority first."""
        target = [0] * (vocab_size + 1)
        width = [1] * (vocab_size + 1)
        parents = [0]
        undefined_tokens = {merged for _, _, merged in merges}
        for left, right, merged in merges:
            if (
                left in undefined_tokens
                or right in undefined_tokens
                or merged not in undefined_tokens
            ):
                raise ValueError(
                    "Every token must be made by one merge, before any merge uses it."
                )
            undefined_tokens.remove(merged)
            width[merged], target[merged] = width[left] + width[right], target[right]
            parents.append(target[left])
            target[left] = len(parents) - 1

        num_states = len(parents)
        preorder, subtree_sizes = _number_depth_first(parents)
        _, labels, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        starts = np.append(-1, labels * num_states + preorder[1:])
        order = np.argsort(starts)
        starts, ends = starts[order], (starts + np.append(0, subtree_sizes[1:]))[order]
        # A transition inside the range of an earlier one with the same label is unreachable.
        reachable = np.append(True, starts[1:] >= np.maximum.accumulate(ends)[:-1])
        merged_ids = np.append(ACCEPT, merged_ids)[order]
        return cls(
            num_states,
            preorder[target],
            np.array(width),
            starts[reachable],
            ends[reachable],
            merged_ids[reachable],
        )

    @property
    def word_start(self) -> int:
        return len(self.target) - 1

    def step(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return `ACCEPT` where `token` may follow `previous`, and the merged token id elsewhere."""
        cell = token * self.states + self.target[previous]
        row = np.searchsorted(self.first, cell, "right") - 1
        return np.where(cell < self.after[row], self.merged[row], ACCEPT)

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, given as symbol ids, into token ids and per-word token offsets.

        In a left-to-right scan, each position stores the last token of the prefix ending there. A
        symbol follows merge transitions until the result is accepted after the preceding token.
        """
        offsets = lengths_to_offsets(lengths + 1)
        starts, ends = offsets[:-1], offsets[1:] - 1
        tokens = np.full(offsets[-1] + 1, self.word_start, np.int32)
        tokens[concat_ranges(starts + 1, lengths)] = symbols
        output_mask = np.zeros(len(tokens), bool)

        long_words = np.flatnonzero(lengths > _LONG_WORD)
        long_words = long_words[np.argsort(-lengths[long_words])[:_MAX_WALKED_ALONE]]
        self._walk_alone(tokens, output_mask, starts[long_words], ends[long_words])
        batched_words = np.delete(np.arange(len(lengths)), long_words)
        for batch_start in range(0, len(batched_words), _BATCH_WORDS):
            batch = batched_words[batch_start : batch_start + _BATCH_WORDS]
            self._walk_together(tokens, output_mask, starts[batch], ends[batch])
        positions = np.flatnonzero(output_mask)
        return tokens[positions], np.searchsorted(positions, offsets)

    def _walk_together(
        self,
        tokens: np.ndarray,
        output_mask: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        positions = starts[ends - starts > 1] + 2
        while len(positions):
            pending = positions
            token = tokens[positions].astype(np.int64)
            while len(pending):
                token = self.step(tokens[pending - self.width[token]], token)
                merge_indices = np.flatnonzero(token != ACCEPT)
                pending = pending[merge_indices]
                token = token[merge_indices]
                tokens[pending] = token
            positions = positions[tokens[positions + 1] != self.word_start] + 1
        positions = ends
        while len(positions):
            output_mask[positions] = True
            positions = positions - self.width[tokens[positions]]
            positions = positions[tokens[positions] != self.word_start]

    def _walk_alone(
        self,
        tokens: np.ndarray,
        output_mask: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        token_view, target, width, first, after, merged = map(
            memoryview,
            (tokens, self.target, self.width, self.first, self.after, self.merged),
        )
        for start, end in zip(starts.tolist(), ends.tolist()):
            for pos in range(start + 2, end + 1):
                while True:
                    cell = (
                        token_view[pos] * self.states
                        + target[token_view[pos - width[token_view[pos]]]]
                    )
                    row = bisect_right(first, cell) - 1
                    if cell >= after[row]:
                        break
                    token_view[pos] = merged[row]
            while end > start:
                output_mask[end] = True
                end -= width[token_view[end]]


def _number_depth_first(parents: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the pre-order index and subtree size of each tree node. Parents must precede their children."""
    subtree_sizes = [1] * len(parents)
    for node in range(len(parents) - 1, 0, -1):
        subtree_sizes[parents[node]] += subtree_sizes[node]
    preorder = [0] * len(parents)
    next_index = [1] * len(parents)
    for node in range(1, len(parents)):
        preorder[node] = next_index[parents[node]]
        next_index[parents[node]] += subtree_sizes[node]
        next_index[node] = preorder[node] + 1
    return np.array(preorder), np.array(subtree_sizes)
