"""Level-wise tree growth: build histograms in each task and find the best splits from the merged result.

Splits minimise squared error. For 0/1 labels this is half the Gini impurity, so classifiers use the same criterion.
All sums are integers, so histogram subtraction is exact: the larger child is derived as its parent minus its sibling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from marketlens.ml.binning import Bins, Bitmaps, Block

# Maximum number of histogram cells per page of open nodes. Each cell takes 16 bytes.
PAGE_CELLS = 1 << 20
# Number of levels traversed with bitmaps. The cost doubles per level, so deeper levels are traversed per row.
BITMAP_LEVELS = 7

# Sparse histogram: sorted non-empty cell indices, their weights and their target sums. A cell index encodes a
# position in `Tree.open` and a bin code; the cell for code 0 holds the node's totals.
Histogram = tuple[np.ndarray, ...]
# Per node: position in `Tree.open`, bin code and gain of the best split, mean target, child means and child weights.
Cuts = tuple[np.ndarray, ...]


class Tree(NamedTuple):
    """An array-based tree. Node i routes a row to `child[i]`, or `child[i] + 1` if it exceeds the threshold `code[i]`.

    A leaf has code 0 and is its own child. The `open` leaves can still be split. `implied` has one column per open
    leaf derived by histogram subtraction: its position in `open`, its parent's in the previous level, and its sibling's.
    """

    code: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    open: np.ndarray
    depth: int
    implied: np.ndarray = np.zeros((3, 0), np.int64)

    @classmethod
    def root(cls, value: float = 0.0) -> Tree:
        return cls(
            *np.zeros((2, 1), np.int64),
            np.full(1, float(value)),
            np.zeros(1),
            np.zeros(1, np.int64),
            0,
        )

    def split(
        self, cuts: Cuts, pure_values: Sequence[float] = (), kept_nodes: int = 0
    ) -> Tree:
        """Return the tree grown by one level. Leaves whose mean is in `pure_values` are not split further.

        The caller retains the histograms of levels with up to `kept_nodes` open nodes, for `fill_implied_nodes`.
        """
        positions, codes, gains, node_means, child_means, child_weights = cuts
        has_gain = gains > 0
        nodes = self.open[positions]
        num_nodes = len(self.code)
        means = child_means[has_gain].ravel()
        leaves = np.arange(num_nodes, num_nodes + len(means))
        parents = nodes[has_gain]
        code, gain = (
            np.pad(column, (0, len(leaves))) for column in (self.code, self.gain)
        )
        child = np.append(self.child, leaves)
        value = np.append(self.value, means)
        code[parents], gain[parents], child[parents] = (
            codes[has_gain],
            gains[has_gain],
            leaves[::2],
        )
        value[nodes] = node_means
        is_open = ~np.isin(means, pure_values)
        larger = 2 * np.arange(len(parents)) + child_weights[has_gain].argmax(axis=1)
        larger = larger[
            is_open[larger]
            & is_open[larger ^ 1]
            & (max(len(self.open), is_open.sum()) <= kept_nodes)
        ]
        open_positions = np.cumsum(is_open) - 1
        implied = np.array(
            [
                open_positions[larger],
                positions[has_gain][larger // 2],
                open_positions[larger ^ 1],
            ]
        )
        return Tree(
            code,
            child,
            value,
            gain,
            leaves[is_open],
            self.depth + bool(len(leaves)),
            implied,
        )


class LeafRouter:
    """Routes the rows of a block to the leaves of a tree."""

    def __init__(self, tree: Tree) -> None:
        self._tree = tree
        self._top = []
        self._ends = np.zeros(1, np.int64)
        self._children = np.array([tree.child, tree.child + (tree.code > 0)])
        for _ in range(min(tree.depth, BITMAP_LEVELS)):
            self._top.append(tree.code[self._ends])
            self._ends = self._children[:, self._ends].ravel()

    def leaves(self, bitmaps: Bitmaps, rows: np.ndarray) -> np.ndarray:
        return self._follow(bitmaps, rows, bitmaps.paths(self._top))

    def towards(
        self, node_mask: np.ndarray, samples: Iterable[RowSample]
    ) -> Iterator[tuple[RowSample, np.ndarray, np.ndarray]]:
        """Yield `(sample, rows, leaves)` for the sampled rows that reach a leaf selected by `node_mask`."""
        remaining_levels = self._tree.depth - len(self._top)
        for _ in range(remaining_levels):
            node_mask = node_mask[self._children].any(axis=0)
        for sample in samples:
            paths = sample.bitmaps.paths(self._top)
            rows = np.flatnonzero(node_mask[self._ends].take(paths) & sample.is_drawn)
            leaves = self._follow(sample.bitmaps, rows, paths)
            if remaining_levels:
                matched = np.flatnonzero(node_mask.take(leaves))
                rows = rows.take(matched)
                leaves = leaves.take(matched)
            yield sample, rows, leaves

    def _follow(
        self, bitmaps: Bitmaps, rows: np.ndarray, paths: np.ndarray
    ) -> np.ndarray:
        tree = self._tree
        bins = bitmaps.bins
        block = bitmaps.block
        nodes = self._ends.take(paths.take(rows))
        if tree.depth == len(self._top):
            return nodes
        offset = block.slots[bins.feature[tree.code]] * block.codes.shape[1]
        code = tree.code.astype(bins.dtype)
        span = bins.span[tree.code]
        for _ in range(len(self._top), tree.depth):
            # Codes are unsigned, so for a code below the node's own the difference wraps around and exceeds the span.
            nodes = tree.child.take(nodes) + (
                block.codes.take(offset.take(nodes) + rows) - code.take(nodes)
                < span.take(nodes)
            )
        return nodes


class RowSample(NamedTuple):
    """The rows of a block sampled for one tree, with an `amounts` function that returns statistics for given rows.

    Statistics are packed as complex numbers (weight + i * weighted integer target) to halve the scatter-adds.
    """

    bitmaps: Bitmaps
    is_drawn: np.ndarray | bool
    amounts: Callable[[np.ndarray], np.ndarray]


def nodes_per_page(bins: Bins) -> int:
    return max(1, PAGE_CELLS // bins.count)


def build_level_histograms(
    tree: Tree,
    bins: Bins,
    samples: Iterator[RowSample],
    feature_subsets: np.ndarray | None = None,
) -> Iterator[tuple[int, Histogram]]:
    """Yield a histogram per page of open nodes, over all features or each node's column of `feature_subsets`.

    Implied nodes are skipped because they are derived by histogram subtraction.
    """
    position_by_node = np.full(len(tree.code), -1)
    position_by_node[tree.open] = np.arange(len(tree.open))
    position_by_node[tree.open[tree.implied[0]]] = -1
    routed_blocks = [
        (
            sample.bitmaps.block,
            rows,
            position_by_node.take(leaves),
            sample.amounts(rows),
        )
        for sample, rows, leaves in LeafRouter(tree).towards(
            position_by_node >= 0, samples
        )
    ]
    page_size = nodes_per_page(bins)
    for page_start in range(0, len(tree.open), page_size):
        totals = np.zeros(min(page_size, len(tree.open) - page_start), complex)
        table = np.zeros(len(totals) * bins.count, complex)
        features = (
            None
            if feature_subsets is None
            else feature_subsets[:, page_start : page_start + page_size]
        )
        for block, rows, positions, stats in routed_blocks:
            if len(totals) < len(tree.open):
                on_page = np.flatnonzero(
                    (positions >= page_start) & (positions < page_start + page_size)
                )
                rows, positions, stats = (
                    rows.take(on_page),
                    positions.take(on_page) - page_start,
                    stats.take(on_page),
                )
            np.add.at(totals, positions, stats)
            for cells, increments in _iter_histogram_updates(
                bins, block, rows, positions, stats, features
            ):
                np.add.at(table, cells, increments)
        table[:: bins.count] = totals
        cell_mask = (table.real > 0).reshape(len(totals), -1)
        if features is not None:
            feature_mask = np.zeros((len(totals), bins.width), bool)
            feature_mask[np.arange(len(totals)), features] = True
            cell_mask[:, 1:] &= feature_mask.take(bins.feature[1:], axis=1)
        if len(cells := np.flatnonzero(cell_mask)):
            weights = _downcast_counts(table.real[cells])
            sums = table.imag[cells].astype(np.int64)
            yield page_start, (
                _downcast_counts(cells + page_start * bins.count),
                weights,
                sums,
            )


def fill_implied_nodes(
    partial_hist: Histogram,
    parent_hist: Histogram | None,
    implied: np.ndarray,
    bins: Bins,
) -> Histogram:
    """Fill in a level's `implied` nodes by subtracting their siblings from the previous level's complete histogram."""
    if not implied.size:
        return partial_hist
    num_nodes = 1 + max(
        implied.max(),
        partial_hist[0][-1] // bins.count,
        parent_hist[0][-1] // bins.count,
    )
    level, parent_level = tables = np.zeros((2, 2, num_nodes, bins.count), np.int64)
    for table, (cells, *stats) in zip(tables, (partial_hist, parent_hist)):
        table.reshape(2, -1)[:, cells] = stats
    node, parent, sibling = implied
    level[:, node] = parent_level[:, parent] - level[:, sibling]
    cells = np.flatnonzero(level[0] > 0)
    return (
        _downcast_counts(cells),
        _downcast_counts(level[0].take(cells)),
        level[1].take(cells),
    )


def merged(left: Histogram, right: Histogram) -> Histogram:
    cells, weights, sums = map(np.concatenate, zip(left, right))
    order = np.argsort(cells, kind="stable")
    starts = _run_starts(cells[order])
    return cells[order[starts]], *(
        np.add.reduceat(part[order], starts) for part in (weights, sums)
    )


def best_cuts(histogram: Histogram, bins: Bins, unit: float) -> Cuts:
    """Find the split that most reduces each node's squared error. Ties go to the first feature and lowest threshold."""
    cells, counts, sums = (part.astype(np.int64, copy=False) for part in histogram)
    positions, codes = np.divmod(cells, bins.count)
    node_starts = np.flatnonzero(codes == 0)
    node = np.cumsum(codes == 0) - 1
    run_starts = _run_starts(np.where(codes == 0, -1 - positions, bins.feature[codes]))
    run_lengths = np.diff(run_starts, append=len(codes))
    run_ends = np.repeat(run_starts + run_lengths - 1, run_lengths)

    def sum_by_child(values: np.ndarray) -> np.ndarray:
        cumulative = np.cumsum(values)
        right = cumulative[run_ends] - cumulative + values
        return np.array([values[node_starts][node] - right, right], float)

    weights = sum_by_child(counts)
    means = unit * sum_by_child(sums) / np.maximum(weights, 1)
    gains = (means[0] - means[1]) ** 2 * (
        weights[0] * weights[1] / (weights[0] + weights[1])
    )
    max_gain_indices = np.flatnonzero(
        gains == np.maximum.reduceat(gains, node_starts)[node]
    )
    best = max_gain_indices[_run_starts(node[max_gain_indices])]
    split_codes = np.maximum(codes[best - 1] + 1, bins.first[bins.feature[codes[best]]])
    return (
        positions[node_starts],
        split_codes,
        gains[best],
        means[1, node_starts],
        means[:, best].T,
        weights[:, best].T,
    )


def _iter_histogram_updates(
    bins: Bins,
    block: Block,
    rows: np.ndarray,
    positions: np.ndarray,
    stats: np.ndarray,
    feature_subsets: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(cells, increments)` for all slots of each row, or only the slots used by its node's feature subset."""
    if feature_subsets is None:
        cell_offsets, is_full_block = positions * bins.count, len(rows) == len(
            block.labels
        )
        yield from (
            (cell_offsets + (slot if is_full_block else slot.take(rows)), stats)
            for slot in block.codes
        )
        return
    slot_mask = np.zeros((feature_subsets.shape[1], len(block.codes)), bool)
    slot_mask[np.arange(len(slot_mask)), block.slots[feature_subsets]] = True
    slots_per_node = slot_mask.sum(axis=1)
    slot_offsets = np.nonzero(slot_mask)[1] * block.codes.shape[1]
    # Sort rows by slot count so that the rows with slots left to process always form a contiguous suffix.
    slots_per_row = slots_per_node.astype(
        np.min_scalar_type(len(feature_subsets))
    ).take(positions)
    order = np.argsort(slots_per_row, kind="stable")
    rows, positions, stats, slots_per_row = (
        column.take(order) for column in (rows, positions, stats, slots_per_row)
    )
    cell_offsets, first_slots = positions * bins.count, (
        np.cumsum(slots_per_node) - slots_per_node
    ).take(positions)
    for i, start in enumerate(
        np.searchsorted(
            slots_per_row,
            np.arange(slots_per_node.max(), dtype=slots_per_row.dtype),
            "right",
        )
    ):
        codes = block.codes.take(
            slot_offsets[i:].take(first_slots[start:]) + rows[start:]
        )
        yield cell_offsets[start:] + codes, stats[start:]


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.int32 if counts.max() < 2**31 else np.int64)
