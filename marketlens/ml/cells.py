"""Task-local nearest neighbour search: k-d trees, bounding box distances, and the search within one block."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketlens.functions.numbers import TOLERANCE
from marketlens.ml.batches import iter_matrices, squared_distances, squared_norms

# Approximate number of nearby cells used to initialize a query's search radius.
_HOME_CELLS = 8
# Approximate number of nearby cells searched next, to tighten the radius before the rest of the block.
_CELLS_PER_REGION = 256
# Approximate number of cells an exact search scans per step. Radii are updated only after each step.
_CELLS_PER_GROUP = 32
_PAIRS_PER_GROUP = 1_000_000
_PAIRS_PER_PRODUCT = 200_000
_MAX_LOOSE_PAIRS = 1_000_000
_VARIANCE_SAMPLE_ROWS = 1_024
# Upper bound on the error that each term adds to a single-precision distance, relative to the squared norms.
_FLOAT32_ROUNDING_ERROR = 2.0**-22
_MAX_FLOAT32_NORM = 1e30


class KdTree(NamedTuple):
    """A k-d tree. Node i routes a point to `child[i]`, or to `child[i] + 1` if its `feature` exceeds the `threshold`.

    Leaves have child 0.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    def route(
        self, points: np.ndarray, can_descend: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return each point's leaf, or the first node on its path where `can_descend` is false."""
        nodes = np.zeros(len(points), np.int64)
        should_descend = (self.child > 0) & can_descend
        while len(active := np.flatnonzero(should_descend[nodes])):
            current = nodes[active]
            nodes[active] = self.child[current] + (
                points[active, self.feature[current]] > self.threshold[current]
            )
        return nodes

    def leaves(self, node: int) -> list[int]:
        nodes = [node]
        for current in nodes:
            nodes += (
                [self.child[current], self.child[current] + 1]
                if self.child[current]
                else []
            )
        return [leaf for leaf in nodes if not self.child[leaf]]


def grow_tree(
    points: np.ndarray, leaf_size: float, max_leaves: float = math.inf
) -> tuple[KdTree, list[np.ndarray]]:
    """Build a k-d tree and return it with each node's row indices.

    The largest leaf is repeatedly split at the mean of the feature with the highest mean absolute deviation.
    Indicators get double weight, because splitting on one separates the children by a full unit of distance.
    """
    weights = 1 + _indicator_mask(points)
    node_rows = [np.arange(len(points))]
    splits = [(0, 0.0, 0)]
    heap = [(-len(points), 0)]
    while heap and -heap[0][0] > leaf_size and len(node_rows) < 2 * max_leaves - 1:
        node = heapq.heappop(heap)[1]
        sample = points[
            node_rows[node][:: max(1, len(node_rows[node]) // _VARIANCE_SAMPLE_ROWS)]
        ]
        if len(sample) < len(node_rows[node]) and (sample == sample[0]).all():
            sample = points[node_rows[node]]
        mean = sample.mean(axis=0)
        maximum = sample.max(axis=0)
        dispersion = np.where(
            sample.min(axis=0) < maximum,
            np.abs(sample - mean).mean(axis=0) * weights,
            -1,
        )
        if dispersion[feature := dispersion.argmax()] < 0:
            continue
        threshold = np.clip(
            mean[feature],
            sample[:, feature].min(),
            np.nextafter(maximum[feature], -np.inf),
        )
        splits[node] = feature, threshold, len(node_rows)
        is_above = points[node_rows[node], feature] > threshold
        for child_mask in ~is_above, is_above:
            heapq.heappush(heap, (-child_mask.sum(), len(node_rows)))
            node_rows.append(node_rows[node][child_mask])
            splits.append((0, 0.0, 0))
    return KdTree(*map(np.array, zip(*splits))), node_rows


class Points(NamedTuple):
    """Feature vectors with indicators packed into 64-bit words in `bits`, and the other features in `numbers`."""

    numbers: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray, is_indicator: np.ndarray) -> Points:
        parts = [
            (chunk[:, ~is_indicator], np.packbits(chunk[:, is_indicator] > 0, axis=1))
            for chunk in iter_matrices(column)
        ]
        numbers, packed_bytes = map(np.concatenate, zip(*parts))
        words = np.pad(packed_bytes, ((0, 0), (0, 8 - packed_bytes.shape[1] % 8)))
        return cls(
            np.ascontiguousarray(numbers), np.ascontiguousarray(words).view(np.uint64)
        )

    def take(self, rows: np.ndarray) -> Points:
        return Points(self.numbers.take(rows, axis=0), self.bits.take(rows, axis=0))

    def gaps_to(self, candidates: Points) -> tuple[np.ndarray, np.ndarray]:
        """Return distances to the bounding box of `candidates`, and lower bounds on the indicator Hamming distances."""
        offsets = np.maximum(self.numbers, candidates.numbers.min(axis=0))
        np.minimum(offsets, candidates.numbers.max(axis=0), out=offsets)
        offsets -= self.numbers
        any_set = np.bitwise_or.reduce(candidates.bits)
        all_set = np.bitwise_and.reduce(candidates.bits)
        min_hamming = _popcount(self.bits ^ (self.bits & any_set | all_set))
        return np.sqrt(squared_norms(offsets) + min_hamming), min_hamming


class BoxDistances:
    """Distances from points to bounding boxes. Indicator terms are precomputed for all boxes by matrix product."""

    def __init__(self, points: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        is_indicator = _indicator_mask(points)
        if_unset, if_set = (
            (np.clip(value, low[:, is_indicator], high[:, is_indicator]) - value) ** 2
            for value in (0, 1)
        )
        self._of_flags = if_set @ points[:, is_indicator].T + if_unset @ (
            1 - points[:, is_indicator].T
        )
        self._points, self._low, self._high = (
            np.ascontiguousarray(rows[:, ~is_indicator]) for rows in (points, low, high)
        )

    def __call__(self, rows: np.ndarray, box: int) -> np.ndarray:
        points = self._points[rows]
        points -= np.minimum(np.maximum(points, self._low[box]), self._high[box])
        return np.sqrt(squared_norms(points) + self._of_flags[box][rows])


class CandidatePairs(NamedTuple):
    """Query indices, candidate indices, their exact distances, and each query's distance to its candidate's cell."""

    rows: np.ndarray
    columns: np.ndarray
    distances: np.ndarray
    gaps: np.ndarray


class CellGroup:
    """Neighbouring cells packed for a batched search. Only the indicators that vary within the group are unpacked.

    Pairs are prefiltered in single precision with a margin for rounding error, then measured in double precision.
    """

    def __init__(self, candidates: Points, cells: list[np.ndarray]) -> None:
        self._members = np.concatenate(cells)
        self._edges = np.cumsum([0, *map(len, cells)])
        self._hosts = numbers, bits = candidates.take(self._members)
        self._centre = numbers.mean(axis=0)
        self._mixed = np.bitwise_or.reduce(bits) ^ np.bitwise_and.reduce(bits)
        self._flags = np.flatnonzero(np.unpackbits(self._mixed.view(np.uint8)))
        vectors, sq_norms = self._laid_out(self._hosts)
        self._low, self._high = (
            ufunc.reduceat(numbers, self._edges[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        indicators = vectors[:, len(self._centre) : -1]
        all_set, any_set = (
            ufunc.reduceat(indicators, self._edges[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        self._flag_gaps = np.column_stack([1 - any_set - all_set, all_set.sum(axis=1)])
        self._factors = -2 * vectors
        self._longest = sq_norms.max()
        self._factors[:, -1] = sq_norms

    def search(
        self, queries: Points, query_rows: np.ndarray, radii: np.ndarray
    ) -> tuple[CandidatePairs, np.ndarray]:
        """Return the pairs for `query_rows` that may lie within `radii`, and each query's comparison count."""
        points = queries.take(query_rows)
        vectors, sq_norms = self._laid_out(points)
        min_hamming = _popcount((points.bits ^ self._hosts.bits[0]) & ~self._mixed)
        error = (
            _FLOAT32_ROUNDING_ERROR
            * (8 + vectors.shape[1])
            * (min_hamming + sq_norms + self._longest)
        )
        bounds = radii**2 - min_hamming + error
        cell_hamming = self._flag_gaps @ vectors[:, len(self._centre) :].T
        with np.errstate(over="ignore"):
            bounds, limits = np.array([bounds, bounds - sq_norms], cell_hamming.dtype)
        in_radius = self._with_number_gaps(cell_hamming, vectors) <= bounds
        shortlist = []
        for cell, (start, end) in enumerate(pairwise(self._edges.tolist())):
            if len(active := in_radius[cell].nonzero()[0]):
                partial_distances = (
                    self._factors[start:end] @ vectors.take(active, axis=0).T
                )
                columns, rows = np.divmod(
                    (partial_distances <= limits.take(active)).ravel().nonzero()[0],
                    len(active),
                )
                shortlist.append((active.take(rows), columns + start))
        rows, columns = np.hstack([np.zeros((2, 0), np.int64), *shortlist])
        cells = np.searchsorted(self._edges, columns, "right") - 1
        sq_distances = np.empty((2, len(rows)))
        for batch in _iter_query_batches(np.arange(len(rows)), vectors.shape[1]):
            left = points.take(rows[batch])
            right = self._hosts.take(columns[batch])
            cell = cells[batch]
            clipped = np.minimum(
                np.maximum(left.numbers, self._low.take(cell, axis=0)),
                self._high.take(cell, axis=0),
            )
            sq_distances[0, batch] = squared_norms(
                left.numbers - right.numbers
            ) + _popcount(left.bits ^ right.bits)
            sq_distances[1, batch] = squared_norms(clipped - left.numbers)
        sq_distances[1] += cell_hamming[cells, rows] + min_hamming[rows]
        comparisons = np.diff(self._edges).astype(np.float32) @ in_radius.astype(
            np.float32
        )
        return CandidatePairs(
            query_rows[rows], self._members[columns], *np.sqrt(sq_distances)
        ), comparisons.astype(np.int64)

    def _with_number_gaps(
        self, cell_hamming: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Return squared bounding box distances, with one row per cell and one column per query."""
        sq_distances, offsets = cell_hamming.copy(), np.empty_like(cell_hamming)
        lows, highs = (
            (bound - self._centre).T[:, :, None].astype(sq_distances.dtype)
            for bound in (self._low, self._high)
        )
        for values, low, high in zip(
            np.ascontiguousarray(vectors[:, : len(self._centre)].T), lows, highs
        ):
            np.minimum(np.maximum(values, low, out=offsets), high, out=offsets)
            offsets -= values
            sq_distances += np.square(offsets, out=offsets)
        return sq_distances

    def _laid_out(self, points: Points) -> tuple[np.ndarray, np.ndarray]:
        """Return rows of [centred numeric features, varying indicators, 1] and their squared norms excluding the 1."""
        centred = points.numbers - self._centre
        sq_norms = squared_norms(centred) + _popcount(points.bits & self._mixed)
        indicators = np.unpackbits(points.bits.view(np.uint8), axis=1)[:, self._flags]
        dtype = np.float32 if sq_norms.max() < _MAX_FLOAT32_NORM else float
        return (
            np.hstack([centred, indicators, np.ones((len(centred), 1))], dtype=dtype),
            sq_norms,
        )


@dataclass(frozen=True)
class BlockSearch:
    """Finds the `wanted` nearest out-of-fold candidates in a block, for each fold in `range(views)`.

    A cell is pruned if its distance exceeds `reach` times a query's search radius: the distance within
    which the query is known to have enough neighbours. Radii shrink as neighbours are found.
    """

    wanted: int
    cell_rows: int
    views: int = 1
    reach: float = 1.0

    def __call__(
        self,
        queries: pa.ChunkedArray,
        radii: np.ndarray,
        candidates: pa.ChunkedArray,
        folds: np.ndarray,
    ) -> tuple[CandidatePairs, np.ndarray, np.ndarray]:
        """Return the pairs sorted by query and distance, the final search radii, and each query's comparison count.

        Ties are broken by the lower candidate index.
        """
        # The tree only groups the candidates, so single precision is sufficient.
        float32_chunks = (
            chunk.astype(np.float32) for chunk in iter_matrices(candidates)
        )
        tree, node_rows = grow_tree(
            np.concatenate(list(float32_chunks)), self.cell_rows
        )
        is_indicator = np.all(
            [
                _indicator_mask(chunk)
                for side in (queries, candidates)
                for chunk in iter_matrices(side)
            ],
            axis=0,
        )
        query_points = Points.of(queries, is_indicator)
        candidate_points = Points.of(candidates, is_indicator)
        cell_counts = (
            np.array([len(candidate_rows) for candidate_rows in node_rows])
            / self.cell_rows
        )
        radii = radii.copy()
        comparisons = np.zeros(len(queries), np.int64)
        top_k = np.full((len(queries), self.views, self.wanted), np.inf)

        # A query without an initial radius must not prune within its computed radius until it has enough neighbours.
        unbounded = np.flatnonzero(np.isinf(radii))
        radius_factors = np.where(np.isinf(radii), 1.0, self.reach)
        stack = [(0, np.arange(len(queries)), False)]
        regions = np.full(len(queries), -1)
        if len(unbounded):
            limits = (_HOME_CELLS, _CELLS_PER_REGION)
            unbounded_chunks = iter_matrices(queries.take(unbounded))
            routes = [
                [tree.route(chunk, cell_counts > limit) for limit in limits]
                for chunk in unbounded_chunks
            ]
            seed_nodes, regions[unbounded] = np.hstack(routes)
            for seed_node in np.unique(seed_nodes):
                candidate_rows = node_rows[seed_node]
                for query_rows in _iter_query_batches(
                    unbounded[seed_nodes == seed_node], len(candidate_rows)
                ):
                    upper_bounds = _distance_upper_bounds(
                        query_points.take(query_rows),
                        candidate_points.take(candidate_rows),
                    )
                    radii[query_rows] = _search_radius(
                        self._merged(
                            top_k[query_rows], upper_bounds, folds[None, candidate_rows]
                        )
                    )
                    comparisons[query_rows] += len(candidate_rows)
            stack += [
                (node, np.flatnonzero(regions == node), True)
                for node in np.unique(regions[unbounded])
            ]

        pair_batches = [CandidatePairs(*np.zeros((2, 0), np.int64), *np.zeros((2, 0)))]
        unpruned_count = 0
        while stack:
            node, query_rows, in_region = stack.pop()
            query_rows, candidate_rows = (
                query_rows if in_region else query_rows[regions[query_rows] != node]
            ), node_rows[node]
            node_points = candidate_points.take(candidate_rows)
            box_distances, min_hamming = query_points.take(query_rows).gaps_to(
                node_points
            )
            in_radius = box_distances <= radius_factors[query_rows] * radii[query_rows]
            query_rows, box_distances, min_hamming = (
                query_rows[in_radius],
                box_distances[in_radius],
                min_hamming[in_radius],
            )
            if not len(query_rows):
                continue
            # Approximate pruning (reach < 1) depends on the current radii, so they must be updated after every cell.
            if tree.child[node] and (
                cell_counts[node] > _CELLS_PER_GROUP or self.reach < 1
            ):
                stack += [
                    (tree.child[node] + side, query_rows, in_region) for side in (0, 1)
                ]
                continue
            group = (
                CellGroup(
                    candidate_points, [node_rows[leaf] for leaf in tree.leaves(node)]
                )
                if tree.child[node]
                else None
            )
            for batch in _iter_query_batches(
                np.arange(len(query_rows)),
                len(candidate_rows),
                _PAIRS_PER_GROUP if group else _PAIRS_PER_PRODUCT,
            ):
                batch_rows = query_rows[batch]
                if group:
                    pairs, count = group.search(
                        query_points, batch_rows, radii[batch_rows]
                    )
                else:
                    rows, columns, distances = _find_pairs_within_radius(
                        query_points.take(batch_rows),
                        node_points,
                        radii[batch_rows],
                        min_hamming[batch],
                    )
                    pairs = CandidatePairs(
                        batch_rows[rows],
                        candidate_rows[columns],
                        distances,
                        box_distances[batch[rows]],
                    )
                    count = len(candidate_rows)
                comparisons[batch_rows] += count
                if not len(pairs.rows):
                    continue
                pair_batches.append(pairs)
                matched, *matrices = self._closest(pair_batches[-1], folds)
                top_k[matched] = self._merged(top_k[matched], *matrices)
                new_radii = _search_radius(top_k[matched])
                radii[matched], radius_factors[matched[np.isfinite(new_radii)]] = (
                    np.minimum(radii[matched], new_radii),
                    self.reach,
                )
                if (
                    unpruned_count := unpruned_count + len(pairs.rows)
                ) > _MAX_LOOSE_PAIRS:
                    pair_batches = [self._needed(pair_batches, radii, folds)]
                    unpruned_count = 0
        return self._needed(pair_batches, radii, folds), radii, comparisons

    def _closest(
        self, pairs: CandidatePairs, folds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matched queries, and matrices of the distances and folds of their closest candidates."""
        order = np.lexsort((pairs.distances, pairs.rows))
        matched, group_starts, rows, _ = np.unique_all(pairs.rows[order])
        ranks = np.arange(len(order)) - group_starts[rows]
        is_top = ranks < self.wanted * min(self.views, 3)
        distances, candidate_folds = np.full(
            (2, len(matched), ranks[is_top].max() + 1), np.inf
        )
        distances[rows[is_top], ranks[is_top]] = pairs.distances[order[is_top]]
        candidate_folds[rows[is_top], ranks[is_top]] = folds[
            pairs.columns[order[is_top]]
        ]
        return matched, distances, candidate_folds

    def _merged(
        self, top_k: np.ndarray, distances: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        out_of_fold = np.where(
            folds[:, None, :] != np.arange(self.views)[:, None],
            distances[:, None, :],
            np.inf,
        )
        return np.sort(np.concatenate([top_k, out_of_fold], axis=2), axis=2)[
            :, :, : self.wanted
        ]

    def _needed(
        self, pair_batches: list[CandidatePairs], radii: np.ndarray, folds: np.ndarray
    ) -> CandidatePairs:
        pairs = CandidatePairs(*map(np.concatenate, zip(*pair_batches)))
        in_radius = pairs.distances <= radii[pairs.rows]
        pairs = CandidatePairs(*(column[in_radius] for column in pairs))
        order = np.lexsort((pairs.columns, np.rint(pairs.distances * 1e9), pairs.rows))
        in_top_k = np.zeros(len(order), bool)
        for fold in range(self.views):
            out_of_fold = np.flatnonzero(folds[pairs.columns[order]] != fold)
            rows = pairs.rows[order[out_of_fold]]
            in_top_k[out_of_fold] |= (
                np.arange(len(rows)) - np.searchsorted(rows, rows) < self.wanted
            )
        return CandidatePairs(*(column[order[in_top_k]] for column in pairs))


def _find_pairs_within_radius(
    queries: Points, candidates: Points, radii: np.ndarray, hamming: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefilter pairs that may lie within `radii` with a matrix product, then compute exact distances for only those."""
    ones = np.ones(len(radii))
    sq_norms = squared_norms(candidates.numbers)
    partial_distances = (
        np.column_stack([queries.numbers, ones])
        @ np.column_stack([-2 * candidates.numbers, sq_norms]).T
    )
    limits = (
        radii**2
        + _distance_error_bound(queries, candidates)
        - squared_norms(queries.numbers)
    )
    shortlist = np.flatnonzero(partial_distances <= (limits - hamming)[:, None])
    rows, columns = np.divmod(shortlist, len(sq_norms))
    hamming = _popcount(
        queries.bits.take(rows, axis=0) ^ candidates.bits.take(columns, axis=0)
    )
    in_radius = np.flatnonzero(
        partial_distances.take(shortlist) + hamming <= limits.take(rows)
    )
    rows = rows[in_radius]
    columns = columns[in_radius]
    return (
        rows,
        columns,
        np.sqrt(
            squared_norms(queries.numbers[rows] - candidates.numbers[columns])
            + hamming[in_radius]
        ),
    )


def _distance_upper_bounds(queries: Points, candidates: Points) -> np.ndarray:
    """Return tight upper bounds on all pairwise distances."""
    hamming = _popcount(queries.bits[:, None] ^ candidates.bits)
    return np.sqrt(
        squared_distances(queries.numbers, candidates.numbers)
        + hamming
        + _distance_error_bound(queries, candidates)[:, None]
    )


def _iter_query_batches(
    queries: np.ndarray, num_candidates: int, pairs_per_batch: int = _PAIRS_PER_PRODUCT
) -> Iterator[np.ndarray]:
    batch_size = math.ceil(pairs_per_batch / num_candidates)
    return (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    )


def _popcount(words: np.ndarray) -> np.ndarray:
    counts = np.bitwise_count(words)
    return sum(counts[..., word].astype(np.int32) for word in range(words.shape[-1]))


def _search_radius(top_k: np.ndarray) -> np.ndarray:
    """Return each query's largest k-th neighbour distance across folds, padded slightly to include ties."""
    return top_k[:, :, -1].max(axis=1) * (1 + 1e-12) + 2 * TOLERANCE


def _distance_error_bound(queries: Points, candidates: Points) -> np.ndarray:
    """Return a conservative bound on the floating-point error of `squared_distances`."""
    return 1e-13 * (
        1 + squared_norms(queries.numbers) + squared_norms(candidates.numbers).max()
    )


def _indicator_mask(points: np.ndarray) -> np.ndarray:
    return ((points == 0) | (points == 1)).all(axis=0)
