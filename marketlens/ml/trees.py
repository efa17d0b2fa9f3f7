"""Decision trees, random forests and gradient-boosted trees, grown level by level from histograms of all rows.

Each level runs as one Spark job across all trees: partitions count rows per node and bin, the counts
are summed by node, and only the best splits are collected. The trees in `pyspark.ml` scan every
indicator of every row and shuffle every bin, including empty ones, which is too slow for one-hot
encoded data. Parameter names follow `pyspark.ml`.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from marketlens.defaults import SEED
from marketlens.ml.batches import FAN_IN, map_features
from marketlens.ml.binning import BinnedExamples, Bins, Bitmaps, Block
from marketlens.ml.histograms import (
    RowSample,
    Histogram,
    LeafRouter,
    Tree,
    best_cuts,
    fill_implied_nodes,
    build_level_histograms,
    merged,
    nodes_per_page,
)
from marketlens.ml.stages import DataclassModel, DataclassEstimator, with_score
from marketlens.runtime import prepickle

MAX_TREES_PER_TASK = 25
# Boosting caches each row's margin at this interval, so a pass only evaluates the trees added since.
TREES_PER_MARGIN = 8

# Inverse CDF of Poisson(1): maps a random 16-bit integer to a row's bootstrap weight.
_POISSON_WEIGHT_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(2**16) / 2**16,
)
_MIN_IN_BAG_HASH = np.uint64(int(np.argmax(_POISSON_WEIGHT_LOOKUP > 0)) << 48)

# (tree index, start offset of a page of the tree's open nodes)
_PageKey = tuple[int, int]


@dataclass(eq=False)
class TreeEnsemble(DataclassModel):
    """Fitted ensemble that sums each row's leaf `value` across all trees.

    Nodes use the same layout as `Tree`, and `roots` holds each tree's root index. If `bounds` is set,
    the sum is averaged and clipped to it. Otherwise a classifier treats the sum as half the log odds.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    importances: np.ndarray
    classify: bool
    bounds: Sequence[float] | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        roots = self.roots
        feature = self.feature
        threshold = self.threshold
        child = self.child
        value = self.value
        depth = self.depth
        classify = self.classify
        bounds = self.bounds

        def predict_batch(features: np.ndarray) -> np.ndarray:
            values = features.astype(np.float32)
            row_offsets = np.arange(len(features)) * features.shape[1]
            total = np.zeros(len(features))
            for nodes in np.array_split(roots[:, None], math.ceil(len(roots) / 8)):
                for _ in range(depth):
                    nodes = child.take(nodes) + (
                        values.take(feature.take(nodes) + row_offsets)
                        > threshold.take(nodes)
                    )
                total = sum(value.take(nodes), total)
            if bounds:
                return np.clip(total / len(roots), *bounds)
            return (1 + np.tanh(total)) / 2 if classify else total

        output = map_features(predict_batch)[0]
        return (
            with_score(dataset, output)
            if classify
            else dataset.withColumn("prediction", output)
        )


@dataclass(eq=False)
class _TreeEstimator(DataclassEstimator):
    """Base estimator for trees that predict a numeric target, or the probability of class 1 if `classify` is set."""

    maxDepth: int
    maxBins: int = 32
    classify: bool = False
    seed: int = SEED

    def setParams(self, **params: float) -> _TreeEstimator:
        if unknown := params.keys() - {field.name for field in fields(self)}:
            raise TypeError(f"Unknown settings: {', '.join(sorted(unknown))}")
        vars(self).update(params)
        return self

    def _binned(self, dataset: DataFrame) -> BinnedExamples:
        if dataset.isEmpty():
            raise ValueError("There are no rows to learn from.")
        return BinnedExamples.of(dataset, self.maxBins, self.seed, self.classify)

    def _model(
        self, trees: Sequence[Tree], bins: Bins, bounds: Sequence[float] | None = None
    ) -> TreeEnsemble:
        node_counts = [len(tree.code) for tree in trees]
        roots = np.cumsum(node_counts) - node_counts
        code, child, value, gain = map(
            np.concatenate, zip(*(tree[:4] for tree in trees))
        )
        nodes = (
            bins.feature[code],
            bins.threshold[code],
            child + np.repeat(roots, node_counts),
            value,
        )
        importances = _normalise(np.bincount(bins.feature[code], gain, bins.width))
        return TreeEnsemble(
            roots,
            *nodes,
            max(tree.depth for tree in trees),
            importances,
            self.classify,
            bounds,
        )


@dataclass(eq=False)
class Forest(_TreeEstimator):
    """Random forest that averages `numTrees` trees, each trained on its own bootstrap sample.

    A single tree is trained without bootstrapping. With `sqrtFeatures`, each split considers only a
    random subset of about sqrt(number of features) features.
    """

    numTrees: int = 1
    sqrtFeatures: bool = False

    def _fit(self, dataset: DataFrame) -> TreeEnsemble:
        data = self._binned(dataset)
        sc = dataset.sparkSession.sparkContext
        bins = data.bins
        bounds = [data.lowest, data.highest]
        unit = 1.0 if self.classify else data.unit(max(map(abs, bounds)))
        build_histograms = partial(
            _build_tree_histograms,
            bins,
            unit,
            self.seed,
            self.numTrees > 1,
            self.sqrtFeatures,
        )
        trees = [Tree.root(data.mean)] * self.numTrees
        # Parallelise over trees before rows, because only partitioning the rows multiplies the histograms.
        blocks = _cached(data.blocks(math.ceil(sc.defaultParallelism / self.numTrees)))
        min_groups = math.ceil(sc.defaultParallelism / blocks.getNumPartitions())
        num_reducers = (
            _num_tree_groups(self.numTrees, min_groups) * blocks.getNumPartitions()
        )
        # Histogram subtraction does not work when a node uses a different feature subset from its parent.
        max_cached_nodes = 0 if self.sqrtFeatures else nodes_per_page(bins)
        cached_levels = []
        try:
            for depth in range(self.maxDepth):
                if not (
                    active_trees := [
                        (tree_id, tree)
                        for tree_id, tree in enumerate(trees)
                        if len(tree.open)
                    ]
                ):
                    break
                num_groups = _num_tree_groups(len(active_trees), min_groups)
                group_histograms = [
                    blocks.mapPartitions(
                        partial(build_histograms, active_trees[group::num_groups])
                    )
                    for group in range(num_groups)
                ]
                histograms = sc.union(group_histograms).reduceByKey(
                    merged, num_reducers
                )
                if any(tree.implied.size for _, tree in active_trees):
                    complete_histograms = partial(
                        _complete_tree_histograms,
                        bins,
                        {tree_id: tree.implied for tree_id, tree in active_trees},
                    )
                    with_parents = histograms.leftOuterJoin(
                        cached_levels[-1], num_reducers
                    )
                    histograms = with_parents.mapPartitions(
                        complete_histograms, preservesPartitioning=True
                    )
                if (
                    any(len(tree.open) <= max_cached_nodes for _, tree in active_trees)
                    and depth + 1 < self.maxDepth
                ):
                    cached_levels.append(
                        histograms.persist(StorageLevel.MEMORY_AND_DISK)
                    )
                splits_by_tree = defaultdict(list)
                for (tree_id, _), splits in sorted(
                    histograms.mapValues(
                        partial(best_cuts, bins=bins, unit=unit)
                    ).collect()
                ):
                    splits_by_tree[tree_id].append(splits)
                for tree_id, tree_splits in splits_by_tree.items():
                    trees[tree_id] = trees[tree_id].split(
                        tuple(map(np.concatenate, zip(*tree_splits))),
                        bounds,
                        max_cached_nodes,
                    )
        finally:
            for rdd in blocks, *cached_levels:
                rdd.unpersist()
        return self._model(
            [tree._replace(gain=_normalise(tree.gain)) for tree in trees], bins, bounds
        )


@dataclass(eq=False)
class Boosting(_TreeEstimator):
    """Gradient boosting with squared error, or log loss if `classify` is set (Friedman, 2001).

    The first of the `maxIter` trees gives the initial prediction. Each subsequent tree is fitted to
    the negative gradient of the loss on all rows and scaled by the learning rate, `stepSize`.
    """

    maxIter: int = 100
    stepSize: float = 0.1

    def _fit(self, dataset: DataFrame) -> TreeEnsemble:
        data = self._binned(dataset)
        trees = []
        num_cached_trees = 0
        bins = data.bins
        residual_bound = max(abs(data.lowest), abs(data.highest))
        gradient_histogram_fn = prepickle(partial(_build_gradient_histograms, bins))
        blocks = _cached(
            data.blocks(dataset.sparkSession.sparkContext.defaultParallelism).map(
                _drop_sampling_hashes
            )
        )
        try:
            while len(trees) < self.maxIter:
                if len(trees) == num_cached_trees + TREES_PER_MARGIN:
                    blocks, stale_blocks = (
                        _cached(
                            blocks.map(
                                partial(_update_margins, bins, trees[num_cached_trees:])
                            )
                        ),
                        blocks,
                    )
                    stale_blocks.unpersist()
                    num_cached_trees = len(trees)
                tree, unit = Tree.root(), data.unit(
                    4.0 if self.classify else 2 * residual_bound
                )
                build_histograms = partial(
                    gradient_histogram_fn,
                    unit,
                    self.classify,
                    not trees,
                    list(map(tuple, trees[num_cached_trees:])),
                )
                level_histogram = None
                while len(tree.open) and tree.depth < self.maxDepth:
                    partial_histogram = _sum_histograms(
                        blocks.mapPartitions(partial(build_histograms, tuple(tree)))
                    )
                    level_histogram = fill_implied_nodes(
                        partial_histogram, level_histogram, tree.implied, bins
                    )
                    tree = tree.split(
                        best_cuts(level_histogram, bins, unit),
                        kept_nodes=nodes_per_page(bins),
                    )
                trees.append(
                    tree._replace(value=tree.value * (self.stepSize if trees else 1.0))
                )
                residual_bound += np.abs(trees[-1].value).max()
        finally:
            blocks.unpersist()
        return self._model(trees, bins)


def _num_tree_groups(trees: int, min_groups: int) -> int:
    return min(trees, max(min_groups, math.ceil(trees / MAX_TREES_PER_TASK)))


def _build_tree_histograms(
    bins: Bins,
    unit: float,
    seed: int,
    bootstrap: bool,
    sqrt_features: bool,
    trees: Sequence[tuple[int, Tree]],
    partition: Iterable[Block],
) -> Iterator[tuple[_PageKey, Histogram]]:
    """Yield a partition's histograms, keyed by tree and page. All partitions sample the same features for a node."""

    def sample_rows(
        bitmaps: Bitmaps, row_stats: np.ndarray, multiplier: np.uint64
    ) -> RowSample:
        if not bootstrap:
            return RowSample(bitmaps, True, row_stats.take)
        row_hashes = bitmaps.block.tickets * multiplier

        def get_weighted_stats(rows: np.ndarray) -> np.ndarray:
            return row_stats.take(rows) * _POISSON_WEIGHT_LOOKUP.take(
                (row_hashes.take(rows) >> 48).view(np.int64)
            )

        return RowSample(bitmaps, row_hashes >= _MIN_IN_BAG_HASH, get_weighted_stats)

    blocks = [
        (Bitmaps(bins, block), 1 + 1j * np.rint(block.labels / unit))
        for block in partition
    ]
    for tree_id, tree in trees:
        multiplier = (
            np.random.default_rng([seed % 2**64, tree_id]).integers(
                2**64, dtype=np.uint64
            )
            | 1
        )
        feature_subsets = None
        if sqrt_features:
            random_keys = np.random.default_rng(
                [seed % 2**64, tree_id, tree.depth + 1]
            ).random((len(tree.open), bins.width))
            feature_subsets = random_keys.argsort(axis=1)[
                :, : math.ceil(math.sqrt(bins.width))
            ].T.copy()
        for page, histogram in build_level_histograms(
            tree,
            bins,
            (sample_rows(*block, multiplier) for block in blocks),
            feature_subsets,
        ):
            yield (tree_id, page), histogram


def _complete_tree_histograms(
    bins: Bins,
    implied: dict[int, np.ndarray],
    partition: Iterable[tuple[_PageKey, tuple[Histogram, Histogram | None]]],
) -> Iterator[tuple[_PageKey, Histogram]]:
    for (tree_id, page), (partial_histogram, parent_histogram) in partition:
        yield (tree_id, page), fill_implied_nodes(
            partial_histogram, parent_histogram, implied[tree_id], bins
        )


def _build_gradient_histograms(
    bins: Bins,
    unit: float,
    classify: bool,
    is_first: bool,
    recent: Sequence[tuple],
    tree: tuple,
    partition: Iterable[Block],
) -> Iterator[Histogram]:
    """Build a partition's gradient histograms for the current tree level.

    Trees are passed as plain tuples to avoid pickling their class for every level.
    """

    def compute_row_stats(bitmaps: Bitmaps, rows: np.ndarray) -> np.ndarray:
        labels = bitmaps.block.labels.take(rows)
        margins = _compute_margins(predictors, bitmaps, rows)
        targets = 2 * labels - 1 if classify else labels
        if not is_first:
            targets = 2 * (targets - (np.tanh(margins) if classify else margins))
        return 1 + 1j * np.rint(targets / unit)

    predictors = [
        (LeafRouter(prior_tree), prior_tree.value)
        for prior_tree in map(Tree._make, recent)
    ]
    samples = (
        RowSample(bitmaps, True, partial(compute_row_stats, bitmaps))
        for bitmaps in map(partial(Bitmaps, bins), partition)
    )
    return (
        histogram for _, histogram in build_level_histograms(Tree(*tree), bins, samples)
    )


def _drop_sampling_hashes(block: Block) -> Block:
    """Drop the row sampling hashes, which boosting would otherwise carry unused through hundreds of passes."""
    return block._replace(tickets=block.tickets[:0])


def _update_margins(bins: Bins, trees: Sequence[Tree], block: Block) -> Block:
    predictors = [(LeafRouter(tree), tree.value) for tree in trees]
    return block._replace(
        margins=_compute_margins(
            predictors, Bitmaps(bins, block), np.arange(len(block.labels))
        )
    )


def _compute_margins(
    predictors: Sequence[tuple[LeafRouter, np.ndarray]],
    bitmaps: Bitmaps,
    rows: np.ndarray,
) -> np.ndarray:
    cached_margins = np.broadcast_to(bitmaps.block.margins, bitmaps.block.labels.shape)[
        rows
    ]
    return sum(
        (values.take(router.leaves(bitmaps, rows)) for router, values in predictors),
        cached_margins,
    )


def _sum_histograms(histograms: RDD[Histogram]) -> Histogram:
    """Sum the histograms, limiting each task and the driver to input from roughly `FAN_IN` partitions."""
    if (num_partitions := histograms.getNumPartitions()) <= FAN_IN:
        return reduce(merged, histograms.collect())
    return histograms.treeReduce(merged, math.ceil(math.log(num_partitions, FAN_IN)))


def _cached(blocks: RDD[Block]) -> RDD[Block]:
    """Eagerly cache the blocks in deserialised form to avoid decompressing them on every pass.

    Spark recomputes the missing partitions if an executor is lost.
    """
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
    return blocks


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1.0)
