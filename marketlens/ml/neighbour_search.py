"""Nearest-neighbour joins between two tables of feature vectors.

Candidates are indexed in a tree of bounding boxes, which is itself stored in DataFrames. A node has up to
`fan_out` children, and the leaves are blocks that fit in a task. Each query first searches the block
it falls in, which gives it a search radius (`horizon`) guaranteed to contain enough neighbours.
It then traverses the tree, one join per level, descending into the boxes within that radius.

The rows routed to a node are salted into batches (`party`), and a task processes one batch and one node at a
time. This bounds task and driver memory regardless of table size. Queries are replicated to every block
they search, and blocks to every batch, so large tables use the largest blocks and batches that fit in a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from marketlens.defaults import SEED
from marketlens.functions.numbers import rounded_sort_key
from marketlens.ml.batches import as_matrix, vector_to_struct
from marketlens.ml.cells import BlockSearch, BoxDistances, KdTree, grow_tree
from marketlens.ml.stages import DataclassModel, DataclassEstimator
from marketlens.operators.ranking import top_per_group
from marketlens.operators.sampling import uniform_hash, uniform_sample
from marketlens.runtime import (
    broadcast_if_small,
    shuffle_partitions,
    create_local_df,
    stage_as_parquet,
)

CELL_ROWS = 32
MIN_BLOCK_ROWS = 8_192
BLOCK_ROWS = 131_072
# Maximum fraction of the candidates per block, subject to the size limits above.
BLOCK_FRACTION = 1 / 12
MIN_QUERY_GROUP_ROWS = 4_096
QUERY_BATCH_ROWS = 131_072
FAN_OUT = 64
SAMPLE_ROWS_PER_CHILD = 64

_ROOT = 0
_NO_FOLD = -1
_ROUTER_SCHEMA = (
    "node bigint, feature array<bigint>, threshold array<double>, child array<bigint>"
)
_BOX_SCHEMA = "node bigint, child bigint, rows bigint, low array<double>, high array<double>, is_block boolean"


@dataclass(eq=False)
class NeighbourIndex(DataclassEstimator):
    """Indexes labelled examples for k-nearest-neighbour search."""

    k: int
    cell_rows: int = CELL_ROWS
    max_block_rows: int = BLOCK_ROWS
    fan_out: int = FAN_OUT
    seed: int = SEED

    def _fit(self, dataset: DataFrame) -> NeighbourIndexModel:
        return self._build(NeighbourIndexModel, dataset)

    def _build(
        self, model_cls: type[NeighbourIndexModel], dataset: DataFrame
    ) -> NeighbourIndexModel:
        fold = coalesce(
            *(["fold"] if "fold" in dataset.columns else []), lit(_NO_FOLD)
        ).alias("fold")
        df = self._contenders(dataset.select("id", vector_to_struct(), "label", fold))
        df = df.withColumn("node", lit(_ROOT).cast("bigint"))
        if not (count := df.count()):
            raise ValueError("There are no rows to learn from.")

        spark = dataset.sparkSession
        block_rows = min(
            self.max_block_rows, max(MIN_BLOCK_ROWS, math.ceil(count * BLOCK_FRACTION))
        )
        routers = [create_local_df(spark, [], _ROUTER_SCHEMA)]
        boxes = [create_local_df(spark, [], _BOX_SCHEMA)]
        blocks = []
        nodes_to_split = create_local_df(
            spark,
            [(_ROOT, count)] if count > block_rows else [],
            "node long, rows long",
        )
        while not nodes_to_split.isEmpty():
            routers.append(
                stage_as_parquet(
                    self._routers(df.join(nodes_to_split, "node"), block_rows)
                )
            )
            routed_df = _route_to_children(df, routers[-1], level=len(blocks))
            boxes.append(
                stage_as_parquet(_compute_bounding_boxes(routed_df, block_rows))
            )
            nodes_to_split = broadcast_if_small(
                boxes[-1].filter("NOT is_block").selectExpr("child AS node", "rows")
            )
            blocks.append(
                routed_df.join(nodes_to_split, "node", "left_anti").drop("parent")
            )
            df = routed_df.join(nodes_to_split, "node", "left_semi").drop("parent")
        tables = (
            reduce(DataFrame.unionByName, parts)
            for parts in (blocks or [stage_as_parquet(df)], routers, boxes)
        )
        return model_cls(self.k, self.cell_rows, len(blocks), *tables, block_rows)

    def _contenders(self, examples: DataFrame) -> DataFrame:
        """Drop duplicate vectors that can never be a nearest neighbour. Only rows with a frequent hash are shuffled.

        Ties go to the smaller id, so only the first k identical vectors in a fold can be
        returned, or k + 1 if the query is one of them and is excluded from its own results.
        """
        hashed_df = examples.withColumn("hash", xxhash64("features", "fold"))
        frequent_hashes = broadcast_if_small(
            hashed_df.groupBy("hash").count().filter(col("count") > self.k + 1)
        )
        if frequent_hashes.isEmpty():
            return examples
        capped_df = top_per_group(
            hashed_df.join(frequent_hashes, "hash", "left_semi"),
            ["features", "fold"],
            ["id"],
            self.k + 1,
        )
        infrequent_df = hashed_df.join(frequent_hashes, "hash", "left_anti").select(
            examples.columns
        )
        return infrequent_df.union(stage_as_parquet(capped_df.select(examples.columns)))

    def _routers(self, df: DataFrame, block_rows: int) -> DataFrame:
        """Fit a k-d tree on a sample of each node's rows to partition them. Sampling affects only search speed."""
        fan_out = self.fan_out

        def fit_router(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
            points = as_matrix(sample.sort_by("id")["features"])
            kd_tree, _ = grow_tree(
                points, 0.8 * block_rows * len(points) / key[1].as_py(), fan_out
            )
            return pa.table(
                {
                    "node": [key[0]],
                    **{name: [values] for name, values in kd_tree._asdict().items()},
                }
            )

        # Sample enough rows that they cannot all be duplicates of one vector.
        sample_size = SAMPLE_ROWS_PER_CHILD * max(fan_out, 2 * self.k + 2)
        sample = df.filter(uniform_hash("id", self.seed) * col("rows") <= sample_size)
        return sample.groupBy("node", "rows").applyInArrow(fit_router, _ROUTER_SCHEMA)


@dataclass(eq=False)
class NeighbourIndexModel(DataclassModel):
    """A fitted index: `candidates` assigned to blocks, plus `routers` and `boxes` for internal nodes at all `levels`."""

    k: int
    cell_rows: int
    levels: int
    candidates: DataFrame
    routers: DataFrame
    boxes: DataFrame
    block_rows: int = MIN_BLOCK_ROWS

    def search(
        self, queries: DataFrame, exclude_self: bool = False, reach: float = 1.0
    ) -> DataFrame:
        """Return the k nearest candidates per query `id`, with `rank`, `neighbour_id`, `distance` and `neighbour_label`.

        Distances are Euclidean and compared to nine decimal places; ties go to the smaller id. The search
        is exact when `reach` is 1. A smaller value also prunes boxes beyond that fraction of the
        search radius, which is cheaper but may miss true neighbours. `gap` is the distance from
        the query to the neighbour's bounding box.
        """
        pairs = self._pairs(
            queries,
            BlockSearch(self.k + exclude_self, self.cell_rows, reach=max(reach, 1e-9)),
        )
        if exclude_self:
            pairs = pairs.filter(col("id") != col("neighbour_id"))
        return self._nearest(pairs, "id")

    def search_without_each_fold(self, queries: DataFrame, num_folds: int) -> DataFrame:
        """Return `search` results for every `left_out` fold, excluding that fold's candidates, in a single search."""
        # Repartition by query before exploding by fold, so that each pair is shuffled only once.
        pairs = self._pairs(
            queries, BlockSearch(self.k, self.cell_rows, views=num_folds)
        ).repartition("id")
        fold_pairs = pairs.withColumn(
            "left_out", explode(lit(list(range(num_folds))))
        ).filter("left_out != neighbour_fold")
        return self._nearest(fold_pairs, "id", "left_out")

    def reach_for(
        self,
        recall: float,
        queries: DataFrame,
        exclude_self: bool = False,
        confidence: float = 0.999,
        seed: int = SEED,
    ) -> float:
        """Estimate a `reach` that achieves at least the target `recall` with the given confidence.

        Runs an exact search on a sample of the queries and targets the midpoint between `recall`
        and 1. The sample size for that margin follows from Hoeffding's inequality.
        """
        if recall >= 1:
            return 1.0
        margin = (1 - recall) / 2
        sample_size = math.ceil(-math.log1p(-confidence) / (2 * margin**2))
        exact_df = self.search(
            uniform_sample(queries, "id", sample_size, seed + 1), exclude_self
        )
        reach = try_divide(col("gap"), F.max("distance").over(Window.partitionBy("id")))
        return (
            exact_df.withColumn("reach", reach)
            .agg(percentile("reach", recall + margin))
            .first()[0]
            or 0.0
        )

    def comparisons(self, queries: DataFrame) -> int:
        """Count the distance computations performed by an exact search."""
        return (
            self._visits(queries, BlockSearch(self.k, self.cell_rows))
            .agg(F.sum("compared"))
            .first()[0]
            or 0
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.search(dataset)

    def _nearest(self, pairs: DataFrame, *keys: str) -> DataFrame:
        return top_per_group(
            pairs, keys, [rounded_sort_key(col("distance")), "neighbour_id"], self.k
        )

    def _pairs(self, queries: DataFrame, search: BlockSearch) -> DataFrame:
        return self._visits(queries, search).select("id", inline("found"))

    def _visits(self, queries: DataFrame, search: BlockSearch) -> DataFrame:
        """Return one row per query and searched block, with that block's matches in `found`."""
        routed_df = queries.select(
            "id", vector_to_struct(), lit(_ROOT).cast("bigint").alias("node")
        )
        routed_df = routed_df.withColumn("horizon", lit(math.inf))
        if not self.levels:
            return stage_as_parquet(
                self._search_blocks(stage_as_parquet(routed_df), search, ["id"])
            )
        for level in range(self.levels):
            routed_df = _route_to_children(routed_df, self.routers, level).drop(
                "parent"
            )
        own_block_results = stage_as_parquet(
            self._search_blocks(routed_df, search, routed_df.columns)
        )

        frontier_df = own_block_results.select(
            "id", "features", "horizon", col("node").alias("home")
        )
        frontier_df = frontier_df.withColumn("node", lit(_ROOT).cast("bigint"))
        leaf_dfs = []
        for level in range(self.levels):
            expand = partial(_expand_to_children, reach=search.reach)
            apply_by_node = _cogroup_by_node if level else _apply_at_root
            expanded_df = apply_by_node(
                frontier_df,
                self.boxes,
                expand,
                f"{frontier_df.schema.toDDL()}, is_block boolean",
            )
            expanded_df = stage_as_parquet(expanded_df.filter("node != home"))
            leaf_dfs.append(expanded_df.filter("is_block").drop("is_block", "home"))
            frontier_df = expanded_df.filter("NOT is_block").drop("is_block")
        other_block_results = self._search_blocks(
            reduce(DataFrame.union, leaf_dfs), search, ["id"]
        )
        return own_block_results.select(other_block_results.columns).union(
            other_block_results
        )

    def _search_blocks(
        self, visitors: DataFrame, search: BlockSearch, keep: list[str]
    ) -> DataFrame:
        dtypes = dict(self.candidates.dtypes)
        neighbour_ddl = f"neighbour_id {dtypes['id']}, neighbour_label {dtypes['label']}, neighbour_fold int"
        found_ddl = f"found array<struct<{neighbour_ddl}, distance double, gap double>>"
        schema = f"{visitors.select(keep).schema.toDDL()}, compared bigint, {found_ddl}"
        handle = partial(_search_block, search=search, keep=keep)
        return _cogroup_by_node(
            visitors, self.candidates, handle, schema, self.block_rows
        )


def _cogroup_by_node(
    visitors: DataFrame,
    hosts: DataFrame,
    handle: Callable[..., pa.Table],
    schema: str,
    host_rows: int = FAN_OUT,
) -> DataFrame:
    """Salt each `node`'s materialized `visitors` into batches and call `handle` on each with the node's `hosts` rows.

    Batches target twice the `host_rows` replicated to each one, subject to the batch size limits.
    The partition count is chosen so that each partition can be sorted in memory.
    """
    batch_rows = min(QUERY_BATCH_ROWS, max(MIN_QUERY_GROUP_ROWS, 2 * host_rows))
    batch_counts = broadcast_if_small(
        visitors.groupBy("node").agg(ceil(F.count("*") / batch_rows).alias("parties"))
    )
    salted_df = (
        visitors.join(batch_counts, "node")
        .withColumn("party", pmod(xxhash64("id"), "parties"))
        .drop("parties")
    )
    replicated_df = hosts.join(batch_counts, "node").withColumn(
        "party", explode(sequence(lit(0), col("parties") - 1))
    )
    estimated_rows = (batch_counts.agg(F.sum("parties")).first()[0] or 0) * (
        batch_rows + host_rows
    )
    num_partitions = max(
        shuffle_partitions(visitors.sparkSession),
        math.ceil(estimated_rows / BLOCK_ROWS),
    )
    left, right = (
        df.repartition(num_partitions, "node", "party").groupBy("node", "party")
        for df in (salted_df, replicated_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda party, node_table: (
            handle(party.drop_columns("party"), node_table)
            if party.num_rows
            else pa.table({})
        ),
        schema,
    )


def _apply_at_root(
    visitors: DataFrame, hosts: DataFrame, handle: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Map-side `_cogroup_by_node` for rows at the root. Ships the root's router or boxes to tasks to avoid a shuffle."""
    root_table = hosts.filter(col("node") == _ROOT).toArrow()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, MIN_QUERY_GROUP_ROWS):
                yield from handle(
                    pa.table(batch.slice(start, MIN_QUERY_GROUP_ROWS)), root_table
                ).to_batches()

    return visitors.mapInArrow(process_batches, schema)


def _route_to_children(df: DataFrame, routers: DataFrame, level: int) -> DataFrame:
    """Route materialized rows to a child `node`, recording the old one as `parent`. Rows in a block keep their node."""

    def assign_leaf(party: pa.Table, router: pa.Table) -> pa.Table:
        if not router.num_rows:
            return party.append_column("leaf", pa.nulls(party.num_rows, pa.int64()))
        kd_tree = KdTree(
            *(router[name][0].values.to_numpy() for name in KdTree._fields)
        )
        return party.append_column(
            "leaf", pa.array(kd_tree.route(as_matrix(party["features"])))
        )

    assigned_df = (_cogroup_by_node if level else _apply_at_root)(
        df, routers, assign_leaf, f"{df.schema.toDDL()}, leaf bigint"
    )
    child = when(col("leaf").isNull(), col("node")).otherwise(xxhash64("node", "leaf"))
    return stage_as_parquet(
        assigned_df.withColumns({"parent": col("node"), "node": child}).drop("leaf")
    )


def _compute_bounding_boxes(routed_df: DataFrame, block_rows: int) -> DataFrame:
    def compute_partial_boxes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["features"])
            _, first_indices, group_ids, counts = np.unique_all(
                batch["node"].to_numpy()
            )
            sorted_points, starts = (
                points[np.argsort(group_ids)],
                np.cumsum(counts) - counts,
            )
            bounds = [
                list(ufunc.reduceat(sorted_points, starts))
                for ufunc in (np.minimum, np.maximum)
            ]
            keys = [batch[name].take(first_indices) for name in ("parent", "node")]
            yield pa.record_batch(
                [*keys, counts, *bounds], ["node", "child", "rows", "low", "high"]
            )

    bounds_df = (
        routed_df.mapInArrow(compute_partial_boxes, _BOX_SCHEMA.rpartition(",")[0])
        .select("node", "child", "rows", posexplode(arrays_zip("low", "high")))
        .groupBy("node", "child", "pos")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("col.low").alias("low"),
            F.max("col.high").alias("high"),
        )
        .groupBy("node", "child", "rows")
        .agg(sort_array(collect_list(struct("pos", "low", "high"))).alias("sides"))
    )
    is_block = (col("rows") <= block_rows) | (col("sides.low") == col("sides.high"))
    return bounds_df.select(
        "node", "child", "rows", "sides.low", "sides.high", is_block.alias("is_block")
    )


def _expand_to_children(party: pa.Table, boxes: pa.Table, reach: float) -> pa.Table:
    """Return one row per query and child node whose bounding box is within `reach` times the query's search radius."""
    box_distances = BoxDistances(
        as_matrix(party["features"]),
        *(np.stack(boxes[bound].to_numpy()) for bound in ("low", "high")),
    )
    distances = np.array(
        [
            box_distances(np.arange(party.num_rows), box_idx)
            for box_idx in range(boxes.num_rows)
        ]
    )
    box_idx, query_idx = np.nonzero(distances <= reach * party["horizon"].to_numpy())
    expanded = (
        party.take(query_idx)
        .drop_columns("node")
        .append_column("node", boxes["child"].take(box_idx))
    )
    return expanded.append_column("is_block", boxes["is_block"].take(box_idx))


def _search_block(
    party: pa.Table, block: pa.Table, search: BlockSearch, keep: list[str]
) -> pa.Table:
    block = block.sort_by("id").combine_chunks()
    folds = (
        block["fold"].to_numpy()
        if search.views > 1
        else np.full(block.num_rows, _NO_FOLD)
    )
    pairs, radii, comparison_counts = search(
        party["features"], party["horizon"].to_numpy(), block["features"], folds
    )
    fields = {
        f"neighbour_{name}": block[name].chunk(0).take(pairs.columns)
        for name in ("id", "label", "fold")
    }
    neighbours = pa.record_batch(
        fields | {"distance": pairs.distances, "gap": pairs.gaps}
    ).to_struct_array()
    offsets = np.searchsorted(pairs.rows, np.arange(party.num_rows + 1)).astype(
        np.int32
    )
    results = {
        "horizon": radii,
        "compared": comparison_counts,
        "found": pa.ListArray.from_arrays(offsets, neighbours),
    }
    return pa.table(dict(zip(party.column_names, party.columns)) | results).select(
        [*keep, "compared", "found"]
    )
