"""Connected components of a distributed graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from marketlens.llm.arrays import coalesce_batches
from marketlens.llm.scratch import ScratchStorage

EDGES_PER_STEP = 1_000_000


def connected_components(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return each non-root `node` and its `component`, identified by the root (the smallest reachable node).

    `edges` must have two integer columns. In each iteration, tasks contract their local edges into
    stars, then pointer jumping links every node to its grandparent. Edges are partitioned by their
    larger endpoint, so a high-degree root does not cause partition skew.
    """
    endpoints = [col(name).cast("bigint") for name in edges.columns]
    links = edges.filter(endpoints[0] != endpoints[1]).select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    while True:
        links = scratch.keep(
            links.repartition("node").mapInArrow(
                _contract_edges, "node bigint, parent bigint"
            )
        )
        if _is_star_forest(links):
            return links.withColumnRenamed("parent", "component")
        grandparents = scratch.keep(
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        links = links.join(grandparents, "parent", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the component label of each node `0 .. num_nodes - 1` of an in-memory graph."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, EDGES_PER_STEP):
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in batch.columns]),
            return_inverse=True,
        )
        roots = nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
        )


def _is_star_forest(links: DataFrame) -> bool:
    roles = links.select("node", lit(1).alias("is_child")).union(
        links.select("parent", lit(0))
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("is_child") + F.max(1 - col("is_child"))).alias("roles")
    )
    return not role_counts.filter(col("roles") > 1).count()
