"""Dense cores: clusters of near-duplicate vectors in which every pair meets the similarity threshold.

Two vectors within half the threshold angle of the same centroid are within the full angle of each
other, so the links within a core can be counted without enumerating pairs. Centroids are estimated
from a bounded sample, and every vector is then compared against them. A cluster missed by the sample
increases runtime but never causes a missed link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

SAMPLE_ROWS = 4_096
MIN_SAMPLED_MEMBERS = 4
# Prevents rounding error from assigning a vector to a core when it is just outside the boundary.
_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseCores:
    """Unit-length centroids for each `group` with a dense core, and the minimum cosine similarity for membership."""

    centres: dict[int, np.ndarray]
    min_cosine: float

    @classmethod
    def find(
        cls, vectors: DataFrame, row_count: int, threshold: float, min_rows: int
    ) -> DenseCores:
        """Find cores larger than about `min_rows` in `row_count` materialised rows of `node`, `group` and `vector`."""
        stride = max(math.ceil(row_count / SAMPLE_ROWS), 1)
        sampled_df = vectors.select("node", "group", "vector").filter(
            pmod(xxhash64("node"), lit(stride)) == 0
        )
        sample = sampled_df.limit(SAMPLE_ROWS).toArrow().sort_by("node")
        min_members = max(min_rows // stride + 1, MIN_SAMPLED_MEMBERS)
        groups = sample["group"].to_numpy()
        group_ids, group_sizes = np.unique(groups, return_counts=True)
        centroids = {}
        for group in group_ids[group_sizes >= min_members].tolist():
            points = normalize_rows(
                sample["vector"].filter(groups == group).combine_chunks()
            )
            if group_centroids := list(
                _find_core_centres(points, threshold, min_members)
            ):
                centroids[group] = np.stack(group_centroids)
        return cls(centroids, math.cos(math.acos(threshold) / 2) + _MARGIN)

    def core(self) -> Column:
        """Return the index of the core containing each row's `vector` within its `group`, or null if there is none."""
        if not self.centres:
            return lit(None).cast("bigint")

        @arrow_udf("bigint")
        def assign_core(groups: pa.Array, vectors: pa.Array) -> pa.Array:
            group_ids = groups.to_numpy()
            core_ids = np.full(len(groups), -1)
            for group in self.centres.keys() & np.unique(group_ids).tolist():
                cosines = (
                    normalize_rows(vectors.filter(group_ids == group))
                    @ self.centres[group].T
                )
                core_ids[group_ids == group] = np.where(
                    cosines.max(axis=1) >= self.min_cosine, cosines.argmax(axis=1), -1
                )
            return pa.array(core_ids, mask=core_ids < 0)

        return assign_core("group", "vector")


def links_within_cores(vectors: DataFrame) -> DataFrame:
    """Return the `root` (smallest node in the core) and intra-core `links` count for each materialised core member."""
    members = vectors.filter(col("core").isNotNull())
    cores = members.groupBy("group", "core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("core_rows")
    )
    # Safe to broadcast: there are fewer cores than sampled rows.
    joined_df = members.join(broadcast(cores), ["group", "core"])
    return joined_df.select(
        "node", "root", (col("core_rows") - col("copies")).alias("links")
    )


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise non-zero vectors of equal dimension, pre-scaling them to avoid overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_core_centres(
    points: np.ndarray, threshold: float, min_members: int
) -> Iterator[np.ndarray]:
    adjacency = np.concatenate(
        [chunk @ points.T >= threshold for chunk in np.array_split(points, 16)]
    )
    unassigned = np.ones(len(points), bool)
    for seed_index in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        member_mask = adjacency[seed_index] & unassigned
        if member_mask.sum() >= min_members:
            unassigned &= ~member_mask
            centroid = points[member_mask].mean(axis=0)
            yield centroid / np.linalg.norm(centroid)
