"""Near-duplicate vectors by counting collisions on one-dimensional projections.

After Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Unit vectors are projected on
many random lines and sorted along each. A vector collides with a query on a line if it lies in a
window centred on the query. Pairs with enough collisions are verified by their exact cosine, and
"enough" follows from the binomial law and the recall that is asked for.

Such windows always hold a fixed share of a table, so a large table is first cut into cells by
random hyperplanes, several times over, again as often as the recall requires. Large cells are
compared in tiles. Equal vectors take part through one representative, and the members of a crowd too
large for one tile meet only vectors outside its core (see `dense_cores.py`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from marketlens.llm.arrays import list_array
from marketlens.llm.components import connected_components, local_connected_components
from marketlens.llm.dense_cores import DenseCores, links_within_cores, normalize_rows
from marketlens.llm.scratch import ScratchStorage, keep
from marketlens.llm.skew import (
    assign_blocks,
    salted_join_groups,
    map_tiles,
    mark_most_common_label,
)

CELL_ROWS = 2_048
QUERY_ROWS = 256
WINDOW_DEVIATIONS = 2.0

_VECTOR_DEDUP_KEYS = ["digest", "check_digest"]
_CELL_KEYS = ["group", "cut", "code"]
_LINKS_SCHEMA = "node bigint, root bigint, links bigint"


@dataclass(frozen=True)
class Calibration:
    """How to search so that a pair exactly at the threshold is found with probability `recall`, and a closer one more
    surely. A pair must share a cell of `planes` hyperplanes in one of `cuts` cuts, and then lie within `window`
    of each other on `collisions` of the `projections` lines. Each step may lose half of what `recall` allows.
    """

    threshold: float
    projections: int
    window: float
    collisions: int
    planes: int
    cuts: int
    seed: int

    @classmethod
    def of(
        cls, threshold: float, recall: float, projections: int, cells: float, seed: int
    ) -> Calibration:
        if not (0 < threshold < 1 and 0 < recall < 1 and 0 < projections < 256):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and projections between 0 and 256."
            )
        allowed = (1 - recall) / 2
        # The gap between the projections of two vectors is normal, with their distance as its deviation.
        hit = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        chances = (
            math.comb(projections, n) * hit**n * (1 - hit) ** (projections - n)
            for n in range(projections)
        )
        collisions = sum(at_most <= allowed for at_most in accumulate(chances))
        planes = math.ceil(math.log2(max(cells, 1)))
        together = (1 - math.acos(threshold) / math.pi) ** planes
        cuts = math.ceil(math.log(allowed) / math.log1p(-together)) if planes else 1
        window = WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold)
        return cls(threshold, projections, window, collisions, planes, cuts, seed)

    def lines(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng([self.seed, 0]).standard_normal(
            (dimensions, self.projections)
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's cell in each cut."""
        normals = np.random.default_rng([self.seed, 1]).standard_normal(
            (vectors.shape[1], self.cuts * self.planes)
        )
        return (vectors @ normals > 0).reshape(len(vectors), self.cuts, self.planes) @ (
            1 << np.arange(self.planes)
        )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.9999,
    projections: int = 24,
    cell_rows: int = CELL_ROWS,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For every row that has an id: `vec_id`, `n_links`, `component_id` and `kept`.

    Vectors link if their cosine, in double precision, is `threshold` or more, and if they are equal
    and not null in the column `within`. `n_links` counts direct links, `component_id` is the smallest
    id that links lead to, and that row is `kept`. No pair below the threshold is ever linked.

    Vectors that are null, empty or zero, or hold a null or non-finite number, link with nothing, and
    nor do vectors of different lengths. A repeated row is answered each time and links with its copies.
    """
    rows = _prepare_vectors(embeddings, within, id_column, vector_column)
    with ScratchStorage() as scratch:
        classes = scratch.keep(
            rows.filter("usable")
            .groupBy(*_VECTOR_DEDUP_KEYS, "group", "vector")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        largest, total = (
            classes.groupBy("group")
            .count()
            .agg(F.max("count"), F.sum("count"))
            .fillna(0)
            .first()
        )
        plan = Calibration.of(threshold, recall, projections, largest / cell_rows, seed)
        cores = DenseCores.find(classes, total, threshold, 2 * cell_rows)
        linked = _links(classes, plan, cores, 2 * cell_rows, scratch)
        outcomes = keep(
            classes.select(*_VECTOR_DEDUP_KEYS, "node", "copies")
            .join(
                linked.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(
                connected_components(linked.select("node", "root"), scratch),
                "node",
                "left",
            )
        )
    joined = salted_join_groups(
        rows.select("vec_id", *_VECTOR_DEDUP_KEYS),
        outcomes,
        _VECTOR_DEDUP_KEYS,
        "copies",
        "vec_id",
        "left",
    )
    component = coalesce("component", "node", "vec_id")
    return joined.select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


class SortedProjections:
    """Points sorted along each of several lines."""

    def __init__(self, positions: np.ndarray) -> None:
        order = np.argsort(positions.T, axis=1)
        self._sorted = np.take_along_axis(positions.T, order, axis=1)
        self._ranks = np.argsort(order, axis=1).astype(
            np.min_scalar_type(len(positions))
        )

    def collisions(self, queries: np.ndarray, window: float) -> np.ndarray:
        """For each query and point, on how many lines the point lies in the query's window."""
        counts = np.zeros((len(queries), self._ranks.shape[1]), np.uint8)
        for line, ranks, centres in zip(self._sorted, self._ranks, queries.T):
            low = np.searchsorted(line, centres - window).astype(ranks.dtype)[:, None]
            high = np.searchsorted(line, centres + window, "right").astype(ranks.dtype)[
                :, None
            ]
            # Ranks below the window wrap around to large numbers.
            counts += (ranks - low < high - low).view(np.uint8)
        return counts


def _prepare_vectors(
    embeddings: DataFrame, within: str | None, id_column: str, vector_column: str
) -> DataFrame:
    """Ids, vectors, their `group` and digests. A row that is not `usable` gets digests that are its own."""
    rows = embeddings.filter(col(id_column).isNotNull()).select(
        col(id_column).cast("bigint").alias("vec_id"),
        col(vector_column).cast("array<double>").alias("vector"),
        (col(within) if within else lit(0)).alias("label"),
    )
    # NaN counts as larger than infinity, so the first test fails for it too.
    sound = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    rows = rows.withColumn(
        "usable", coalesce(sound & col("label").isNotNull(), lit(False))
    )
    identity = ["label", "vector", when(~col("usable"), col("vec_id"))]
    digests = {
        name: xxhash64(lit(salt), *identity)
        for salt, name in enumerate(_VECTOR_DEDUP_KEYS)
    }
    return rows.withColumns({"group": xxhash64("label", size("vector")), **digests})


def _links(
    classes: DataFrame,
    plan: Calibration,
    cores: DenseCores,
    block_rows: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Rows of a `node`, a `root` that it is connected with, and some of its `links`, each link in one row only."""
    located = _compute_lsh_codes(plan).alias("codes"), cores.core().alias("core")
    coded = scratch.keep(classes.select("node", "copies", "group", "vector", *located))
    members = coded.select("*", posexplode("codes").alias("cut", "code"))
    if cores.centres:
        members = mark_most_common_label(members, _CELL_KEYS, "core", "node", scratch)
    else:
        members = members.withColumn("settled", lit(False))
    blocks = assign_blocks(members, _CELL_KEYS, "node", lit(block_rows), scratch)
    counted = map_tiles(
        blocks, _CELL_KEYS, partial(_link_tile, plan=plan), _LINKS_SCHEMA
    )
    return scratch.keep(counted.union(links_within_cores(coded)))


def _compute_lsh_codes(plan: Calibration) -> Column:
    @arrow_udf("array<bigint>")
    def codes(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        found = np.empty((len(vectors), plan.cuts), np.int64)
        for length in np.unique(lengths):
            found[lengths == length] = plan.codes(
                normalize_rows(vectors.filter(lengths == length))
            )
        return list_array(found.ravel(), plan.cuts * np.arange(len(vectors) + 1))

    return codes("vector")


def _link_tile(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, plan: Calibration
) -> Iterator[pa.RecordBatch]:
    """For each vector with links in the tile, how many rows they lead to and the smallest id connected with it."""
    vectors = normalize_rows(tile["vector"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    core = tile["core"].fill_null(-1).to_numpy()
    earlier_cells = (
        tile["codes"]
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)[:, : tile["cut"][0].as_py()]
    )
    positions = vectors @ plan.lines(vectors.shape[1])
    index = SortedProjections(positions[right])
    links = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for queries in np.split(left, range(QUERY_ROWS, len(left), QUERY_ROWS)):
        passed = index.collisions(positions[queries], plan.window) >= plan.collisions
        if left is right:
            passed &= queries[:, None] < right
        passed &= (core[queries, None] != core[right]) | (core[queries, None] < 0)
        asking = passed.any(axis=1)
        asked = passed.any(axis=0)
        queries = queries[asking]
        partners = right[asked]
        passed = passed[asking][:, asked]
        # A pair is counted in the first cut that puts it in one cell.
        for cells in earlier_cells.T:
            passed &= cells[queries, None] != cells[partners]
        one, other = np.nonzero(
            passed & (vectors[queries] @ vectors[partners].T >= plan.threshold)
        )
        one, other = queries[one], partners[other]
        np.add.at(links, np.append(one, other), copies[np.append(other, one)])
        root = local_connected_components(len(tile), root[one], root[other])[root]
    smallest = nodes.copy()
    np.minimum.at(smallest, root, nodes)
    yield pa.record_batch(
        {"node": nodes, "root": smallest[root], "links": links}
    ).filter(links > 0)
