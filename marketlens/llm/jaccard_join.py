"""Exact Jaccard similarity self-join of documents on word shingles, computed in size-banded tiles.

Within a tile, the Hamming distance between two hashed bitmaps gives an upper bound on the overlap
(Sandes, Teodoro and Melo, "Bitmap Filter", 2017). Only candidate pairs that pass this filter are
verified by intersecting their sorted arrays.

Size bands alone would produce a quadratic number of tiles, so they are first partitioned into
neighbourhoods, with no false negatives. Each set is split into more parts than a similar set can
differ in, so two similar sets must share a part signature, and even one of the rarest signatures of
both (prefix filtering). A neighbourhood is a connected component of documents that share such a
signature, and a cell is one size band of one neighbourhood. Passages or phrases shared by many
documents are too frequent to appear in their prefixes. Identical sets are deduplicated to a single
representative.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    percentile_approx,
    size,
    when,
    xxhash64,
)

from marketlens.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_by_bytes,
)
from marketlens.llm.components import connected_components
from marketlens.llm.corpus import select_texts
from marketlens.llm.parcels import Columns
from marketlens.llm.scratch import ScratchStorage, keep
from marketlens.llm.sharded import (
    ShardedAggregator,
    ShardedTable,
    look_up,
    map_parts,
    estimate_num_shards,
    build_text_parts,
)
from marketlens.llm.shingles import ShingleSets, SizeBands
from marketlens.llm.skew import (
    TileFunction,
    assign_blocks,
    salted_join_groups,
    map_tiles,
    mark_most_common_label,
)
from marketlens.runtime import with_broadcast_hint

PART_BYTES = 6 << 20
BLOCK_DOCUMENTS = 1_024
BLOCK_SHINGLES = 400_000
BITS_PER_DIFFERENCE = 4
# A cell is skewed if its largest component has at least this share of its members and the rest exceed this many blocks.
CROWD_SHARE, CROWDED_BLOCKS = 0.1, 4
# Fraction of that component, closest to the pivot first, that is split out of the cell in each pass.
CORE_FRACTION = 0.95

_CELL_KEYS = ["neighbourhood", "band"]
_LINKS_SCHEMA = "left_id bigint, right_id bigint, jaccard double"
_MEMBER_COLUMNS = ["doc_id", *_CELL_KEYS, "component"]
_PIVOT_DISTANCES_SCHEMA = "doc_id long, neighbourhood long, band long, component long, pivot long, kin boolean, distance double"
_DOC_SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest long, check_digest long, bands array<long>, hubs array<long>"


class JaccardJoin:
    """Finds documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are not truncated. Null and blank texts have an empty set and never match; a text with too
    few words becomes a single shingle. The threshold is inclusive. Duplicate input rows each produce
    an output row, and rows with a null id are dropped.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_documents: int = BLOCK_DOCUMENTS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        if shingle_words < 1:
            raise ValueError("A shingle needs at least one word.")
        self._texts = select_texts(documents, id_column, text_column)
        self._shingle_words = shingle_words
        self._bands = SizeBands(threshold)
        # Maximum Jaccard distance, plus a tolerance so that rounding never excludes a similar pair.
        self._reach = 1 - threshold + 1e-6
        rows_per_block = np.clip(
            BLOCK_SHINGLES // self._bands.highest, 1, block_documents
        )
        self._block_rows = lit(rows_per_block.tolist())[col("band").cast("int")]
        with ScratchStorage() as scratch:
            self._described = keep(
                _with_representatives(self._describe(scratch), scratch)
            )

    def membership(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `representative_id` (the smallest id with the same non-empty set)."""
        return self._described.select("doc_id", "n_shingles", "representative_id")

    def pairs(self) -> DataFrame:
        """Return each similar pair of representatives once, as `left_id` < `right_id` and `jaccard`."""
        with ScratchStorage() as scratch:
            blocks = self._blocks(self._members(scratch), scratch)
            return keep(self._links(blocks, spanning=False).distinct())

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the smallest id connected through similar pairs).

        Pairs that are already connected are skipped. Each cell's first block is compared with all
        the others. After that, members of the cell's largest component need no comparison with each
        other, or with a large group of other members too distant to match. The cost of a very large
        near-duplicate cluster is therefore linear in its size rather than quadratic.
        """
        with ScratchStorage() as scratch:
            blocks = self._blocks(self._members(scratch), scratch)
            first_pass_blocks = blocks.withColumn(
                "partners", when(col("block") == 0, col("partners")).otherwise(1)
            )
            components = connected_components(
                self._links(first_pass_blocks, spanning=True).drop("jaccard"), scratch
            )
            remaining_members = blocks.filter(col("block") > 0).select(
                "doc_id", *_CELL_KEYS
            )
            if remaining_members.count():
                remaining_blocks = self._blocks(
                    self._part_crowds(
                        _with_component(remaining_members, components), scratch
                    ),
                    scratch,
                )
                new_edges = self._links(remaining_blocks, spanning=True).drop("jaccard")
                components = connected_components(components.union(new_edges), scratch)
            representatives = _with_component(
                self._described.filter(col("doc_id") == col("representative_id")),
                components,
            )
            merged = representatives.filter(
                (col("component") != col("doc_id")) | (col("copies") > 1)
            )
            component_lookup = keep(
                merged.select("representative_id", "copies", "component").distinct()
            )
        joined = salted_join_groups(
            self.membership(),
            component_lookup,
            ["representative_id"],
            "copies",
            "doc_id",
            "left",
        )
        return joined.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "representative_id").alias("component_id"),
        )

    def _describe(self, scratch: ScratchStorage) -> DataFrame:
        """Return each document's set size and digests, plus the band and minimum doc id of each shared prefix signature."""
        compute_signatures = partial(
            _compute_signatures, shingle_words=self._shingle_words, bands=self._bands
        )
        with ScratchStorage() as local_scratch:
            parts = local_scratch.keep(
                build_text_parts(self._texts, PART_BYTES, compute_signatures)
            )
            aggregator = ShardedAggregator(
                estimate_num_shards(parts), [np.add, np.minimum]
            )

            def emit_signature_counts(part: Columns) -> pa.RecordBatch:
                doc_ids, *_, rows, counts, signatures = part
                return aggregator.send(
                    [signatures],
                    [np.ones_like(signatures), np.repeat(doc_ids[rows], counts)],
                )

            shared_signatures = aggregator.gather(
                map_parts(parts, emit_signature_counts),
                lambda _, columns: [column[columns[1] > 1] for column in columns],
            )
            signature_table = ShardedTable(
                local_scratch.keep(shared_signatures),
                aggregator.shards,
                (np.int64, np.int64),
            )
            select_prefix = partial(_select_prefix_signatures, bands=self._bands)
            return scratch.keep(
                look_up(
                    parts,
                    [(signature_table, lambda part: part[-1:])],
                    select_prefix,
                    _DOC_SUMMARY_SCHEMA,
                )
            )

    def _members(self, scratch: ScratchStorage) -> DataFrame:
        """Return the representatives that may have a match, with one row per cell they belong to."""
        candidates = self._described.filter(
            (col("doc_id") == col("representative_id")) & (size("hubs") > 0)
        )
        neighbourhoods = connected_components(
            candidates.select("doc_id", explode("hubs")), scratch
        )
        return _with_component(candidates, neighbourhoods).select(
            "doc_id",
            col("component").alias("neighbourhood"),
            explode(array_distinct("bands")).alias("band"),
            col("doc_id").alias("component"),
            lit(False).alias("settled"),
        )

    def _part_crowds(self, members: DataFrame, scratch: ScratchStorage) -> DataFrame:
        """Mark each cell's largest component as `settled`, first splitting a fixed fraction of it out of skewed cells per pass."""
        cell_size = count("*").alias("members")
        largest_component_size = count_if("settled").alias("largest")
        pivot = min_by("doc_id", when(col("settled"), xxhash64("doc_id"))).alias(
            "pivot"
        )
        other_member_count = col("members") - col("largest")
        is_skewed = (col("largest") >= CROWD_SHARE * col("members")) & (
            other_member_count > CROWDED_BLOCKS * self._block_rows
        )
        finished_cells = []
        while True:
            members = scratch.keep(
                mark_most_common_label(
                    scratch.keep(members), _CELL_KEYS, "component", "doc_id", scratch
                )
            )
            cell_stats = members.groupBy(*_CELL_KEYS).agg(
                cell_size, largest_component_size, pivot
            )
            if not cell_stats.filter(is_skewed).count():
                return reduce(DataFrame.unionByName, finished_cells, members)
            members_with_stats = scratch.keep(
                salted_join_groups(
                    members, scratch.keep(cell_stats), _CELL_KEYS, "members", "doc_id"
                )
            )
            core_cells, members = self._take_cores(
                members_with_stats.filter(is_skewed), scratch
            )
            finished_cells += [
                core_cells,
                members_with_stats.filter(~is_skewed).select(
                    *_MEMBER_COLUMNS, "settled"
                ),
            ]

    def _take_cores(
        self, skewed_members: DataFrame, scratch: ScratchStorage
    ) -> tuple[DataFrame, DataFrame]:
        """Return a new cell for the core around each `pivot`, and the members outside the cores.

        Jaccard distance satisfies the triangle inequality, so a member can match the core only if its
        distance to the pivot is at most the core's radius plus the maximum match distance. Such
        members are assigned to both cells.
        """
        pivot_comparisons = skewed_members.select(
            *_MEMBER_COLUMNS, "pivot", (col("doc_id") != col("pivot")).alias("settled")
        )
        compute_distances = partial(
            _compute_pivot_distances, shingle_words=self._shingle_words
        )
        pivot_distances = scratch.keep(
            self._map_tiles(
                self._blocks(pivot_comparisons, scratch),
                compute_distances,
                _PIVOT_DISTANCES_SCHEMA,
            ).distinct()
        )
        in_pivot_component = col("kin")
        distance = col("distance")
        radius = percentile_approx(
            when(in_pivot_component, distance), CORE_FRACTION, 100
        ).alias("radius")
        radii = scratch.keep(
            pivot_distances.groupBy(*_CELL_KEYS).agg(
                radius, count("*").alias("members")
            )
        )
        members_with_radius = scratch.keep(
            salted_join_groups(pivot_distances, radii, _CELL_KEYS, "members", "doc_id")
        )
        in_core = in_pivot_component & (distance <= col("radius"))
        core_and_candidates = members_with_radius.filter(
            in_core | (~in_pivot_component & (distance <= col("radius") + self._reach))
        )
        core_cells = core_and_candidates.withColumn(
            "neighbourhood", xxhash64("neighbourhood", "pivot")
        )
        return core_cells.select(
            *_MEMBER_COLUMNS, in_core.alias("settled")
        ), members_with_radius.filter(~in_core).select(*_MEMBER_COLUMNS)

    def _blocks(self, members: DataFrame, scratch: ScratchStorage) -> DataFrame:
        return scratch.keep(
            assign_blocks(
                scratch.keep(members), _CELL_KEYS, "doc_id", self._block_rows, scratch
            )
        )

    def _links(self, blocks: DataFrame, spanning: bool) -> DataFrame:
        compare = partial(
            _compare_tile,
            shingle_words=self._shingle_words,
            bands=self._bands,
            spanning=spanning,
        )
        return self._map_tiles(blocks, compare, _LINKS_SCHEMA)

    def _map_tiles(
        self, blocks: DataFrame, tile_fn: TileFunction, schema: str
    ) -> DataFrame:
        return map_tiles(
            self._texts.join(with_broadcast_hint(blocks, blocks.count()), "doc_id"),
            _CELL_KEYS,
            tile_fn,
            schema,
        )


def _compute_signatures(
    chunk: pa.RecordBatch, shingle_words: int, bands: SizeBands
) -> Columns:
    """Return id, set size and digests per document; band, row and part count per band assignment; and the signatures."""
    slice_results = []
    for text_slice in slice_by_bytes(chunk["text"], 1 << 20):
        shingle_sets = ShingleSets.of(chunk["text"][text_slice], shingle_words)
        rows, band_ids = bands.visits(shingle_sets.sizes)
        signatures = shingle_sets.part_signatures(rows, bands.parts[band_ids], band_ids)
        slice_results.append(
            [
                shingle_sets.sizes,
                *shingle_sets.digests(),
                band_ids,
                rows + text_slice.start,
                bands.parts[band_ids],
                signatures,
            ]
        )
    return [chunk["doc_id"].to_numpy(), *map(np.concatenate, zip(*slice_results))]


def _select_prefix_signatures(
    _: int, part: Columns, answers: list[Columns], bands: SizeBands
) -> pa.RecordBatch:
    """Apply the prefix filter: similar sets differ in at most d parts, so they share one of the d + 1 rarest of each."""
    doc_ids, sizes, digest, check_digest, band_ids, rows, counts, signatures = part
    doc_frequencies, min_doc_ids = answers[0]
    shared_indices = np.flatnonzero(doc_frequencies)
    assignment_indices = parent_indices(counts)[shared_indices]
    shared_counts = np.bincount(assignment_indices, minlength=len(counts))
    prefix_lengths = (
        bands.most_differences(sizes[rows], band_ids) + 1 - (counts - shared_counts)
    )
    rarest_first = shared_indices[
        np.lexsort(
            (
                signatures[shared_indices],
                doc_frequencies[shared_indices],
                assignment_indices,
            )
        )
    ]
    in_prefix = concat_ranges(0, shared_counts) < prefix_lengths[assignment_indices]

    row = rows[assignment_indices[in_prefix]]
    band = band_ids[assignment_indices[in_prefix]]
    min_doc_id = min_doc_ids[rarest_first[in_prefix]]
    order = np.lexsort((min_doc_id, band, row))
    order = order[run_start_mask(row[order], band[order], min_doc_id[order])]
    offsets = lengths_to_offsets(np.bincount(row[order], minlength=len(sizes)))
    columns = [
        doc_ids,
        sizes,
        digest,
        check_digest,
        list_array(band[order], offsets),
        list_array(min_doc_id[order], offsets),
    ]
    return pa.record_batch(
        columns, ["doc_id", "n_shingles", "digest", "check_digest", "bands", "hubs"]
    )


def _with_representatives(
    doc_summaries: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    digest_keys = ["digest", "check_digest"]
    digest_groups = scratch.keep(
        doc_summaries.filter(size("hubs") > 0)
        .groupBy(*digest_keys)
        .agg(F.min("doc_id").alias("representative_id"), count("*").alias("copies"))
    )
    # Empty sets have no group. Salt their join key with the doc id so they don't all land in one task.
    salted = doc_summaries.withColumn(
        "digest", when(col("n_shingles") > 0, col("digest")).otherwise(col("doc_id"))
    )
    joined = salted_join_groups(
        salted, digest_groups, digest_keys, "copies", "doc_id", "left"
    )
    return joined.drop(*digest_keys).withColumn(
        "representative_id", coalesce("representative_id", "doc_id")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _compute_pivot_distances(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each right row's Jaccard `distance` to the pivot on the left, and whether it is in the same component (`kin`)."""
    pivot = left[0]
    component_ids = tile["component"].to_numpy()
    shingle_sets = ShingleSets.of(tile["text"], shingle_words)
    overlaps = shingle_sets.intersections(pivot, right)
    distances = 1 - overlaps / (
        shingle_sets.sizes[right] + shingle_sets.sizes[pivot] - overlaps
    )
    members = tile.select([*_MEMBER_COLUMNS, "pivot"]).take(right)
    in_pivot_component = component_ids[right] == component_ids[pivot]
    yield members.append_column("kin", pa.array(in_pivot_component)).append_column(
        "distance", pa.array(distances)
    )


def _compare_tile(
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    shingle_words: int,
    bands: SizeBands,
    spanning: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield similar pairs across different components of a tile. With `spanning`, each match merges the two immediately."""
    band = tile["band"][0].as_py()
    doc_ids = tile["doc_id"].to_numpy()
    component_ids = np.array(tile["component"])
    shingle_sets = ShingleSets.of(tile["text"], shingle_words)
    bitmaps = shingle_sets.bitmaps(
        int(bands.differences[band]) * BITS_PER_DIFFERENCE // 64 + 1
    )
    in_primary_band = shingle_sets.sizes >= bands.lowest[band]
    for position, row in enumerate(left):
        candidates = right[position + 1 :] if left is right else right
        candidates = candidates[
            (component_ids[candidates] != component_ids[row])
            & (in_primary_band[candidates] | in_primary_band[row])
        ]
        if not len(candidates):
            continue
        size_sums = shingle_sets.sizes[candidates] + shingle_sets.sizes[row]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlaps = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(shingle_sets.sizes[candidates], shingle_sets.sizes[row]),
        )
        passes_filter = bands.are_similar(max_overlaps, size_sums)
        if not passes_filter.any():
            continue
        candidates = candidates[passes_filter]
        size_sums = size_sums[passes_filter]
        overlaps = shingle_sets.intersections(row, candidates)
        is_similar = bands.are_similar(overlaps, size_sums)
        if spanning:
            component_ids[
                np.isin(component_ids, component_ids[candidates[is_similar]])
            ] = component_ids[row]
        matched_ids = doc_ids[candidates[is_similar]]
        yield pa.record_batch(
            {
                "left_id": np.minimum(matched_ids, doc_ids[row]),
                "right_id": np.maximum(matched_ids, doc_ids[row]),
                "jaccard": (overlaps / (size_sums - overlaps))[is_similar],
            }
        )
