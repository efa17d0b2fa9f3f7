"""Sharded aggregation and lookups for tables with about as many entries as the corpus has words.

One Spark row per entry would make every shuffle several times the size of the corpus. Instead, each
row is a *part*: a few compressed integer or float columns with up to a few million entries. Tasks
combine equal keys map-side, and Spark shuffles blocks of entries. A hot key that makes up a third
of the corpus therefore costs only one entry per part.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
)

from marketlens.llm.arrays import (
    unique_index_and_inverse,
    mix64,
    run_start_mask,
    stable_argsort,
    iter_text_chunks,
)
from marketlens.llm.parcels import (
    PARTS_SCHEMA,
    Columns,
    MessageBatch,
    ShuffleRoute,
    build_parts_batch,
    serialize_columns,
    concat_parts,
    deserialize_columns,
)

SHARD_ENTRIES = 1_000_000

_MESSAGES_SCHEMA = f"{PARTS_SCHEMA}, question int"


@dataclass(frozen=True)
class ShardedTable:
    """A hash-partitioned table. Part i holds the sorted key columns, then the value columns, for keys that hash to i."""

    parts: DataFrame
    shards: int
    value_types: Sequence[type]


def serialize_part(
    part_id: int, num_entries: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    return build_parts_batch([part_id], [num_entries], [serialize_columns(columns)])


def build_text_parts(
    texts: DataFrame, max_bytes: int, build_columns: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Build one part per roughly `max_bytes` of text. Materialize the result to make the part ids stable."""

    def build_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in map(build_columns, iter_text_chunks(batches, max_bytes)):
            yield serialize_part(0, max(map(len, columns)), columns)

    return texts.mapInArrow(build_parts, PARTS_SCHEMA).withColumn(
        "part", monotonically_increasing_id()
    )


def map_parts(
    parts: DataFrame,
    func: Callable[[Columns], pa.RecordBatch],
    schema: str = PARTS_SCHEMA,
) -> DataFrame:
    return parts.select("data").mapInArrow(
        lambda batches: (
            func(deserialize_columns(payload.as_py()))
            for batch in batches
            for payload in batch["data"]
        ),
        schema,
    )


def count_entries(parts: DataFrame) -> int:
    return parts.agg(F.sum("entries")).first()[0] or 0


def estimate_num_shards(parts: DataFrame) -> int:
    """Return a shard count for materialized `parts` such that each shard fits in a task and every core has work."""
    return max(
        math.ceil(count_entries(parts) / SHARD_ENTRIES),
        parts.sparkSession.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class ShardedAggregator:
    """Groups entries by key, reducing each value column with its own NumPy ufunc.

    A key is either one column of arbitrary 64-bit integers, or several columns of integers from 0 to 2^40.
    """

    shards: int
    reducers: Sequence[np.ufunc]

    def send(self, keys: Columns, values: Columns) -> pa.RecordBatch:
        """Combine a task's entries map-side and serialize them into blocks for their destination shards."""
        return self._pass_on([*keys, *values], origin=int(keys[-1].sum()), hop=0)

    def gather(
        self,
        blocks: DataFrame,
        finalize: Callable[[int, Columns], Columns] | None = None,
    ) -> DataFrame:
        """Merge the blocks from `send` into one part per shard. `finalize` may drop entries and change the value columns."""

        def merge_shard(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            columns = self._combine(MessageBatch.opened(group["data"]).columns)
            if finalize:
                columns = finalize(key[0].as_py(), columns)
            return pa.table(serialize_part(key[0].as_py(), len(columns[0]), columns))

        routed = _route_through_relays(
            blocks,
            ShuffleRoute.to(self.shards),
            lambda messages, *args: self._pass_on(messages.columns, *args),
        )
        return routed.groupBy("part").applyInArrow(merge_shard, PARTS_SCHEMA)

    def _pass_on(self, entries: Columns, origin: int, hop: int) -> pa.RecordBatch:
        combined = self._combine(entries)
        messages = MessageBatch.of(
            0, _assign_shards(combined[: -len(self.reducers)], self.shards), combined
        )
        return messages.parcels(ShuffleRoute.to(self.shards), origin, hop)

    def _combine(self, entries: Columns) -> Columns:
        keys = entries[: -len(self.reducers)]
        values = entries[-len(self.reducers) :]
        codes = _encode_sort_keys(keys)
        order = stable_argsort(codes)
        starts = np.flatnonzero(run_start_mask(codes[order]))
        combined = (
            reducer.reduceat(value[order], starts)
            for reducer, value in zip(self.reducers, values, strict=True)
        )
        return [*(key[order[starts]] for key in keys), *combined]


def look_up(
    parts: DataFrame,
    lookups: Sequence[tuple[ShardedTable, Callable[[Columns], Columns]]],
    finalize: Callable[[int, Columns, list[Columns]], pa.RecordBatch],
    schema: str = PARTS_SCHEMA,
) -> DataFrame:
    """Look up keys from each of the materialized `parts` in sharded tables, and convert the results to rows.

    Each lookup is a table and a function that extracts key columns from a part's columns. `finalize`
    receives the part's id, its columns and, for each lookup, the value columns aligned with the keys,
    with zeros for keys missing from the table.
    """
    specs = [
        (table.shards, table.value_types, extract_keys)
        for table, extract_keys in lookups
    ]
    num_parts, num_entries = parts.agg(count("*"), F.sum("entries")).first()
    # Replicate tables that are small relative to the probe side, so no shard gets more requests than fit in a task.
    num_replicas = math.ceil(
        (num_entries or 1) / (2 * SHARD_ENTRIES) / min(shards for shards, *_ in specs)
    )
    request_route = ShuffleRoute.to(num_replicas * max(shards for shards, *_ in specs))
    response_route = ShuffleRoute.to(num_parts)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, payload in (
            row
            for batch in batches
            for row in zip(batch["part"].to_pylist(), batch["data"])
        ):
            columns = deserialize_columns(payload.as_py())
            replica = int(mix64(np.array([~part_id]))[0]) % num_replicas
            for lookup_id, (shards, _, extract_keys) in enumerate(specs):
                keys = _deduplicate_keys(extract_keys(columns))[0]
                messages = MessageBatch.of(part_id, _assign_shards(keys, shards), keys)
                yield _with_lookup_id(
                    lookup_id,
                    replace(
                        messages, addresses=messages.addresses * num_replicas + replica
                    ).parcels(request_route, part_id),
                )

    def serve_requests(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        address, lookup_id = (field.as_py() for field in key)
        shard_columns, request_blocks = _split_part_and_messages(group)
        if not request_blocks.num_rows:
            return pa.table({})
        requests = MessageBatch.opened(request_blocks["data"])
        response = MessageBatch(
            requests.senders,
            requests.addresses,
            requests.lengths,
            _lookup_values(requests.columns, shard_columns, specs[lookup_id][1]),
        )
        return pa.table(
            _with_lookup_id(lookup_id, response.parcels(response_route, address))
        )

    def finalize_part(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        columns, responses = _split_part_and_messages(group)
        results = [
            _align_responses_to_keys(
                responses.filter(pc.equal(responses["question"], lookup_id)),
                extract_keys(columns),
                shards,
                value_types,
            )
            for lookup_id, (shards, value_types, extract_keys) in enumerate(specs)
        ]
        return pa.table(finalize(key[0].as_py(), columns, results))

    shard_inputs = _route_through_relays(
        parts.mapInArrow(build_requests, _MESSAGES_SCHEMA),
        request_route,
        lambda messages, *args: messages.parcels(request_route, *args),
    )
    for lookup_id, (table, _) in enumerate(lookups):
        addresses = explode(
            sequence(
                col("part") * num_replicas,
                col("part") * num_replicas + num_replicas - 1,
            )
        ).alias("part")
        shards = table.parts.select(addresses, "data", lit(lookup_id).alias("question"))
        shard_inputs = shard_inputs.unionByName(shards, allowMissingColumns=True)
    responses = shard_inputs.groupBy("part", "question").applyInArrow(
        serve_requests, _MESSAGES_SCHEMA
    )
    routed_responses = _route_through_relays(
        responses,
        response_route,
        lambda messages, *args: messages.parcels(response_route, *args),
    )
    parts_with_responses = routed_responses.unionByName(
        parts.select("part", "data"), allowMissingColumns=True
    )
    return parts_with_responses.groupBy("part").applyInArrow(finalize_part, schema)


def _route_through_relays(
    blocks: DataFrame,
    route: ShuffleRoute,
    forward: Callable[[MessageBatch, int, int], pa.RecordBatch],
) -> DataFrame:
    """Shuffle blocks through the route's relays, if any. Blocks for different lookups are kept separate."""
    group_keys = [name for name in ("part", "question") if name in blocks.columns]

    def apply_hop(df: DataFrame, hop: int) -> DataFrame:
        def relay(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            forwarded = forward(MessageBatch.opened(group["data"]), key[0].as_py(), hop)
            return pa.table(
                _with_lookup_id(key[1].as_py(), forwarded) if key[1:] else forwarded
            )

        return df.groupBy(*group_keys).applyInArrow(relay, blocks.schema)

    return reduce(apply_hop, range(1, len(route.widths) + 1), blocks)


def _with_lookup_id(lookup_id: int, blocks: pa.RecordBatch) -> pa.RecordBatch:
    return blocks.append_column(
        "question", pa.array(np.full(len(blocks), lookup_id, np.int32))
    )


def _split_part_and_messages(rows: pa.Table) -> tuple[Columns, pa.Table]:
    """Split a group into its stored part (the row with null `entries`) and the message blocks addressed to it."""
    part_data = rows["data"].filter(rows["entries"].is_null())
    return (
        deserialize_columns(part_data[0].as_py()) if len(part_data) else []
    ), rows.filter(rows["entries"].is_valid())


def _lookup_values(
    keys: Columns, shard_columns: Columns, value_types: Sequence[type]
) -> Columns:
    if not shard_columns or not len(shard_columns[0]):
        return [np.zeros(len(keys[0]), dtype) for dtype in value_types]
    shard_codes, probe_codes = np.split(
        _encode_sort_keys(concat_parts([shard_columns[: len(keys)], keys])),
        [len(shard_columns[0])],
    )
    positions = np.minimum(
        np.searchsorted(shard_codes, probe_codes), len(shard_codes) - 1
    )
    found = shard_codes[positions] == probe_codes
    return [
        np.where(found, column[positions], 0) for column in shard_columns[len(keys) :]
    ]


def _align_responses_to_keys(
    responses: pa.Table, keys: Columns, shards: int, value_types: Sequence[type]
) -> Columns:
    """Reorder the response values to match `keys`.

    Responses carry no keys. Once sorted by sender, they are in the order in which the distinct keys were sent.
    """
    if not responses.num_rows:
        return [np.zeros(0, dtype) for dtype in value_types]
    keys, positions = _deduplicate_keys(keys)
    response_indices = np.empty(len(keys[0]), np.int64)
    response_indices[np.argsort(_assign_shards(keys, shards), kind="stable")] = (
        np.arange(len(response_indices))
    )
    messages, positions = (
        MessageBatch.opened(responses["data"]),
        response_indices[positions],
    )
    return [
        values[positions] for values in messages.sorted_by(messages.senders).columns
    ]


def _encode_sort_keys(keys: Columns) -> np.ndarray:
    """Encode each key as a single integer, preserving sort order."""
    codes = keys[0]
    for column in keys[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
            codes = unique_index_and_inverse(codes)[1]
        codes = codes * radix + column
    return codes


def _deduplicate_keys(keys: Columns) -> tuple[Columns, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    unique_indices, inverse = unique_index_and_inverse(_encode_sort_keys(keys))
    return [key[unique_indices] for key in keys], inverse


def _assign_shards(keys: Columns, shards: int) -> np.ndarray:
    hashes = mix64(keys[0])
    for column in keys[1:]:
        hashes = mix64(hashes + column.astype(np.uint64))
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.min_scalar_type(shards))
