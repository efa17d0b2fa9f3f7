"""Matrix operations on Arrow batches inside Spark tasks, for logic that column expressions do not support."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, unwrap_udt

CHUNK_ROWS = 2_048
FAN_IN = 32
MAX_PARTITIONS_PER_TASK = 8

Statistic = Callable[..., np.ndarray]


def vector_to_struct(column: str = "features") -> Column:
    """Convert a vector column to the struct that `as_matrix` reads, preserving sparsity.

    Dense vectors get empty indices instead of null, because Spark's Arrow writer takes time
    quadratic in the number of consecutive null arrays.
    """
    struct_col = unwrap_udt(column)
    return struct_col.withField(
        "indices", coalesce(struct_col["indices"], array())
    ).alias(column)


def as_matrix(column: pa.StructArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of sparse or dense `vector_to_struct` values to a dense matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.field("values")
    counts = values.value_lengths().to_numpy()
    is_sparse = column.field("type").to_numpy() == 0
    entries = values.flatten().to_numpy()
    width = column.field("size")[0].as_py() if is_sparse[0] else counts[0]
    if (counts == width).all():
        return entries.reshape(len(column), width).copy()
    positions = indices = column.field("indices").flatten().to_numpy()
    if not is_sparse.all():
        positions = np.arange(len(entries)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        positions[np.repeat(is_sparse, counts)] = indices
    matrix = np.zeros((len(column), width))
    matrix[np.repeat(np.arange(len(column)), counts), positions] = entries
    return matrix


def iter_matrices(column: pa.StructArray | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield a vector column as dense matrices of at most `CHUNK_ROWS` rows."""
    return (
        as_matrix(column.slice(start, CHUNK_ROWS))
        for start in range(0, len(column), CHUNK_ROWS)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows. Fast, but accurate only to about 1e-15 of their squared norms."""
    distances = (-2 * left) @ right.T
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def map_features(function: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Build an array column by applying `function` to feature matrices. It must return one row per input row."""

    @arrow_udf("array<double>")
    def apply(column: pa.Array) -> pa.Array:
        result = np.concatenate(
            [function(chunk) for chunk in iter_matrices(column)], dtype=float
        ).reshape(len(column), -1)
        return pa.ListArray.from_arrays(
            np.arange(0, result.size + 1, result.shape[1], dtype=np.int32),
            result.ravel(),
        )

    return apply(vector_to_struct())


class RowAggregator:
    """Sums array-valued statistics over all rows of a DataFrame, in one pass per call.

    The statistic receives a chunk's feature matrix and one array per column in `columns`. Partial sums
    are merged by tree aggregation, so neither a task nor the driver receives more than `fan_in` of them.
    """

    def __init__(
        self, examples: DataFrame, *columns: str, fan_in: int = FAN_IN
    ) -> None:
        self.rows = examples.select(vector_to_struct(), *columns)
        self._partitions = examples.rdd.getNumPartitions()
        self._fan_in = fan_in

    def __call__(self, statistic: Statistic) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_and_serialize(
                statistic(*arrays) for batch in batches for arrays in iter_chunks(batch)
            )

        sums_df = self.rows.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
        num_partitions = self._partitions
        while num_partitions > self._fan_in:
            num_partitions = math.ceil(num_partitions / self._fan_in)
            sums_df = sums_df.repartition(num_partitions).mapInArrow(
                _merge_partial_sums, _PARTIAL_SUM_SCHEMA
            )
        partial_sums = sums_df.collect()
        if not partial_sums:
            raise ValueError("There are no rows to learn from.")
        return sum(_deserialize_array(row.shape, row.values) for row in partial_sums)


class BatchAggregator(RowAggregator):
    """A `RowAggregator` for repeated passes, whose `rows` are (partition index, serialized Arrow batch) pairs.

    A pass needs no query planning and each task processes several partitions, so it usually runs as
    one wave of tasks without a shuffle.
    """

    def __init__(
        self, examples: DataFrame, *columns: str, fan_in: int = FAN_IN
    ) -> None:
        batch_rdd = (
            examples.select(vector_to_struct(), *columns)
            .mapInArrow(_serialize_batches, "batch binary")
            .rdd
        )
        indexed_rdd = batch_rdd.mapPartitionsWithIndex(
            lambda partition, rows: ((partition, row.batch) for row in rows)
        )
        self._partitions = batch_rdd.getNumPartitions()
        self._fan_in = fan_in
        cores = batch_rdd.context.defaultParallelism
        self.rows = indexed_rdd.coalesce(
            cores
            * max(1, math.ceil(self._partitions / (cores * MAX_PARTITIONS_PER_TASK)))
        )

    def __call__(self, statistic: Statistic) -> np.ndarray:
        def sum_by_partition(
            indexed_batches: Iterator[tuple[int, bytes]],
        ) -> Iterator[tuple[int, np.ndarray]]:
            for partition, group in groupby(indexed_batches, itemgetter(0)):
                batches = (
                    batch
                    for _, payload in group
                    for batch in pa.ipc.open_stream(payload)
                )
                yield partition, sum(
                    (
                        statistic(*arrays)
                        for batch in batches
                        for arrays in iter_chunks(batch)
                    ),
                    0.0,
                )

        sums_rdd = self.rows.mapPartitions(sum_by_partition)
        if self._partitions > self._fan_in:
            depth = math.ceil(math.log(self.rows.getNumPartitions(), self._fan_in))
            return sums_rdd.values().treeReduce(np.add, max(1, depth))
        if not (partial_sums := sorted(sums_rdd.collect(), key=itemgetter(0))):
            raise ValueError("There are no rows to learn from.")
        return sum(partial_sum for _, partial_sum in partial_sums)


@contextmanager
def repeated_sums(examples: DataFrame, *columns: str) -> Iterator[RowAggregator]:
    """Yield a `RowAggregator` whose rows stay cached until the context exits. Spark recomputes lost partitions."""
    aggregator = BatchAggregator(examples, *columns)
    aggregator.rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield aggregator
    finally:
        aggregator.rows.unpersist()


_PARTIAL_SUM_SCHEMA = "shape array<bigint>, values binary"


def iter_chunks(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Yield chunks of at most `CHUNK_ROWS` rows, with the first column as a matrix and the others as arrays."""
    for start in range(0, batch.num_rows, CHUNK_ROWS):
        features, *other_columns = batch.slice(start, CHUNK_ROWS).columns
        yield [as_matrix(features), *(column.to_numpy() for column in other_columns)]


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _sum_and_serialize(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(arrays, None)
    if first is not None:
        total = sum(arrays, first).astype(float)
        yield pa.record_batch({"shape": [total.shape], "values": [total.tobytes()]})


def _deserialize_array(shape: list[int], values: bytes) -> np.ndarray:
    return np.frombuffer(values).reshape(shape)


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_and_serialize(
        _deserialize_array(**row) for batch in batches for row in batch.to_pylist()
    )
