"""Shared Spark session utilities: staging directories, checkpointing and concurrent actions."""

from __future__ import annotations

import atexit
import pickle
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from marketlens.sources.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 12

Key = TypeVar("Key")
Result = TypeVar("Result")

# Small row groups, with a size check after every row, keep tables with large values splittable and cheap to buffer.
_STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not _LOCAL_MASTER.fullmatch(sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="marketlens-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        active_dir = sc.getCheckpointDir()
        if not active_dir or urlparse(checkpoint_dir).path not in active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/marketlens-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like `materialize`, but use Parquet for compression, size statistics and column pruning.

    The files are deleted when the application exits, unless the caller supplies and manages a new `path`.
    """
    spark = df.sparkSession
    staging_path = path or new_staging_path(spark)
    df.write.options(**_STAGING_OPTIONS).parquet(staging_path)
    if path is None:
        StoragePath(spark, staging_path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(staging_path)


def stage_wide_table(df: DataFrame) -> DataFrame:
    """Stage a wide table as Parquet for column pruning, preserving the non-nullability of numeric columns."""
    non_nullable_cols = [
        field.name
        for field in df.schema
        if not field.nullable and isinstance(field.dataType, NumericType)
    ]
    staged_df = stage_as_parquet(df)
    return (
        staged_df.withColumns(
            {name: coalesce(name, lit(0)) for name in non_nullable_cols}
        )
        if non_nullable_cols
        else staged_df
    )


def fits_broadcast(row_count: float) -> bool:
    """Return whether a narrow table with `row_count` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def with_broadcast_hint(df: DataFrame, max_row_count: float) -> DataFrame:
    """Add a broadcast hint to a narrow table if the upper bound on its row count is within the broadcast limit."""
    return broadcast(df) if fits_broadcast(max_row_count) else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare a narrow derived table as the lookup side of a join.

    The table is materialized and counted. A small table is broadcast to avoid shuffling the other
    side. A large one is joined from its checkpoint, which lets adaptive query execution (AQE) split
    skewed partitions. AQE cannot do that for the direct output of an aggregation.
    """
    materialized_df = materialize(df)
    return with_broadcast_hint(materialized_df, materialized_df.count())


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before a fan-out. The explicit count stops AQE from coalescing still-small partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as statistics or model parameters, without running a Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def prepickle(func: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap `func` so that it and its dependencies are pickled once instead of once per job."""
    pickled = cloudpickle.dumps(func)
    return lambda *args: pickle.loads(pickled)(*args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so cancelling that group stops all of them. After a
    failure, pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run `action` concurrently for each key and return the results by key."""
    actions = {key: partial(action, key) for key in keys}
    return dict(zip(actions, run_concurrently(spark, *actions.values())))
