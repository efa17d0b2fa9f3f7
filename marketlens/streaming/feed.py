"""Stream files from a landing directory and upsert the results into keyed tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from marketlens.runtime import (
    fits_broadcast,
    materialize,
    shuffle_partitions,
    create_local_df,
    repartition_by_keys,
    new_staging_path,
)
from marketlens.sources.files import StoragePath
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.marketplace import replace_nan_with_null
from marketlens.sources.schemas import SCHEMAS, to_ddl


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads one table's Parquet files from a landing directory.

    With a trigger `interval`, such as "1 minute", the query keeps polling for new files. Without one,
    it processes the available files and then stops.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(to_ddl(SCHEMAS[table_name])).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return replace_nan_with_null(reader.parquet(self.folder))

    def keep_current(
        self,
        table: KeyedTable,
        stream_df: DataFrame,
        transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Upsert each micro-batch's new or changed rows. Replaying a batch after a restart is idempotent.

        `transform_batch` receives a static DataFrame, so it can use operations that streams do not support.
        """
        if not table.exists():
            table.replace(
                transform_batch(create_local_df(table.spark, [], stream_df.schema))
            )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(transform_batch(batch_df))
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{table.path}_progress")
            .trigger(**trigger)
            .start()
        )


def prepare_static_side(df: DataFrame, join_key: str) -> DataFrame:
    """Materialize the static side of a stream-static join so that micro-batches do not shuffle or sort it.

    A small table is broadcast. A large one is bucketed and sorted by `join_key` once, and its files
    are deleted when the application exits.
    """
    spark = df.sparkSession
    materialized_df = materialize(df)
    if fits_broadcast(materialized_df.count()):
        return broadcast(materialized_df)
    staging_dir = StoragePath(spark, new_staging_path(spark))
    table_name = f"marketlens_{uuid.uuid4().hex}"
    # Repartition to match the bucketing, so each bucket is a single sorted file and scans can rely on its ordering.
    writer = (
        repartition_by_keys(materialized_df, join_key)
        .write.bucketBy(shuffle_partitions(spark), join_key)
        .sortBy(join_key)
    )
    writer.saveAsTable(table_name, format="parquet", path=staging_dir.path)
    staging_dir.remove_at_exit()
    spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
    return spark.table(table_name)
