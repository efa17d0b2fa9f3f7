"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from marketlens.operators.reshape import union_with_label
from marketlens.sources.schemas import to_ddl
from marketlens.sources.versions import Version, VersionedFolder

_TOMBSTONE_COLUMN = "_deleted"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus later change batches.

    Each batch writes only the changed rows and is committed atomically. Once `max_change_batches`
    have accumulated, they are compacted into one to keep reads cheap. The snapshot is rewritten
    only when the changes reach `max_changed_share` of its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        max_change_batches: int = 16,
        max_changed_share: float = 0.25,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = key
        self.max_change_batches = max_change_batches
        self.max_changed_share = max_changed_share
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.exists()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._publish(rows, full=True)

    def upsert(self, rows: DataFrame, delete: DataFrame | None = None) -> None:
        """Upsert `rows` and delete the keys in `delete`. Keys must be unique within and across both inputs.

        The operation is idempotent, so a failed job can safely retry the same batch.
        """
        if not self.exists():
            self.replace(rows)
            return
        changes_df = rows.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if delete is not None:
            tombstones_df = delete.select(self.key, lit(True).alias(_TOMBSTONE_COLUMN))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._publish(changes_df, full=False)

        snapshot, batches = self._live_versions()
        if len(batches) >= self.max_change_batches:
            latest_changes_df = self._latest_changes(batches)
            if (
                latest_changes_df.count()
                >= self.max_changed_share * self._scan(snapshot).count()
            ):
                self.replace(self.read())
            else:
                self._publish(latest_changes_df, full=False, merged=True)
            # Retain the versions this compaction superseded, because readers may still be using them.
            self._folder.discard_own_before(batches[-1].number, but=[snapshot.number])

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        snapshot, batches = self._live_versions()
        snapshot_df = self._scan(snapshot)
        if not batches:
            return snapshot_df
        unchanged_df = snapshot_df.join(
            self._changes(batches).select(self.key), self.key, "left_anti"
        )
        upserted_df = self._latest_changes(batches).filter(~col(_TOMBSTONE_COLUMN))
        return unchanged_df.select(snapshot_df.columns).unionByName(
            upserted_df.select(snapshot_df.columns)
        )

    def _changes(self, batches: list[Version]) -> DataFrame:
        return union_with_label(
            {batch.number: self._scan(batch) for batch in batches}, "_version"
        )

    def _latest_changes(self, batches: list[Version]) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_version"))
        )
        return (
            self._changes(batches)
            .withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age", "_version")
        )

    def _publish(self, rows: DataFrame, full: bool, merged: bool = False) -> None:
        # Sort by key so lookups can use Parquet min/max statistics to skip most of each file.
        writer = rows.sortWithinPartitions(self.key).write
        self._folder.publish(
            writer.parquet, full=full, merged=merged, types=dict(rows.dtypes)
        )

    def _scan(self, version: Version) -> DataFrame:
        return self.spark.read.schema(to_ddl(version.manifest["types"])).parquet(
            version.path
        )

    def _live_versions(self) -> tuple[Version, list[Version]]:
        """Return the latest snapshot and its change batches, newest first, ending at the latest compacted batch."""
        batches: list[Version] = []
        for version in self._folder.newest_first():
            if version.manifest["full"]:
                return version, batches
            if not (batches and batches[-1].manifest.get("merged")):
                batches.append(version)
        raise FileNotFoundError(f"Nothing complete has been written to {self.path}")
