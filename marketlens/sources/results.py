"""Versioned storage for named result tables and models in an output directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from marketlens.runtime import map_concurrently, new_staging_path
from marketlens.sources.csv_files import read_csv, write_csv
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.schemas import to_ddl
from marketlens.sources.versions import VersionedFolder

_WRITERS = {"csv": write_csv, "parquet": lambda df, path: df.write.parquet(path)}


class ResultStore:
    """Reads and writes tables at `<root>/<table>` and models at `<root>/models/<workload>/<model>`.

    Each write is an atomic overwrite: readers see the previous version until the write commits.
    If `root` is omitted, the store uses a new staging path under the checkpoint directory. All
    tables written by one instance share a run ID.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_staging_path(spark)).rstrip("/")
        self._run = uuid.uuid4().hex
        self._folders: dict[str, VersionedFolder] = {}

    def write(self, name: str, df: DataFrame, file_format: str = "csv") -> None:
        """Write a table as `csv` (with a header) or `parquet`, recording its schema in the manifest."""
        writer = _WRITERS[file_format]
        folder = self._folder(name)
        manifest = {"format": file_format, "types": dict(df.dtypes), "run": self._run}
        version = folder.publish(lambda path: writer(df, path), **manifest)
        folder.point_to(version)
        folder.discard_own_before(version.number)

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "csv"
    ) -> None:
        """Write several tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name], file_format), tables
        )

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version. Partial writes are ignored."""
        return self._folder(name).exists()

    def from_one_run(self, names: Iterable[str]) -> bool:
        """Return whether all the tables were committed by the same run. An interrupted rerun can leave a mix."""
        run_ids = {
            (
                self._folder(name).latest().manifest.get("run", "")
                if self.has(name)
                else None
            )
            for name in names
        }
        return len(run_ids) == 1 and None not in run_ids

    def path(self, name: str) -> str:
        """Return the directory of the table's latest version, for use by external tools."""
        return self._folder(name).latest().path

    def read(self, name: str) -> DataFrame:
        """Read the table's latest version using the schema it was written with."""
        version = self._folder(name).latest()
        column_types = version.manifest["types"]
        if version.manifest["format"] == "csv":
            return read_csv(self.spark, version.path, column_types)
        return self.spark.read.schema(to_ddl(column_types)).parquet(version.path)

    def read_all(
        self, required: Iterable[str], optional: Iterable[str] = ()
    ) -> dict[str, DataFrame]:
        """Read all required tables and any optional tables that exist. Raise if a required table is missing."""
        return map_concurrently(
            self.spark, self.read, [*required, *filter(self.has, optional)]
        )

    def keyed_table(self, name: str, key: str) -> KeyedTable:
        """Return a table in this store that supports row-level upserts and deletes."""
        return KeyedTable(self.spark, f"{self.root}/{name}", key)

    def save_models(self, workload: str, models: Mapping[str, PipelineModel]) -> None:
        """Save each model under its name."""

        def save_model(name: str) -> None:
            folder = self._folder(f"models/{workload}/{name}")
            folder.discard_own_before(folder.publish(models[name].save).number)

        map_concurrently(self.spark, save_model, models)

    def load_model(self, workload: str, name: str) -> PipelineModel:
        return PipelineModel.load(
            self._folder(f"models/{workload}/{name}").latest().path
        )

    def _folder(self, name: str) -> VersionedFolder:
        if name not in self._folders:
            self._folders[name] = VersionedFolder(self.spark, f"{self.root}/{name}")
        return self._folders[name]
