"""Scratch storage for corpus-sized intermediate tables, which must not outlive the step that needs them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlens.runtime import stage_as_parquet, new_staging_path
from marketlens.sources.files import StoragePath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared staging directory for the lifetime of the application."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return stage_as_parquet(df)


class ScratchStorage:
    """Context manager that materializes DataFrames in the shared staging directory and deletes them on exit."""

    def __init__(self) -> None:
        self._made: list[StoragePath] = []

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._made:
            self._made.pop().remove()

    def keep(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        staging_dir = StoragePath(spark, new_staging_path(spark))
        self._made.append(staging_dir)
        with _enable_shuffle_cleanup(spark):
            return stage_as_parquet(df, staging_dir.path)

    def keep_only(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete all previously staged tables. `df` may be derived from them."""
        staged = self.keep(df)
        while len(self._made) > 1:
            self._made.pop(0).remove()
        return staged


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a table is written. Spark would otherwise retain them until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
