"""Ingest the source CSV files into typed tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.profiling import column_shapes
from marketlens.operators.reshape import union_with_label
from marketlens.runtime import map_concurrently
from marketlens.sources.marketplace import read_table
from marketlens.sources.results import ResultStore
from marketlens.sources.schemas import SOURCE_TABLES


def ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_names: Mapping[str, str] | Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Convert the nine source CSV files or directories to Parquet and return a profile of each stored column.

    Each table is read from `<table>.csv` unless overridden in `file_names`. A missing required column
    fails the job before anything is written, and a malformed value fails that table's write. Afterwards,
    `output_dir` can be used as the `data_dir` of the other jobs.
    """
    source_files = {name: f"{name}.csv" for name in SOURCE_TABLES} | dict(file_names)
    if unknown_tables := source_files.keys() - set(SOURCE_TABLES):
        raise ValueError(f"Not source tables: {', '.join(sorted(unknown_tables))}")
    tables = map_concurrently(
        spark,
        lambda name: read_table(spark, data_dir, name, source_files[name]),
        SOURCE_TABLES,
    )
    store = ResultStore(spark, output_dir)
    store.write_all(tables, "parquet")
    return union_with_label(
        {name: column_shapes(df) for name, df in store.read_all(SOURCE_TABLES).items()},
        "table_name",
    )
