"""Read the raw marketplace tables from a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.functions.numbers import nan_to_null
from marketlens.runtime import map_concurrently
from marketlens.sources.csv_files import read_csv
from marketlens.sources.files import StoragePath
from marketlens.sources.results import ResultStore
from marketlens.sources.schemas import (
    SCHEMAS,
    SOURCE_TABLES,
    require_columns,
    required_columns,
)

Tables = Mapping[str, DataFrame]


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, file_name: str | None = None
) -> DataFrame:
    """Read a table, validate its required columns and replace NaN with null.

    Look for `<table_name>.parquet`, then `<table_name>.csv`, then the ingestion output. Pass
    `file_name` to read a differently named file or directory with either extension.
    """
    base_dir = StoragePath(spark, data_dir)
    candidates = (
        name
        for name in (f"{table_name}.parquet", f"{table_name}.csv")
        if (base_dir / name).exists()
    )
    source_name = file_name or next(candidates, None)
    if source_name is None:
        store = ResultStore(spark, data_dir)
        if not store.has(table_name):
            raise FileNotFoundError(f"{base_dir.path} holds no table {table_name}")
        df = store.read(table_name)
    elif not (base_dir / source_name).exists():
        raise FileNotFoundError(f"{base_dir.path} holds no {source_name}")
    elif source_name.endswith(".parquet"):
        df = spark.read.parquet(f"{base_dir.path}/{source_name}")
    else:
        df = read_csv(spark, f"{base_dir.path}/{source_name}", SCHEMAS[table_name])
    require_columns(table_name, df.columns, required_columns(table_name))
    return replace_nan_with_null(df)


def read_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read and validate several tables up front so that a job fails fast on invalid input."""
    return map_concurrently(
        spark, lambda table_name: read_table(spark, data_dir, table_name), table_names
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return (
        df.withColumns({name: nan_to_null(col(f"`{name}`")) for name in float_cols})
        if float_cols
        else df
    )
