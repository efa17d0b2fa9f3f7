"""Helpers for building small test inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from marketlens.definitions import build_definition_sql
from marketlens.runtime import materialize


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    return run_sql(build_definition_sql(query_name), data_dir)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or Arrow tables match, ignoring row order. Null counts distinguish null from NaN."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert [column.null_count for column in tables[0]] == [
        column.null_count for column in tables[1]
    ]
    float_columns = [
        field.name for field in tables[0].schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [
        name for name in tables[0].column_names if name not in float_columns
    ] + float_columns

    def to_sorted_pandas(table):
        pdf = table.to_pandas()
        return pdf.loc[
            pdf.round(dict.fromkeys(float_columns, 6)).sort_values(sort_columns).index
        ].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        *map(to_sorted_pandas, tables),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def to_indexed_pandas(data: DataFrame | pa.Table, key: str) -> pd.DataFrame:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().set_index(key).sort_index()


def reference_feature_matrix(query_name: str, data_dir: str, key: str) -> pd.DataFrame:
    """Run a feature table's reference SQL and pivot the result to one column per feature."""
    long_pdf = run_reference_query(query_name, data_dir).to_pandas()
    return (
        long_pdf.pivot(index=key, columns="feature", values="value")
        .fillna(0)
        .sort_index()
    )


def create_examples_df(
    spark, features, labels=None, first_id=0, partitions=3
) -> DataFrame:
    """Create a materialized DataFrame of examples with consecutive IDs. Mostly zero rows become sparse vectors."""
    features = np.asarray(features, dtype=float)
    columns = {
        "id": np.arange(len(features)) + first_id,
        "values": list(features),
        "label": (
            np.zeros(len(features))
            if labels is None
            else np.asarray(labels, dtype=float)
        ),
    }
    df = spark.createDataFrame(pa.table(columns)).withColumn(
        "values", array_to_vector("values")
    )
    assembled_df = VectorAssembler(
        inputCols=["values"], outputCol="features"
    ).transform(df)
    return materialize(assembled_df.drop("values").repartition(partitions, "id"))


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
