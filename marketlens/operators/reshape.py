"""Helpers to select columns by type and to unpivot, union and concatenate DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType, StringType


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, NumericType, exclude)


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, StringType, exclude)


def _columns_of_type(
    df: DataFrame, data_type: type, exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def union_with_label(tables: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_col` column with each one's key in `tables`."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(key).alias(label_col), "*") for key, df in tables.items()),
    )


def unpivot(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    label_col: str = "column_name",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` columns, the column name and its `value` cast to `value_type`."""
    entries = array(
        *(
            struct(
                lit(name).alias(label_col), col(name).cast(value_type).alias("value")
            )
            for name in columns
        )
    )
    return df.select(
        *keep,
        inline(
            entries.cast(f"array<struct<{label_col}: string, value: {value_type}>>")
        ),
    )


def concat_columns(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    row_structs = [
        other.select(struct("*")).scalar().alias(f"_row{index}")
        for index, other in enumerate(others)
    ]
    return first.select("*", *row_structs).select(
        *first.columns, *(f"_row{index}.*" for index in range(len(others)))
    )
