"""Read and write CSV files with a header, minimal quoting and embedded quotes escaped by doubling."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    every,
    from_csv,
    inline,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from marketlens.functions.numbers import nan_to_null
from marketlens.functions.times import parse_timestamp
from marketlens.sources.csv_records import read_records

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NUMERIC_TYPES = ("int", "bigint", "double")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files to a new directory, preserving strings verbatim and numbers at full precision."""
    rows.write.options(
        **_DIALECT, header=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or directory, matching `column_types` by header name rather than by position.

    Declared columns come first, in `column_types` order. The rest are inferred as numeric if all their
    values are numeric, and as strings otherwise; inference requires an extra scan. Empty fields and NaN
    become null, blank lines are skipped, and line breaks in quoted fields are preserved. A value that
    cannot be cast fails the job that reads it. Files are read in parallel regardless of size.
    """
    header, records_df = read_records(spark, path)
    columns = next(csv.reader([header.removeprefix(_BYTE_ORDER_MARK)]))
    columns = [name or f"_c{index}" for index, name in enumerate(columns)]
    raw_schema = ", ".join(f"_{index} string" for index in range(len(columns)))
    fields = from_csv("record", raw_schema, {**_DIALECT, "mode": "FAILFAST"})
    # Use a generator to parse each record once. Catalyst would duplicate a projection in every downstream filter.
    raw_df = (
        records_df.filter(F.col("record").rlike(r"\S"))
        .select(inline(array(fields)))
        .toDF(*columns)
    )
    dtypes = {
        name: dtype for name, dtype in (column_types or {}).items() if name in columns
    }
    dtypes |= _infer_types(raw_df, [name for name in columns if name not in dtypes])
    return raw_df.select(
        *(_cast_column(name, dtype, path) for name, dtype in dtypes.items())
    )


def _infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    def infer_narrowest_type(col: Column) -> Column:
        cast_checks = {
            dtype: every(when(col.isNotNull(), col.try_cast(dtype).isNotNull()))
            for dtype in _NUMERIC_TYPES
        }
        return coalesce(
            *(when(can_cast, dtype) for dtype, can_cast in cast_checks.items()),
            lit("string"),
        )

    return (
        dict(
            zip(
                columns,
                raw_df.agg(
                    *(infer_narrowest_type(F.col(f"`{name}`")) for name in columns)
                ).first(),
            )
        )
        if columns
        else {}
    )


def _cast_column(name: str, dtype: str, path: str) -> Column:
    raw_col = F.col(f"`{name}`")
    if dtype == "string":
        return raw_col
    if dtype == "timestamp_ntz":
        parsed_col = parse_timestamp(raw_col, fractions=True)
    elif dtype in ("int", "bigint"):
        # Tools that store nullable integer columns as floats export 3 as 3.0.
        parsed_col = regexp_replace(raw_col, r"\.0+\z", "").try_cast(dtype)
    else:
        parsed_col = raw_col.try_cast(dtype)
    error_message = concat(
        lit(f"Malformed {dtype} in column {name} of {path}: "), raw_col
    )
    validated_col = when(
        raw_col.isNotNull(), coalesce(parsed_col, raise_error(error_message))
    )
    return (nan_to_null(validated_col) if dtype == "double" else validated_col).alias(
        name
    )
