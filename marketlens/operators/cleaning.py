"""Missing value handling: null out sparse columns and impute the rest."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import IntegralType

from marketlens.ml.stages import DataclassModel
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.reshape import numeric_columns, string_columns, unpivot
from marketlens.runtime import run_concurrently

SPARSE_NULL_FRACTION = 0.5


@dataclass(frozen=True)
class MissingValueStats:
    """A column's null fraction and its numeric median or string mode (None if it has no non-null values)."""

    null_share: float
    typical: float | str | None

    def is_sparse(self, threshold: float = SPARSE_NULL_FRACTION) -> bool:
        return self.null_share >= threshold


@dataclass(eq=False)
class CleaningModel(DataclassModel):
    """Sets the `sparse` columns to null and imputes nulls from `fills`. Columns missing from the input are skipped.

    Imputed integer columns become doubles, because a median can be fractional.
    """

    fills: dict[str, float | str]
    sparse: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned_columns = {}
        for field in dataset.schema:
            data_type = (
                "double" if isinstance(field.dataType, IntegralType) else field.dataType
            )
            if field.name in self.sparse:
                cleaned_columns[field.name] = lit(None).cast(data_type)
            elif field.name in self.fills:
                cleaned_columns[field.name] = coalesce(
                    col(field.name), lit(self.fills[field.name])
                )
        return dataset.withColumns(cleaned_columns) if cleaned_columns else dataset


@dataclass(frozen=True)
class CleanedTable:
    """A cleaned table and the fitted model that applies the same cleaning to new data."""

    rows: DataFrame
    cleaning: CleaningModel

    @property
    def usable(self) -> DataFrame:
        """The table without its sparse columns, which `rows` retains as nulls to keep the schema stable."""
        return self.rows.drop(*self.cleaning.sparse)


def impute_missing(
    df: DataFrame, key: str, sparse_threshold: float = SPARSE_NULL_FRACTION
) -> CleanedTable:
    """Impute nulls in every numeric and string column except `key`. No rows are dropped.

    Columns with a null fraction of at least `sparse_threshold` are set entirely to null. Other numeric
    columns are imputed with the exact median, and string columns with the mode. `df` is scanned
    several times, so it should be materialized first.
    """
    non_nullable_columns = [field.name for field in df.schema if not field.nullable]
    column_stats = compute_missing_stats(df, exclude=[key, *non_nullable_columns])
    sparse = [
        name
        for name, stats in column_stats.items()
        if stats.typical is None or stats.is_sparse(sparse_threshold)
    ]
    model = CleaningModel(
        {
            name: stats.typical
            for name, stats in column_stats.items()
            if name not in sparse
        },
        sparse,
    )
    return CleanedTable(model.transform(df), model)


def compute_missing_stats(
    df: DataFrame, exclude: Collection[str] = ()
) -> dict[str, MissingValueStats]:
    """Compute missing value statistics for each numeric and string column."""
    numeric_stats, string_stats = run_concurrently(
        df.sparkSession,
        lambda: _numeric_missing_stats(df, numeric_columns(df, exclude)),
        lambda: _string_missing_stats(df, string_columns(df, exclude)),
    )
    return numeric_stats | string_stats


def _numeric_missing_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, MissingValueStats]:
    return {
        name: MissingValueStats(
            median.null_count / max(1, median.null_count + median.value_count),
            median.values[0],
        )
        for name, median in exact_quantiles(df, columns, [0.5]).items()
    }


def _string_missing_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, MissingValueStats]:
    """Compute each string column's null fraction and mode, breaking ties by smallest value.

    Values are counted with a shuffle, so high-cardinality columns are supported.
    """
    if not columns:
        return {}
    is_not_null = col("value").isNotNull()
    count = col("count")
    value_counts = (
        unpivot(df, columns, "string").groupBy("column_name", "value").count()
    )
    summary = value_counts.groupBy("column_name").agg(
        F.sum(when(is_not_null, 0).otherwise(count)) / F.sum(count),
        F.min(when(is_not_null, struct(-count, "value")))["value"],
    )
    column_stats = {
        name: MissingValueStats(null_fraction, mode)
        for name, null_fraction, mode in summary.collect()
    }
    return {
        name: column_stats.get(name, MissingValueStats(0.0, None)) for name in columns
    }
