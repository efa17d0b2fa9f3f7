"""Feature encoding: standardize numeric columns and one-hot encode categorical columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    inline,
    lit,
    pmod,
    stddev_pop,
    struct,
    when,
)

from marketlens.functions.numbers import null_to_zero
from marketlens.ml.stages import DataclassModel, DataclassEstimator
from marketlens.operators.reshape import numeric_columns, string_columns, unpivot
from marketlens.runtime import run_concurrently

MAX_LEVELS_CONF = "spark.marketlens.maxLevels"
MAX_LEVELS = 5_000


@dataclass(eq=False)
class FeatureEncoder(DataclassEstimator):
    """Fits scaling statistics for `numbers` and the levels of `categories`. An all-null column produces no feature.

    Numeric columns are scaled by the population standard deviation, whereas Spark's `StandardScaler`
    uses the sample standard deviation. With `drop_first`, each category's smallest level gets no indicator.
    Null categories are replaced with `missing_level`, if set. More than `max_levels` levels in total raise
    an error, as they usually indicate an id column; the limit defaults to the session config `MAX_LEVELS_CONF`.
    """

    numbers: Sequence[str] = ()
    categories: Sequence[str] = ()
    drop_first: bool = True
    missing_level: str | None = None
    max_levels: int | None = None

    @classmethod
    def of_columns(cls, df: DataFrame, exclude: Collection[str]) -> FeatureEncoder:
        """Create an encoder for all numeric and string columns of `df` except those in `exclude`."""
        return cls(numeric_columns(df, exclude), string_columns(df, exclude))

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        spark = dataset.sparkSession
        scales, levels = run_concurrently(
            spark, lambda: self._scales(dataset), lambda: self._levels(dataset)
        )
        return FeatureEncoderModel(scales, levels, self.missing_level)

    def _scales(self, dataset: DataFrame) -> dict[str, tuple[float, float]]:
        if not self.numbers:
            return {}
        summary = dataset.agg(
            *(struct(avg(name), stddev_pop(name)) for name in self.numbers)
        ).first()
        # A standard deviation this small relative to the mean is floating-point error in a constant column.
        return {
            name: (mean, stddev if stddev > 1e-13 * abs(mean) else 0.0)
            for name, (mean, stddev) in zip(self.numbers, summary)
            if mean is not None
        }

    def _levels(self, dataset: DataFrame) -> dict[str, list[str]]:
        limit = self.max_levels or int(
            dataset.sparkSession.conf.get(MAX_LEVELS_CONF, str(MAX_LEVELS))
        )
        categories_df = dataset.select(
            *(
                _category_level(name, self.missing_level).alias(name)
                for name in self.categories
            )
        )
        distinct_levels = (
            unpivot(categories_df, self.categories, "string")
            .dropna()
            .distinct()
            .take(limit + 1)
        )
        if len(distinct_levels) > limit:
            raise ValueError(
                f"{', '.join(self.categories)} have more than {limit} levels; see {MAX_LEVELS_CONF}."
            )
        start = 1 if self.drop_first else 0
        levels = {
            name: sorted(level for column, level in distinct_levels if column == name)[
                start:
            ]
            for name in self.categories
        }
        return {
            name: column_levels
            for name, column_levels in levels.items()
            if column_levels
        }


@dataclass(eq=False)
class FeatureEncoderModel(DataclassModel):
    """Adds the `features` vector: scaled numeric columns first, then indicators. An unseen level sets no indicator."""

    scales: dict[str, tuple[float, float]]
    levels: dict[str, list[str]]
    missing_level: str | None

    @property
    def feature_names(self) -> list[str]:
        return [
            *self.scales,
            *(
                f"{name}_{level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def explode(self, dataset: DataFrame, key: str) -> DataFrame:
        """Return the features in long format as `key`, `feature` and `value`, omitting indicators that are 0."""
        entries = [(lit(name), self._scaled(name)) for name in self.scales]
        for name in self.levels:
            indicator = concat(
                lit(f"{name}_"), _category_level(name, self.missing_level)
            )
            entries.append((when(self._place(name) > 0, indicator), lit(1.0)))
        entries_col = array(
            *(
                struct(feature, value).cast(_FEATURE_VALUE_SCHEMA)
                for feature, value in entries
            )
        ).cast(f"array<{_FEATURE_VALUE_SCHEMA}>")
        return dataset.select(key, inline(entries_col)).filter(
            col("feature").isNotNull()
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_cols = [f"_scaled_{name}" for name in self.scales]
        index_cols = [f"_index_{name}" for name in self.levels]
        indicator_cols = [f"_indicators_{name}" for name in self.levels]
        encoded_df = dataset.select(
            "*",
            *(
                self._scaled(name).alias(alias)
                for name, alias in zip(self.scales, scaled_cols)
            ),
            *(self._index(name, alias) for name, alias in zip(self.levels, index_cols)),
        )
        if index_cols:
            encoded_df = (
                OneHotEncoder(inputCols=index_cols, outputCols=indicator_cols)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        assembled_df = VectorAssembler(
            inputCols=scaled_cols + indicator_cols, outputCol="features"
        ).transform(encoded_df)
        return assembled_df.drop(*scaled_cols, *index_cols, *indicator_cols)

    def _scaled(self, name: str) -> Column:
        mean, stddev = self.scales[name]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    def _place(self, name: str) -> Column:
        """Return the level's 1-based position among the encoded levels, or 0 if it has no indicator."""
        return null_to_zero(
            array_position(
                lit(self.levels[name]), _category_level(name, self.missing_level)
            )
        )

    def _index(self, name: str, alias: str) -> Column:
        """Return the category index. Levels without an indicator share the last index, which `OneHotEncoder` drops.

        Storing the cardinality in the column metadata saves that encoder a pass over the data.
        """
        cardinality = len(self.levels[name]) + 1
        return pmod(self._place(name) - 1, lit(cardinality)).alias(
            alias, metadata=nominal_metadata(cardinality)
        )


def nominal_metadata(cardinality: int) -> dict:
    """Build column metadata that gives `pyspark.ml` the cardinality of a category index or class label."""
    return {"ml_attr": {"type": "nominal", "num_vals": cardinality}}


_FEATURE_VALUE_SCHEMA = "struct<feature: string, value: double>"


def _category_level(name: str, missing_level: str | None) -> Column:
    return coalesce(col(name).cast("string"), lit(missing_level))
