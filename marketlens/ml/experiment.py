"""Prepare a cleaned table for training: encode its features and split it into training folds and a test set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from marketlens.defaults import NUM_FOLDS, SEED, TEST_FRACTION
from marketlens.ml.encoding import FeatureEncoderModel, nominal_metadata
from marketlens.ml.examples import (
    repartition_deterministically,
    estimate_num_partitions,
)
from marketlens.operators.cleaning import CleanedTable
from marketlens.operators.sampling import train_test_split
from marketlens.runtime import materialize


@dataclass(frozen=True)
class Split:
    """Train/test split and cross-validation settings. The seed is also used by the workloads' default models."""

    test_share: float = TEST_FRACTION
    folds: int = NUM_FOLDS
    seed: int = SEED

    def apply(
        self,
        df: DataFrame,
        key: str,
        stratify: str | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Add the `subset` and `fold` columns."""
        return train_test_split(
            df, key, stratify, self.test_share, self.folds, self.seed, num_partitions
        )


@dataclass(frozen=True)
class EncodedTable:
    """A cleaned table with its key column, fitted encoder and optional `target` column."""

    table: CleanedTable
    key: str
    encoder: FeatureEncoderModel
    target: str | None = None
    target_is_class: bool = False

    @property
    def feature_names(self) -> list[str]:
        return self.encoder.feature_names

    def examples(self, *keep: str) -> DataFrame:
        """Encode all rows and return `id`, `features`, `label` (if there is a target) and the `keep` columns."""
        return self._as_examples(self.table.rows, *keep)

    def stored_examples(self, *keep: str) -> DataFrame:
        """Return `examples`, repartitioned deterministically for iterative training."""
        return repartition_deterministically(
            self.examples(*keep), self.table.rows.count()
        )

    def experiment(self, split: Split) -> Experiment:
        """Apply `split` and materialize the encoded examples. Classification splits are stratified by the target.

        A single shuffle both splits and partitions the rows, giving the same layout on any cluster.
        """
        df = self.table.rows
        stratify = self.target if self.target_is_class else None
        split_df = split.apply(
            df, self.key, stratify, estimate_num_partitions(df.count())
        )
        return Experiment(
            materialize(
                self._as_examples(split_df, "subset", "fold").sortWithinPartitions("id")
            )
        )

    def deployable(self, model: Transformer) -> PipelineModel:
        """Chain this table's cleaning and encoding with `model` into a pipeline that scores raw rows with an `id`."""
        return PipelineModel([self.table.cleaning, self.encoder, model])

    def _as_examples(self, df: DataFrame, *keep: str) -> DataFrame:
        return self.encoder.transform(df).select(
            col(self.key).alias("id"), "features", *self._label(), *keep
        )

    def _label(self) -> list[Column]:
        if self.target is None:
            return []
        return [
            col(self.target)
            .cast("double")
            .alias(
                "label", metadata=nominal_metadata(2) if self.target_is_class else {}
            )
        ]


@dataclass(frozen=True)
class Experiment:
    """Materialized examples with their `subset` and `fold` assignments."""

    examples: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.examples.filter(col("subset") == "train")

    @property
    def test(self) -> DataFrame:
        return self.examples.filter(col("subset") == "test")

    def sizes(self) -> list[Column]:
        """Return the row counts as the literal columns `train_rows` and `test_rows`."""
        counts = dict(self.examples.groupBy("subset").count().collect())
        return [
            lit(counts.get(subset, 0)).cast("bigint").alias(f"{subset}_rows")
            for subset in ("train", "test")
        ]
