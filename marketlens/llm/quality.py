"""An interpretable quality classifier based on additive lookup tables.

Spark extracts the text features, the tables are fitted by boosting on a bounded sample, and scoring
is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from marketlens.llm.additive_model import AdditiveModel, BoostingConfig, Term
from marketlens.llm.arrays import list_array
from marketlens.llm.corpus import sample_labelled_documents, null_to_empty, select_texts
from marketlens.llm.text_features import FEATURES, text_features
from marketlens.runtime import create_local_df
from marketlens.sources.files import StoragePath

MAX_TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class QualityModel:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
        boosting: BoostingConfig = BoostingConfig(),
    ) -> QualityModel:
        """Train on at most `max_rows` documents that have a 0/1 label, matched on `doc_id`.

        Null labels are ignored and duplicate rows count once. With no labels, all scores are 0.5.
        """

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return list_array(
                text_features(texts).ravel(), len(FEATURES) * np.arange(len(texts) + 1)
            )

        sample = sample_labelled_documents(documents, labels, label_column, max_rows)
        examples = (
            sample.select("doc_id", "label", extract_features("text").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(AdditiveModel.fit(features, examples["label"].to_numpy(), boosting))

    def score_of(self, text: Column) -> Column:
        """Return the probability that the full text is of good quality."""
        model = self.model

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(text_features(texts)))

        return score(null_to_empty(text))

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (1 if `score` >= 0.5) for every row with a non-null id.

        Scores depend only on the text. Null and empty texts are scored with all features set to 0, and
        duplicate rows are each scored.
        """
        scored = select_texts(documents, id_column, text_column).select(
            "doc_id", self.score_of(col("text")).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def tables(self, spark: SparkSession) -> DataFrame:
        """Return one row per lookup table cell, with its `features`, bin `upper_edges` and `log_odds` contribution."""
        rows = [([], [], self.model.intercept)]
        for term in self.model.terms:
            names, upper_edges = [FEATURES[feature] for feature in term.features], [
                [*edges, np.inf] for edges in term.edges
            ]
            for cell, log_odds in np.ndenumerate(term.table):
                rows.append(
                    (
                        names,
                        [
                            edges[bin_index]
                            for edges, bin_index in zip(upper_edges, cell)
                        ],
                        log_odds,
                    )
                )
        return create_local_df(
            spark,
            rows,
            "features array<string>, upper_edges array<double>, log_odds double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as `model.json` to a new directory. Features are saved by name, so more can be added later."""
        terms = [
            {
                "edges": {
                    FEATURES[feature]: edges.tolist()
                    for feature, edges in zip(term.features, term.edges)
                },
                "log_odds": term.table.tolist(),
            }
            for term in self.model.terms
        ]
        model_dict = {"intercept": self.model.intercept, "terms": terms}
        StoragePath(spark, f"{path}/model.json").write_text(json.dumps(model_dict))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        def parse_term(edges: dict[str, list[float]], log_odds: list) -> Term:
            return Term(
                tuple(map(FEATURES.index, edges)),
                tuple(map(np.array, edges.values())),
                np.array(log_odds),
            )

        model_dict = json.loads(StoragePath(spark, f"{path}/model.json").read_text())
        return cls(
            AdditiveModel(
                model_dict["intercept"],
                [parse_term(**term_dict) for term_dict in model_dict["terms"]],
            )
        )
