"""Base classes for implementing `pyspark.ml` estimators and persistable models as dataclasses."""

from __future__ import annotations

import json
from dataclasses import fields

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketlens.sources.files import StoragePath

_STATE_FILE = "state.json"


class DataclassEstimator(Estimator):
    """An estimator whose hyperparameters are its dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class DataclassModel(Model, MLWritable, MLReadable):
    """A model that stores its state in dataclass fields: JSON-serialisable values, NumPy arrays or DataFrames.

    It can be saved and loaded on its own or as part of a `PipelineModel`.
    """

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _DataclassModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _DataclassModelReader(cls)


def with_score(df: DataFrame, probability: Column) -> DataFrame:
    """Add the classifier output columns: `score` (probability of class 1) and `prediction` (1 if `score` > 0.5)."""
    return df.withColumn("score", probability).withColumn(
        "prediction", (col("score") > 0.5).cast("double")
    )


class _DataclassModelWriter(MLWriter):
    def __init__(self, stage: DataclassModel) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        values, arrays, tables = {}, {}, []
        for field in fields(self._stage):
            value = getattr(self._stage, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{field.name}")
                tables.append(field.name)
            elif isinstance(value, np.ndarray):
                arrays[field.name] = value.tolist()
            else:
                values[field.name] = value
        state = json.dumps({"values": values, "arrays": arrays, "tables": tables})
        (StoragePath(self.sparkSession, path) / _STATE_FILE).write_text(state)


class _DataclassModelReader(MLReader):
    def __init__(self, kind: type[DataclassModel]) -> None:
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> DataclassModel:
        state = json.loads(
            (StoragePath(self.sparkSession, path) / _STATE_FILE).read_text()
        )
        arrays = {name: np.array(value) for name, value in state["arrays"].items()}
        tables = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in state["tables"]
        }
        return self._kind(**state["values"], **arrays, **tables)
