"""Pipeline stages for models whose weights are numpy arrays.

A stage keeps its input columns and weights as parameters, so it is saved, loaded and put in
a pipeline like any stage of Spark ML, on any file system, and scores rows in batch or on a
stream without being told anything else.
"""

from __future__ import annotations

import base64
import io
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@lru_cache(maxsize=4)
def _unpacked(weights: str) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(base64.b64decode(weights))) as stored:
        return dict(stored)


class ArrayModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A binary classifier over double columns; subclasses say how arrays give ``log_odds``."""

    inputs = Param(Params._dummy(), "inputs", "input columns in the model's order", TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "the model's arrays, compressed, as text", TypeConverters.toString)

    @classmethod
    def of(cls, inputs: list[str], **arrays: np.ndarray) -> ArrayModel:
        """A model with these input columns and arrays."""
        packed = io.BytesIO()
        np.savez_compressed(packed, **arrays)
        return cls()._set(inputs=inputs, weights=base64.b64encode(packed.getvalue()).decode())

    def arrays(self) -> dict[str, np.ndarray]:
        return _unpacked(self.getOrDefault(self.weights))

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def of_inputs(self, score, returns: str) -> Column:
        """A column of ``score(inputs)``, a row of whose argument holds one row's inputs."""

        def scored(batch: pd.DataFrame) -> pd.Series:
            found = score(batch.to_numpy(float))
            return pd.Series(list(found) if found.ndim > 1 else found)

        columns = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(self.getOrDefault(self.inputs))]
        return F.pandas_udf(scored, returns)(F.struct(*columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = dataset.withColumn("log_odds", self.of_inputs(self.log_odds, "double"))
        return scored.withColumn("probability", 1 / (1 + F.exp(-F.col("log_odds"))))
