"""Sequence-model input scaling and distributed batch inference.

A sequence model takes a worker's last L grid values, scaled by a fitted
one-column scaler, and returns forecast values in %MVC. The model is
supplied by the caller as a ``make_predict_fn`` (as ``predict_batch_udf``
expects): it is built once per Python worker and called on Arrow batches of
sequences, so inference runs where the data lies.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from myoflow.config import DEFAULT_CONFIG, EngineConfig


def scale_sequence(sequences: DataFrame, scalers: DataFrame) -> DataFrame:
    """Each ``history`` array under each fitted scaler: (x - offset) / scale.
    Nothing is refitted. The scalers are parameters: one array, the same for all rows."""
    one = F.struct(F.col("scaler_id").cast("long").alias("scaler_id"), F.col("offset").cast("double").alias("offset"),
                   F.col("scale").cast("double").alias("scale"))
    fitted = scalers.agg(F.sort_array(F.collect_list(one))).scalar()
    return (sequences.withColumn("_all", fitted).select("worker_id", "history", F.explode("_all").alias("_s"))
            .select("worker_id", F.col("_s.scaler_id").alias("scaler_id"),
                    F.transform("history", lambda x: (x - F.col("_s.offset")) / F.col("_s.scale"))
                    .alias("scaled"), F.col("_s.offset").alias("offset"), F.col("_s.scale").alias("scale")))


def linear_trend_predictor(horizon: int) -> Callable[[], Callable]:
    """A ``make_predict_fn`` for a simple sequence model: least-squares line
    over the scaled sequence, extended ``horizon`` steps and mapped back to
    %MVC with the sequence's scaler."""
    def make():
        def predict(scaled: np.ndarray, offset: np.ndarray, scale: np.ndarray) -> np.ndarray:
            n = scaled.shape[1]
            x = np.arange(n, dtype=float)
            xc = x - x.mean()
            slope = (scaled - scaled.mean(axis=1, keepdims=True)) @ xc / (xc @ xc)
            intercept = scaled.mean(axis=1) - slope * x.mean()
            steps = np.arange(n, n + horizon, dtype=float)
            future = intercept[:, None] + slope[:, None] * steps[None, :]
            return future * scale.reshape(-1, 1) + offset.reshape(-1, 1)
        return predict
    return make


def model_forecast(scaled: DataFrame, make_predict_fn: Callable[[], Callable],
                   config: EngineConfig = DEFAULT_CONFIG, batch_size: int = 256) -> DataFrame:
    """Run the supplied model on every scaled sequence; keep the first
    ``forecast_horizon`` outputs, clamped to [0, percent_max]."""
    length, horizon = config.history_length, config.forecast_horizon
    model = predict_batch_udf(make_predict_fn, return_type=ArrayType(DoubleType()), batch_size=batch_size,
                              input_tensor_shapes=[[length], [1], [1]])
    out = model(F.col("scaled"), F.array(F.col("offset")), F.array(F.col("scale")))
    clamped = F.transform(F.slice(out, 1, horizon),
                          lambda v: F.least(F.greatest(v, F.lit(0.0)), F.lit(config.percent_max)))
    return scaled.select("worker_id", "scaler_id", F.lit("model").alias("source"), clamped.alias("forecast"))


@dataclass(frozen=True)
class DenseLayer:
    """A sequence model of one layer with the scaling of its input: outputs in %MVC, one step apart."""
    bias: np.ndarray
    weights: np.ndarray  # outputs x history, from the oldest value to the newest
    offset: float
    scale: float

    @classmethod
    def supplied(cls, outputs: DataFrame, scalers: DataFrame) -> "DenseLayer | None":
        """The model in the tables of its outputs and of fitted scalers, of which the
        first counts; None if either is empty. Both are parameters, a few rows each."""
        rows, scaler = outputs.orderBy("output_id").collect(), scalers.orderBy("scaler_id").first()
        if not rows or scaler is None:
            return None
        return cls(np.array([r["bias"] for r in rows]), np.array([r["weights"] for r in rows]), scaler["offset"], scaler["scale"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this model to those at ``path``, where the newest counts."""
        now = time.time_ns()
        rows = [(now, i, float(b), w.tolist(), float(self.offset), float(self.scale)) for i, (b, w) in enumerate(zip(self.bias, self.weights))]
        spark.createDataFrame(rows, _SAVED).coalesce(1).write.mode("append").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DenseLayer":
        saved = spark.read.schema(_SAVED).parquet(path)
        rows = saved.where(F.col("saved_at") == saved.agg(F.max("saved_at")).first()[0]).orderBy("output").collect()
        return cls(np.array([r["bias"] for r in rows]), np.array([r["weights"] for r in rows]), rows[0]["offset"], rows[0]["scale"])

    def forecast(self, history: Column) -> Column:
        """All outputs for each array of history values."""
        @F.pandas_udf("array<double>")
        def outputs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                x = (np.stack(batch) - self.offset) / self.scale if len(batch) else np.empty((0, self.weights.shape[1]))
                yield pd.Series(list(x @ self.weights.T + self.bias), dtype="object")
        return outputs(history)


_SAVED = "saved_at long, output int, bias double, weights array<double>, offset double, scale double"
