"""Continuously scored fatigue risk.

The state of a worker is its newest N history rows among all rows seen, by
(event_time, id). A top-N buffer does not depend on arrival order, so late
rows need no watermark: a row older than all of a full buffer changes
nothing, a late row inside its span enters and the oldest leaves. State is
bounded by N rows per worker. Each micro-batch emits the buffers of the
workers it touched; ``foreachBatch`` scores them with the same feature code
as the batch reports and appends the scores, tagged with the batch id, to a
results table. A delete marker for a worker clears its buffer and records a
tombstone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from myoflow.config import DEFAULT_CONFIG, FEATURE_COLUMNS, EngineConfig
from myoflow.model.risk_model import score_risk
from myoflow.operators.features import fatigue_features
from myoflow.operators.history import worker_history

BUFFER_SCHEMA = "worker_id string, id long, event_time timestamp, percent_mvc double, deleted boolean"
STATE_SCHEMA = "ids array<long>, micros array<long>, values array<double>"
RESULTS_DDL = ("worker_id string, epoch long, deleted boolean, current_mvc double, total_change double, "
               "change_rate double, avg_mvc double, std_mvc double, risk_class int, "
               "prob_low double, prob_medium double, prob_high double")


def _newest(ids: np.ndarray, micros: np.ndarray, values: np.ndarray, limit: int):
    order = np.lexsort((ids, micros))[::-1][:limit]
    return ids[order], micros[order], values[order]


def _buffer_update(limit: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        worker = key[0]
        if state.exists:
            ids, micros, values = (np.asarray(a, dtype=t) for a, t in zip(state.get, ("int64", "int64", "float64")))
        else:
            ids, micros, values = (np.empty(0, dtype=t) for t in ("int64", "int64", "float64"))
        deleted = False
        # Spark hands a worker's rows over in Arrow chunks; trimming after each
        # chunk keeps memory at one chunk plus the buffer.
        for pdf in batches:
            # Rows reaching the same micro-batch as the delete are dropped with it, in whichever chunk they come.
            deleted = deleted or bool(pdf["op"].eq("delete").any())
            if deleted:
                continue
            ids, micros, values = _newest(
                np.concatenate([ids, pdf["id"].to_numpy(dtype="int64")]),
                np.concatenate([micros, pdf["micros"].to_numpy(dtype="int64")]),
                np.concatenate([values, pdf["percent_mvc"].to_numpy(dtype="float64")]), limit)
        if deleted:
            state.remove()
            yield pd.DataFrame({"worker_id": [worker], "id": [None], "event_time": [None],
                                "percent_mvc": [None], "deleted": [True]})
            return
        state.update((ids.tolist(), micros.tolist(), values.tolist()))
        yield pd.DataFrame({"worker_id": worker, "id": ids,
                            "event_time": pd.to_datetime(micros, unit="us", utc=True),
                            "percent_mvc": values, "deleted": False})
    return update


def buffered_history(readings: DataFrame, deletes: DataFrame | None = None,
                     config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per touched worker and micro-batch, its newest ``status_rows`` rows."""
    rows = (worker_history(readings, config)
            .select("worker_id", "id", F.unix_micros("event_time").alias("micros"), "percent_mvc",
                    F.lit("upsert").alias("op")))
    if deletes is not None:
        rows = rows.unionByName(deletes.select(
            "worker_id", F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("micros"),
            F.lit(None).cast("double").alias("percent_mvc"), F.lit("delete").alias("op")))
    return rows.groupBy("worker_id").applyInPandasWithState(
        _buffer_update(config.status_rows), BUFFER_SCHEMA, STATE_SCHEMA, "update",
        GroupStateTimeout.NoTimeout)


def score_buffers(buffers: DataFrame, model: PipelineModel, epoch: int,
                  config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores of one micro-batch's buffers, plus tombstones of deleted workers."""
    live = buffers.where(~F.col("deleted"))
    ranked = live.withColumn("rank", F.row_number().over(
        Window.partitionBy("worker_id").orderBy(F.col("event_time").desc(), F.col("id").desc())))
    scored = score_risk(fatigue_features(ranked, ("worker_id",), config), model)
    scores = scored.select("worker_id", F.lit(epoch).cast("long").alias("epoch"),
                           F.lit(False).alias("deleted"), *FEATURE_COLUMNS, "risk_class",
                           "prob_low", "prob_medium", "prob_high")
    tombstones = buffers.where(F.col("deleted")).select("worker_id").distinct()
    none = lambda t: F.lit(None).cast(t)
    marks = tombstones.select("worker_id", F.lit(epoch).cast("long").alias("epoch"),
                              F.lit(True).alias("deleted"), *[none("double").alias(c) for c in FEATURE_COLUMNS],
                              none("int").alias("risk_class"), none("double").alias("prob_low"),
                              none("double").alias("prob_medium"), none("double").alias("prob_high"))
    return scores.unionByName(marks)


def start_risk_stream(spark: SparkSession, readings: DataFrame, model: PipelineModel,
                      results_path: str, checkpoint: str, deletes: DataFrame | None = None,
                      available_now: bool = True,
                      config: EngineConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start keeping buffers and appending each micro-batch's scores to ``results_path``."""
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        score_buffers(batch, model, epoch_id, config).write.mode("append").parquet(results_path)

    writer = (buffered_history(readings, deletes, config).writeStream
              .outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_risk(spark: SparkSession, results_path: str) -> DataFrame:
    """Current risk per worker: its newest score, unless the newest is a tombstone.
    A replayed micro-batch rewrites identical rows, so duplicates are harmless."""
    results = spark.read.schema(RESULTS_DDL).parquet(results_path)
    newest = F.max_by(F.struct(*[c for c in RESULTS_DDL_COLUMNS if c not in ("worker_id",)]), "epoch")
    return (results.groupBy("worker_id").agg(newest.alias("_n"))
            .where(~F.col("_n.deleted"))
            .select("worker_id", *[F.col(f"_n.{c}").alias(c) for c in FEATURE_COLUMNS],
                    F.col("_n.risk_class").alias("risk_class"), F.col("_n.prob_low").alias("prob_low"),
                    F.col("_n.prob_medium").alias("prob_medium"), F.col("_n.prob_high").alias("prob_high")))


RESULTS_DDL_COLUMNS = [part.strip().split(" ")[0] for part in RESULTS_DDL.split(",")]
