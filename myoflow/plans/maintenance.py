"""Store maintenance: applying requests to delete workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.functions import resolve_requested_id


def delete_report(requests: DataFrame, stored: DataFrame,
                  config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows each clear request removes, applying requests in (requested_at,
    request_id) order: the first request for a worker removes all its rows,
    heartbeats and unparseable times included; repeats and unknown workers
    remove nothing."""
    resolved = requests.select("request_id", "requested_at",
                               resolve_requested_id(F.col("worker_id"), config.default_worker)
                               .alias("worker_id"))
    first = F.row_number().over(Window.partitionBy("worker_id").orderBy("requested_at", "request_id")) == 1
    counts = (stored.join(resolved.select("worker_id").distinct(), "worker_id", "left_semi")
              .groupBy("worker_id").agg(F.count(F.lit(1)).alias("_rows")))
    return (resolved.withColumn("_first", first).join(counts, "worker_id", "left")
            .select("request_id", "worker_id",
                    F.when(F.col("_first"), F.coalesce(F.col("_rows"), F.lit(0))).otherwise(0)
                    .cast("long").alias("deleted")))
