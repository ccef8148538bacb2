"""How well each worker's phone sends: delays, repeated and hurried uploads, unusable times, missing measures.

Uploads are reduced by batch, by second and by equal delay before they meet per
worker, so a worker with a large share of all uploads is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.operators.ingest import upload_elements
from myoflow.session import materialize

_SECOND = 1_000_000


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of an integer column; the mean of the middle two for an even number.

    Equal values are counted first. Only the ranges of a million values that hold a middle are looked into.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "range", F.floor(F.col("v") / _SECOND))
    per_key = Window.partitionBy(key)
    ranges = (counts.groupBy(key, "range").agg(F.sum("n").alias("held"))
              .withColumns({"upto": F.sum("held").over(per_key.orderBy("range")), "total": F.sum("held").over(per_key)})
              .withColumns({"low": F.expr("(total + 1) div 2"), "high": F.expr("total div 2 + 1"), "before": F.col("upto") - F.col("held")})
              .where((F.col("before") < F.col("high")) & (F.col("upto") >= F.col("low"))).drop("held", "upto", "total"))
    last = F.col("before") + F.sum("n").over(Window.partitionBy(key, "range").orderBy("v"))
    holds = lambda place: ((F.col("last") >= F.col(place)) & (F.col("last") - F.col("n") < F.col(place))).cast("int")
    return (counts.join(ranges, [key, "range"]).withColumn("last", last)
            .groupBy(key).agg((F.sum(F.col("v") * (holds("low") + holds("high"))) / 2).alias("median")))


def repeated_uploads(uploads: DataFrame) -> DataFrame:
    """batch_id of every upload whose body equals that of an earlier one."""
    arrived = F.struct("received_at", "batch_id")
    bodies = uploads.where("payload is not null").select("received_at", "batch_id", F.sha2("payload", 256).alias("body"))
    first = bodies.groupBy("body").agg(F.min(arrived).alias("first")).select("first.batch_id")
    return bodies.select("batch_id").distinct().join(first, "batch_id", "left_anti")


def upload_quality(uploads: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per worker named in uploads: how many uploads and readings, and what is wrong with them.

    ``bad_times`` are readings stored with their time of receipt, as they came with none
    that can be used. The median delay, in seconds, is over the others; it is negative
    for clocks that run ahead. ``rushed`` uploads came less than a second after the worker's last one.
    """
    received = F.unix_micros("received_at")
    usable = F.coalesce(F.col("sent_ts") >= config.earliest_epoch, F.lit(False))
    elements = materialize(upload_elements(uploads, config).where(~F.col("rejected")).select(
        "worker_id", "batch_id", received.alias("received"), F.col("raw_mvc").isNull().cast("long").alias("missing"),
        F.when(usable, received - F.unix_micros("timestamp")).alias("delay"), (~usable).cast("long").alias("bad")), "elements")
    batches = elements.groupBy("worker_id", "batch_id", "received").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("missing").alias("missing"), F.sum("bad").alias("bad"))
    marked = batches.join(repeated_uploads(uploads).withColumn("again", F.lit(1)), "batch_id", "left")
    totals = marked.groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("uploads"), F.sum("readings").alias("readings"), F.sum("missing").alias("missing_measures"),
        F.sum("bad").alias("bad_times"), F.count("again").alias("resent"))
    # All but the first upload within a second are rushed; the first one if the second before it holds one that is near.
    seconds = batches.groupBy("worker_id", F.floor(F.col("received") / _SECOND).alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.min("received").alias("first"), F.max("received").alias("last"))
    before = seconds.select("worker_id", (F.col("second") + 1).alias("second"), F.col("last").alias("earlier"))
    near = F.coalesce(F.col("first") - F.col("earlier") < _SECOND, F.lit(False)).cast("long")
    rushed = seconds.join(before, ["worker_id", "second"], "left").groupBy("worker_id").agg(F.sum(F.col("n") - 1 + near).alias("rushed"))
    return totals.join(rushed, "worker_id").join(exact_median(elements, "worker_id", "delay"), "worker_id", "left").select(
        "worker_id", "uploads", "readings", "missing_measures", "bad_times", (F.col("median") / _SECOND).alias("median_delay_s"), "resent", "rushed")
