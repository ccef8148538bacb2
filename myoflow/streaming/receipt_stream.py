"""Receipts as uploads arrive.

Each micro-batch goes into the readings store and gives the receipts of its uploads.
A receipt rests on all uploads received before its own, so one that arrives late
changes those of its workers' later uploads: they are emitted again, and the last one
counts. What receipts need of uploads is kept beside them, parted by worker, so a
micro-batch reads the parts of its own workers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.model.risk_model import Scorer
from myoflow.operators.history import exclude_heartbeats, latest_n, worker_history
from myoflow.operators.ingest import quarantine_uploads, stored_elements, upload_records
from myoflow.plans.asof import ORDER, states_at
from myoflow.plans.ingest import ingest_uploads, quarantine
from myoflow.plans.receipts import receipts_from
from myoflow.session import materialize
from myoflow.sources.store import ReadingsStore, worker_bucket

# Uploads of an hour are sorted in one piece.
_HOUR = 3_600_000_000
ARRIVED_DDL = ("worker_id STRING, at BIGINT, kind INT, number BIGINT, pos INT, event_time TIMESTAMP, percent_mvc DOUBLE, rms DOUBLE,"
               " type STRING, inserted INT, last BOOLEAN, bucket INT")
RECEIPTS_DDL = ("batch_id BIGINT, inserted INT, worker_id STRING, risk_status STRING, risk_label STRING, risk_level INT, risk_color STRING,"
                " prob_low DOUBLE, prob_medium DOUBLE, prob_high DOUBLE, epoch BIGINT")


def _arrived(uploads: DataFrame, config: EngineConfig) -> DataFrame:
    """The stored elements of uploads in their order; ``last`` marks the one whose worker a receipt is about."""
    kept = stored_elements(uploads, config)
    ends = kept.groupBy(F.col("batch_id").alias("number")).agg(F.count(F.lit(1)).cast("int").alias("inserted"), F.max("pos").alias("end"))
    return (kept.select("worker_id", F.unix_micros("received_at").alias("at"), F.lit(0).alias("kind"), F.col("batch_id").alias("number"),
                        F.col("pos").cast("int").alias("pos"), F.col("timestamp").alias("event_time"), "percent_mvc", "rms", "type")
            .join(ends, "number").withColumns({"last": F.col("pos") == F.col("end"), "bucket": worker_bucket(F.col("worker_id"))}).drop("end"))


def changed_receipts(new: DataFrame, arrived: DataFrame, stored: DataFrame, scorer: Scorer, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Receipts of the uploads in ``new``, and of all in ``arrived`` (``new`` included) that these change.

    An upload changes the later receipts of the workers it has readings of.
    ``stored`` are the readings from before any upload.
    """
    touched = materialize(new.groupBy("worker_id").agg(F.min(F.struct("at", "number")).alias("since")), "touched")
    rows = materialize(arrived.join(touched, "worker_id"), "rows")
    marks = (rows.where(F.col("last") & (F.struct("at", "number") >= F.col("since")))
             .select("worker_id", "at", "kind", "number", F.lit(2_147_483_647).alias("pos"), F.col("number").alias("mark"), "inserted"))
    arrival = {"at": F.lit(-1).cast("long"), "kind": F.lit(0), "number": F.col("id"), "pos": F.lit(0)}
    known = latest_n(worker_history(stored, config, extra=("rms",)).join(touched, "worker_id", "left_semi"), config.status_rows).withColumns(arrival)
    columns = ["worker_id", *ORDER, "event_time", "percent_mvc", "rms"]
    history = known.select(*columns).unionByName(exclude_heartbeats(rows, config).select(*columns))
    return receipts_from(marks.select(F.col("mark").alias("batch_id"), "inserted", "worker_id"), states_at(history, marks, _HOUR, config=config), scorer)


def start_receipt_stream(spark: SparkSession, uploads: DataFrame, stored: DataFrame, store: ReadingsStore, scorer: Scorer, folder: str,
                         available_now: bool = True, config: EngineConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start taking ``uploads`` into ``store`` and appending their receipts below ``folder``, where progress and quarantine lie too."""
    def write_batch(batch: DataFrame, epoch: int) -> None:
        records = upload_records(batch, config)
        ingest_uploads(records, store, config=config)
        quarantine(quarantine_uploads(records), f"{folder}/quarantine", "batch_id")
        new = materialize(_arrived(records, config), "arrived")
        new.write.partitionBy("bucket").mode("append").parquet(f"{folder}/arrived")
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        # A micro-batch that is run again has written its elements before.
        arrived = (spark.read.schema(ARRIVED_DDL).parquet(f"{folder}/arrived").where(F.col("bucket").isin(buckets))
                   .dropDuplicates(["number", "pos"]))
        receipts = changed_receipts(new, arrived, stored, scorer, config)
        receipts.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{folder}/receipts")

    store.create_if_absent()
    writer = uploads.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """The last receipt of each upload."""
    receipts = spark.read.schema(RECEIPTS_DDL).parquet(f"{folder}/receipts")
    columns = [c for c in receipts.columns if c not in ("batch_id", "epoch")]
    return receipts.groupBy("batch_id").agg(F.max_by(F.struct(*columns), "epoch").alias("r")).select("batch_id", "r.*")
