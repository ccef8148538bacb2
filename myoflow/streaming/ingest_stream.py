"""Continuous ingest of upload bodies into the readings store.

Normalisation is stateless per upload (the scale is computed on the upload's
own element array), so the stream needs no state store: each micro-batch is
ingested with the batch job. ``foreachBatch`` runs at least once per batch,
and the batch job skips batch_ids already stored, so a replayed micro-batch
or a restart from the checkpoint never stores a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.operators.ingest import quarantine_uploads, upload_records
from myoflow.plans.ingest import ingest_uploads, quarantine
from myoflow.sources.store import ReadingsStore
from myoflow.sources.tables import SCHEMAS


def upload_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Uploads from the files in the folders that the pattern ``source`` matches,
    or from matching files."""
    reader = spark.readStream.schema(SCHEMAS["uploads"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_ingest_stream(spark: SparkSession, uploads: DataFrame, store: ReadingsStore,
                        quarantine_path: str, checkpoint: str, available_now: bool = True,
                        config: EngineConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start appending each micro-batch of ``uploads`` to ``store``; rejected
    bodies go to ``quarantine_path`` once each."""
    store.create_if_absent()

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        records = upload_records(batch, config)
        ingest_uploads(records, store, config=config)
        quarantine(quarantine_uploads(records), quarantine_path, "batch_id")

    writer = (uploads.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_upload_rows(store: ReadingsStore) -> DataFrame:
    """The stored rows that came from uploads, with their time as an instant."""
    from myoflow.functions import parse_iso_instant
    return (store.read().where(F.col("batch_id").isNotNull())
            .select("batch_id", "pos", "worker_id",
                    parse_iso_instant(F.col("timestamp")).alias("timestamp"),
                    "percent_mvc", "ts", "rms", "type"))
