"""The engine's input tables and their fixed schemas.

Inputs are read with an explicit schema, never inferred, so a malformed file
fails loudly and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # The stored readings: one row per reading, append-only.
    "readings": (
        "id BIGINT, worker_id STRING, timestamp STRING, percent_mvc DOUBLE, "
        "ts DOUBLE, rms DOUBLE, type STRING"),
    # Readings stored before ts, rms and type existed.
    "legacy_readings": (
        "id BIGINT, worker_id STRING, timestamp STRING, percent_mvc DOUBLE"),
    # Raw upload bodies as received.
    "uploads": ("batch_id BIGINT, received_at TIMESTAMP, payload STRING"),
    # Single readings sent to the strict endpoint.
    "strict_uploads": (
        "id BIGINT, received_at TIMESTAMP, percent_mvc DOUBLE, timestamp STRING"),
    # Workers whose status or forecast is asked for.
    "worker_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, worker_id STRING"),
    # Requests to delete all of a worker's readings.
    "clear_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, worker_id STRING"),
    # Fitted one-column scalers for sequence-model input.
    "scaler_params": (
        "scaler_id BIGINT, kind STRING, offset DOUBLE, scale DOUBLE, fitted_at TIMESTAMP"),
    # Bounds of the risk model's training draw, in model input order.
    "feature_ranges": (
        "feature_id BIGINT, feature STRING, lo DOUBLE, hi DOUBLE"),
    # A supplied forecast model: one dense layer, a row for each output.
    "sequence_model": "output_id BIGINT, bias DOUBLE, weights ARRAY<DOUBLE>",
    # Settings that the service could run with.
    "service_settings": (
        "settings_id BIGINT, step_min BIGINT, history_len BIGINT, horizon BIGINT, "
        "default_worker STRING, sensor_max DOUBLE"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
