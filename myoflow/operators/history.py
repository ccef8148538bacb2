"""From stored readings to a worker's usable history.

The history of a worker is its readings that are not heartbeats and whose
stored time text parses, ordered by (event_time, id). ``id`` breaks ties
between equal times, so every ordering here is total and deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.functions import parse_iso_instant
from myoflow.operators.parallel import spread


def exclude_heartbeats(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop rows typed exactly as a heartbeat; other spellings and null types stay.

    The null-safe comparison keeps null types and is pushed to the Parquet scan.
    """
    return readings.where(~F.col("type").eqNullSafe(config.heartbeat_type))


def drop_invalid_readings(readings: DataFrame) -> DataFrame:
    """Parse stored time text to an instant ``event_time``; drop rows whose time
    does not parse or whose measure is null."""
    return (readings
            .withColumn("event_time", parse_iso_instant(F.col("timestamp")))
            .where(F.col("event_time").isNotNull() & F.col("percent_mvc").isNotNull()))


def worker_history(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Non-heartbeat readings with a parsed time: worker_id, id, event_time,
    percent_mvc and any ``extra`` columns. Only the needed columns are read.
    A history, which has no time text any more, is returned as it is."""
    if "event_time" in readings.columns and "timestamp" not in readings.columns:
        return readings.select("worker_id", "id", "event_time", "percent_mvc", *extra)
    cols = ["worker_id", "id", "timestamp", "percent_mvc", "type", *extra]
    rows = drop_invalid_readings(spread(exclude_heartbeats(readings.select(*dict.fromkeys(cols)), config)))
    return rows.select("worker_id", "id", "event_time", "percent_mvc", *extra)


def newest_first(keys: Sequence[str] = ("worker_id",)) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col("event_time").desc(), F.col("id").desc())


def latest_n(history: DataFrame, n: int, keys: Sequence[str] = ("worker_id",)) -> DataFrame:
    """The newest ``n`` rows per key by (event_time, id), with ``rank`` 1 for the newest.

    ``row_number() <= n`` is planned as a partial WindowGroupLimit before the
    shuffle and a final one after it, so a hot worker ships at most ``n`` rows
    per map partition instead of its whole history.
    """
    return (history.withColumn("rank", F.row_number().over(newest_first(keys)))
            .where(F.col("rank") <= n))


# Reference SQL (DuckDB, session time zone UTC) for the history of every
# worker: non-heartbeat readings whose time text is ISO-8601, with instant t.
HISTORY_SQL = r"""
parsed AS (
  SELECT worker_id, id, percent_mvc, rms,
         CASE WHEN regexp_matches(timestamp,
                '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$')
              THEN try_cast(timestamp AS TIMESTAMPTZ) END AS t
  FROM readings
  WHERE type IS DISTINCT FROM 'heartbeat'
),
history AS (SELECT * FROM parsed WHERE t IS NOT NULL AND percent_mvc IS NOT NULL)"""

# Reference SQL for the newest N rows per worker, rank 1 the newest.
LATEST_SQL = r"""
latest AS (
  SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY t DESC, id DESC) AS rank
  FROM history
  QUALIFY rank <= {n}
)"""

# Reference SQL (DuckDB): readings without exact heartbeats.
EXCLUDE_HEARTBEATS_SQL = """
SELECT id, worker_id, timestamp, percent_mvc, ts, rms, type
FROM readings WHERE type IS DISTINCT FROM 'heartbeat'"""

# Reference SQL (DuckDB): readings whose time text parses, with the instant.
DROP_INVALID_READINGS_SQL = r"""
WITH parsed AS (
  SELECT id, worker_id, percent_mvc,
         CASE WHEN regexp_matches(timestamp,
                '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$')
              THEN try_cast(timestamp AS TIMESTAMPTZ) END AS t
  FROM readings
)
SELECT id, worker_id, t AT TIME ZONE 'UTC' AS event_time, percent_mvc
FROM parsed WHERE t IS NOT NULL AND percent_mvc IS NOT NULL"""

# Reference SQL (DuckDB): the newest 120 history rows per worker with their rank.
LATEST_N_SQL = ("WITH " + HISTORY_SQL + "," + LATEST_SQL.format(n=120) + """
SELECT worker_id, id, t AT TIME ZONE 'UTC' AS event_time, percent_mvc, CAST(rank AS INTEGER) AS rank
FROM latest""")

# Reference SQL (DuckDB): the newest history row per worker.
LATEST_READING_SQL = ("WITH " + HISTORY_SQL + "," + LATEST_SQL.format(n=1) + """
SELECT worker_id, id AS last_id, t AT TIME ZONE 'UTC' AS last_timestamp,
       percent_mvc AS last_percent_mvc, CASE WHEN isnan(rms) THEN NULL ELSE rms END AS last_rms
FROM latest""")
