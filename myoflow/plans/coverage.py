"""How steadily devices send, and how far the measure falls within an hour: quick looks at the whole fleet.

Both reduce each worker's rows by the minute or hour first, so a worker with a large
share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.functions import parse_iso_instant
from myoflow.functions.times import utc_hour
from myoflow.operators.history import HISTORY_SQL

_MINUTE, _DAY = 60_000_000, 86_400_000_000
# Below this a value is no effective measure.
LEAST_PERCENT = 0.1


def worker_coverage(readings: DataFrame) -> DataFrame:
    """Per worker and UTC day from its first to its last reading: the minutes that hold
    a reading, and the longest stretch of the day without one, in minutes.

    Heartbeats count, as they show that a device sends. Days without any reading
    are listed too.
    """
    t = F.unix_micros(parse_iso_instant(F.col("timestamp")))
    seen = (readings.select("worker_id", t.alias("t")).where("t is not null")
            .withColumn("minute", F.expr(f"(t - pmod(t, {_MINUTE})) div {_MINUTE}")))
    inner = F.col("t") - F.lag("t").over(Window.partitionBy("worker_id", "minute").orderBy("t"))
    minutes = (seen.withColumn("gap", inner).groupBy("worker_id", "minute")
               .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.max("gap").alias("gap"))
               .withColumn("day", F.expr("(minute - pmod(minute, 1440)) div 1440")))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("worker_id", "day").orderBy("minute"))
    days = (minutes.withColumn("gap", F.greatest("gap", between)).groupBy("worker_id", "day")
            .agg(F.count(F.lit(1)).cast("int").alias("covered"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("gap").alias("gap")))
    edges = F.greatest("gap", F.col("first") - F.col("day") * _DAY, (F.col("day") + 1) * _DAY - F.col("last"))
    per_worker = Window.partitionBy("worker_id")
    # Each day also stands for the empty ones up to the next.
    until = F.coalesce(F.lead("day").over(per_worker.orderBy("day")) - 1, F.col("day"))
    listed = (days.withColumns({"longest": edges, "until": until, "seen": F.max("last").over(per_worker)})
              .withColumn("on", F.explode(F.sequence("day", "until"))))
    sent = F.col("on") == F.col("day")
    return listed.select("worker_id", F.date_from_unix_date(F.col("on").cast("int")).alias("day"), F.when(sent, F.col("covered")).otherwise(0).alias("covered_minutes"),
                         F.when(sent, F.col("longest") / _MINUTE).otherwise(1440.0).alias("longest_gap_min"), F.timestamp_micros("seen").alias("last_seen"))


def fleet_envelope_drop(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stored worker, the largest fall of the running minimum within a UTC hour, and that hour.

    The running minimum starts anew each hour: it begins at the hour's first value
    and ends at its least. Heartbeats and values near zero are left out; a worker
    without any others has no drop.
    """
    time = parse_iso_instant(F.col("timestamp"))
    counts = ~F.col("type").eqNullSafe(config.heartbeat_type) & (F.col("percent_mvc") >= LEAST_PERCENT)
    rows = readings.select("worker_id", "id", "percent_mvc", F.when(counts, time).alias("t"))
    hours = (rows.groupBy("worker_id", utc_hour(F.col("t")).alias("hour"))
             .agg((F.min_by("percent_mvc", F.struct("t", "id")) - F.min("percent_mvc")).alias("drop")))
    # Of equal drops the earliest hour; hours are compared from the latest down.
    best = F.max(F.when(F.col("hour").isNotNull(), F.struct("drop", (-F.unix_micros("hour")).alias("before"))))
    return hours.groupBy("worker_id").agg(best.alias("best")).select(
        "worker_id", F.col("best.drop").alias("max_drop"), F.timestamp_micros(-F.col("best.before")).alias("hour_start"))


# Reference SQL (DuckDB).
WORKER_COVERAGE_SQL = r"""
WITH seen AS (
  SELECT worker_id, try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS t FROM readings
  WHERE regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$')
), spans AS (SELECT worker_id, min(t)::DATE AS a, max(t)::DATE AS b, max(t) AS last_seen FROM seen WHERE t IS NOT NULL GROUP BY worker_id
), days AS (SELECT worker_id, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day, last_seen FROM spans
), points AS (
  SELECT worker_id, t::DATE AS day, t, true AS sent FROM seen WHERE t IS NOT NULL
  UNION ALL SELECT worker_id, day, day::TIMESTAMP, false FROM days
  UNION ALL SELECT worker_id, day, day::TIMESTAMP + INTERVAL 1 DAY, false FROM days
), gaps AS (SELECT *, epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY worker_id, day ORDER BY t) AS gap FROM points)
SELECT worker_id, day, count(DISTINCT date_trunc('minute', t)) FILTER (sent)::INTEGER AS covered_minutes,
       max(gap) / 60000000.0 AS longest_gap_min, any_value(last_seen) AS last_seen
FROM gaps JOIN days USING (worker_id, day) GROUP BY worker_id, day"""

FLEET_ENVELOPE_DROP_SQL = "WITH " + HISTORY_SQL + """,
falls AS (
  SELECT worker_id, date_trunc('hour', t AT TIME ZONE 'UTC') AS hour, arg_min(percent_mvc, (t, id)) - min(percent_mvc) AS fall
  FROM history WHERE percent_mvc >= 0.1 GROUP BY ALL
), best AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY fall DESC, hour) = 1)
SELECT worker_id, fall AS max_drop, hour AS hour_start FROM (SELECT DISTINCT worker_id FROM readings) LEFT JOIN best USING (worker_id)"""
