"""How much strength workers regain in their breaks.

A worker's history falls into stints with breaks between them. Stints are numbered
from counts per hour, and levels are read from the few hours at a stint's two ends,
so a worker with a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.operators.history import HISTORY_SQL, worker_history
from myoflow.plans.coverage import LEAST_PERCENT

_MINUTE, _HOUR = 60_000_000, 3_600_000_000
# Minutes without an effective measure that make a break, and minutes that a level is the mean of.
BREAK_MINUTES, LEVEL_MINUTES = 20, 5


def numbered_stints(history: DataFrame, least_gap: int) -> DataFrame:
    """Add ``stint`` to rows with worker_id, ``hour``, ``t`` (microseconds) and id: how
    many gaps of at least ``least_gap`` microseconds precede the row in its worker's history."""
    in_hour = Window.partitionBy("worker_id", "hour").orderBy("t", "id")
    per_worker = Window.partitionBy("worker_id").orderBy("hour")
    gap = lambda since: F.coalesce(since >= least_gap, F.lit(False)).cast("long")
    rows = history.withColumn("_gap", gap(F.col("t") - F.lag("t").over(in_hour)))
    hours = (rows.groupBy("worker_id", "hour").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.sum("_gap").alias("n"))
             .withColumn("before", gap(F.col("first") - F.lag("last").over(per_worker)))
             .select("worker_id", "hour", (F.sum(F.col("n") + F.col("before")).over(per_worker) - F.col("n")).alias("_earlier")))
    within = F.sum("_gap").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("_within", within).join(hours, ["worker_id", "hour"]).withColumn(
        "stint", F.col("_earlier") + F.col("_within")).drop("_gap", "_within", "_earlier")


def break_recovery(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every break of every worker, with the mean measure just before and just after it.

    ``drop_before`` is how far the worker had fallen from the stint's peak when the
    break began; ``regained`` is negative if they came back weaker. Values near zero
    are no effective measure, so a long stretch of them is a break too. ``id`` is the
    first reading after the break.
    """
    t = F.unix_micros("event_time")
    rows = (worker_history(readings, config).where(F.col("percent_mvc") >= LEAST_PERCENT)
            .select("worker_id", "id", "percent_mvc", t.alias("t"), ((t - F.pmod(t, F.lit(_HOUR))) / _HOUR).cast("long").alias("hour")))
    stints = numbered_stints(rows, BREAK_MINUTES * _MINUTE).groupBy("worker_id", "stint").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.max("percent_mvc").alias("peak"), F.min_by("id", F.struct("t", "id")).alias("id"))
    # A level's minutes lie in one hour or in two, and all their rows belong to the stint, as the break is longer.
    level = LEVEL_MINUTES * _MINUTE
    spans = F.array(F.struct(F.lit(True).alias("opens"), F.col("start").alias("lo"), (F.col("start") + level).alias("hi")),
                    F.struct(F.lit(False).alias("opens"), (F.col("end") - level).alias("lo"), F.col("end").alias("hi")))
    hours = F.array_distinct(F.array(*[F.floor(F.col(c) / _HOUR) for c in ("lo", "hi")]))
    levels = (stints.select("worker_id", "stint", F.inline(spans)).withColumn("hour", F.explode(hours)).join(rows, ["worker_id", "hour"])
              .where(F.col("t").between(F.col("lo"), F.col("hi"))).groupBy("worker_id", "stint")
              .agg(F.avg(F.when(F.col("opens"), F.col("percent_mvc"))).alias("opening"), F.avg(F.when(~F.col("opens"), F.col("percent_mvc"))).alias("closing")))
    earlier = lambda c: F.lag(c).over(Window.partitionBy("worker_id").orderBy("stint"))
    breaks = stints.join(levels, ["worker_id", "stint"]).withColumns({"since": earlier("end"), "level_before": earlier("closing"), "peak_before": earlier("peak")})
    return breaks.where("stint > 0").select(
        "id", "worker_id", F.timestamp_micros("since").alias("break_start"), F.timestamp_micros("start").alias("break_end"), "level_before",
        F.col("opening").alias("level_after"), (F.col("peak_before") - F.col("level_before")).alias("drop_before"),
        (F.col("opening") - F.col("level_before")).alias("regained"))


# Reference SQL (DuckDB).
BREAK_RECOVERY_SQL = "WITH " + HISTORY_SQL + """,
used AS (
  SELECT *, epoch_us(t) AS u, coalesce(epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY worker_id ORDER BY t, id) >= 1200000000, false)::INTEGER AS gap
  FROM history WHERE percent_mvc >= 0.1
), numbered AS (SELECT *, sum(gap) OVER (PARTITION BY worker_id ORDER BY t, id) AS stint FROM used
), edged AS (SELECT *, min(u) OVER s AS a, max(u) OVER s AS b FROM numbered WINDOW s AS (PARTITION BY worker_id, stint)
), stints AS (
  SELECT worker_id, stint, arg_min(id, (t, id)) AS id, min(t) AT TIME ZONE 'UTC' AS a, max(t) AT TIME ZONE 'UTC' AS b, max(percent_mvc) AS peak,
         avg(percent_mvc) FILTER (u <= a + 300000000) AS opening, avg(percent_mvc) FILTER (u >= b - 300000000) AS closing
  FROM edged GROUP BY ALL
)
SELECT s.id, s.worker_id, p.b AS break_start, s.a AS break_end, p.closing AS level_before, s.opening AS level_after,
       p.peak - p.closing AS drop_before, s.opening - p.closing AS regained
FROM stints s JOIN stints p ON s.worker_id = p.worker_id AND s.stint = p.stint + 1"""
