"""Fatigue features over the newest rows of each key.

Input rows carry the grouping keys, ``event_time``, ``percent_mvc`` and
``rank`` (1 = newest), as produced by :func:`myoflow.operators.history.latest_n`.
Every window here is partitioned by the same keys as the final aggregate, so
the whole computation runs after a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig


def _per_key(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys)


def adaptive_window(latest: DataFrame, keys: Sequence[str] = ("worker_id",),
                    config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mark the recent-trend window of each key.

    The window holds the rows within ``window_minutes`` of the key's last
    reading, bound included. When it holds fewer than ``window_min_rows``
    rows, the last ``fallback_rows`` rows are used instead. Adds ``n_rows``,
    ``last_time``, ``fallback`` and ``in_window``.
    """
    w = _per_key(keys)
    last_time = F.max("event_time").over(w)
    marked = (latest
              .withColumn("n_rows", F.count(F.lit(1)).over(w))
              .withColumn("last_time", last_time)
              .withColumn("_recent", F.col("event_time") >= F.col("last_time")
                          - F.make_dt_interval(mins=F.lit(config.window_minutes))))
    return (marked
            .withColumn("fallback", F.sum(F.col("_recent").cast("int")).over(w) < config.window_min_rows)
            .withColumn("in_window", F.when(F.col("fallback"), F.col("rank") <= config.fallback_rows)
                        .otherwise(F.col("_recent")))
            .drop("_recent"))


def _minutes_before_last() -> Column:
    # Minutes relative to the last reading, from integer microseconds: exact
    # differences keep the least-squares fit well conditioned.
    return (F.unix_micros("event_time") - F.unix_micros("last_time")) / F.lit(60_000_000.0)


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Clamp a non-null value into [lo, hi]."""
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def window_aggregates(config: EngineConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Aggregates over rows marked by :func:`adaptive_window`."""
    v = F.when(F.col("in_window"), F.col("percent_mvc"))
    x = F.when(F.col("in_window"), _minutes_before_last())
    slope = F.regr_slope(v, x)
    return {
        "current_mvc": F.min_by("percent_mvc", "rank"),
        "peak_mvc": F.max("percent_mvc"),
        # A window spanning no time has no slope: 0.
        "change_rate": clamp(F.coalesce(slope, F.lit(0.0)), -config.slope_clamp, config.slope_clamp),
        "avg_mvc": F.avg(v),
        "std_mvc": F.stddev_pop(v),
        "n_window": F.count(v).cast("int"),
        "n_rows": F.count(F.lit(1)).cast("int"),
    }


def fatigue_features(latest: DataFrame, keys: Sequence[str] = ("worker_id",),
                     config: EngineConfig = DEFAULT_CONFIG, min_rows: int = 2,
                     peak_floor: str | None = None) -> DataFrame:
    """The five model features per key with at least ``min_rows`` rows.

    current_mvc is the newest value; total_change the maximum minus it, so
    never negative; change_rate the least-squares slope over the recent-trend
    window in %/minute, clamped; avg_mvc and std_mvc the window mean and
    population standard deviation. ``peak_floor`` names a column holding a
    maximum reached by rows not passed in (older grid values), so the input
    can be limited to the rows the window needs.
    """
    aggs = window_aggregates(config)
    if peak_floor:
        aggs["peak_mvc"] = F.greatest(F.max("percent_mvc"), F.max(peak_floor))
    return (adaptive_window(latest, keys, config)
            .groupBy(*keys)
            .agg(*[c.alias(name) for name, c in aggs.items()])
            .where(F.col("n_rows") >= min_rows)
            .select(*keys, "current_mvc",
                    (F.col("peak_mvc") - F.col("current_mvc")).alias("total_change"),
                    "change_rate", "avg_mvc", "std_mvc"))


def latest_reading(latest: DataFrame, keys: Sequence[str] = ("worker_id",)) -> DataFrame:
    """Time, value and RMS of the newest row per key; a NaN RMS becomes null."""
    newest = F.min_by(F.struct("id", "event_time", "percent_mvc", "rms"), "rank")
    return (latest.groupBy(*keys).agg(newest.alias("_n"))
            .select(*keys, F.col("_n.id").alias("last_id"),
                    F.col("_n.event_time").alias("last_timestamp"),
                    F.col("_n.percent_mvc").alias("last_percent_mvc"),
                    F.nanvl(F.col("_n.rms"), F.lit(None).cast("double")).alias("last_rms")))


# Reference SQL (DuckDB) for the recent-trend window over ``latest`` rows.
WINDOW_SQL = r"""
marked AS (
  SELECT *, max(t) OVER (PARTITION BY worker_id) AS last_t,
         count(*) OVER (PARTITION BY worker_id) AS n_rows
  FROM latest
),
counted AS (
  SELECT *, sum(CASE WHEN t >= last_t - INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY worker_id) AS n_recent
  FROM marked
),
windowed AS (
  SELECT *, n_recent < 5 AS fallback,
         CASE WHEN n_recent < 5 THEN rank <= 30 ELSE t >= last_t - INTERVAL 5 MINUTE END AS in_window,
         (epoch_us(t) - epoch_us(last_t)) / 60000000.0 AS x
  FROM counted
)"""

# Reference SQL (DuckDB) for the five features per worker with N >= 2.
FEATURES_SQL = r"""
features AS (
  SELECT worker_id,
         arg_min(percent_mvc, rank) AS current_mvc,
         max(percent_mvc) - arg_min(percent_mvc, rank) AS total_change,
         least(greatest(CASE WHEN max(x) FILTER (WHERE in_window) = min(x) FILTER (WHERE in_window)
                             THEN 0.0
                             ELSE regr_slope(percent_mvc, x) FILTER (WHERE in_window) END, -2.0), 2.0)
           AS change_rate,
         avg(percent_mvc) FILTER (WHERE in_window) AS avg_mvc,
         stddev_pop(percent_mvc) FILTER (WHERE in_window) AS std_mvc,
         count(*) FILTER (WHERE in_window) AS n_window
  FROM windowed
  GROUP BY worker_id
  HAVING count(*) >= 2
)"""


def _features_query(select: str) -> str:
    from myoflow.operators.history import HISTORY_SQL, LATEST_SQL
    return "WITH " + ",".join([HISTORY_SQL, LATEST_SQL.format(n=120), WINDOW_SQL, FEATURES_SQL]) + select


# Reference SQL (DuckDB) for the queries over the five features.
FATIGUE_FEATURES_SQL = _features_query(
    "\nSELECT worker_id, current_mvc, total_change, change_rate, avg_mvc, std_mvc FROM features")
PEAK_DROP_SQL = _features_query("\nSELECT worker_id, current_mvc, total_change FROM features")
TREND_SLOPE_SQL = _features_query("\nSELECT worker_id, change_rate FROM features")
WINDOW_STATS_SQL = _features_query(
    "\nSELECT worker_id, CAST(n_window AS INTEGER) AS n_window, avg_mvc, std_mvc FROM features")
ADAPTIVE_WINDOW_SQL = _features_query("""
SELECT worker_id, id, t AT TIME ZONE 'UTC' AS event_time, percent_mvc, fallback
FROM windowed WHERE n_rows >= 2 AND in_window""")
