"""Regular one-minute series from irregular readings.

Each reading fills the grid instants from its own time up to the next
reading, so a gap of hours becomes hundreds of grid rows. Instead of
materialising that grid, :func:`grid_ranges` keeps one row per reading with
the *range* of grid indices it fills. Counts, the peak and the last ``L``
values come from the ranges; only :func:`resample_ffill` and the extended
history, whose output is the grid itself, explode it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.functions.times import utc_hour
from myoflow.operators.history import HISTORY_SQL, LATEST_SQL


def _ceil_div(m: Column, step: int) -> Column:
    return F.floor(m / F.lit(step)) + F.when(F.pmod(m, F.lit(step)) != 0, 1).otherwise(0)


def _floor_div(m: Column, step: int) -> Column:
    return ((m - F.pmod(m, F.lit(step))) / F.lit(step)).cast("long")


def grid_ranges(history: DataFrame, keys: Sequence[str] = ("worker_id",),
                config: EngineConfig = DEFAULT_CONFIG, carry: Sequence[str] = ()) -> DataFrame:
    """One row per reading with the grid indices ``[lo, hi]`` it fills.

    A grid instant takes the latest reading at or before it (equal times: the
    higher id). The grid runs from the first reading's minute to the last
    reading's minute; readings after the last instant or superseded within
    a minute fill nothing. When a key has three or more readings all exactly
    one step apart, their times are floored to the grid first. Adds
    ``grid_points`` (kept instants), ``grid_end`` (last index) and
    ``grid_peak`` (largest value on the grid) per key; rows with empty
    ranges are dropped. ``carry`` names per-key columns to keep.
    """
    step = config.grid_step_micros
    by_time = Window.partitionBy(*keys).orderBy("event_time", "id")
    per_key = Window.partitionBy(*keys)
    m = F.unix_micros("event_time")
    gaps = history.withColumn("_m", m).withColumn("_gap", F.col("_m") - F.lag("_m").over(by_time))
    regular = ((F.count(F.lit(1)).over(per_key) >= 3)
               & (F.min("_gap").over(per_key) == step) & (F.max("_gap").over(per_key) == step))
    aligned = gaps.withColumn("_m", F.when(regular, F.col("_m") - F.pmod("_m", F.lit(step)))
                              .otherwise(F.col("_m")))
    nxt = F.lead("_m").over(by_time)
    ranged = (aligned
              .withColumn("lo", _ceil_div(F.col("_m"), step).cast("long"))
              .withColumn("hi", F.when(nxt.isNull(), _floor_div(F.col("_m"), step))
                          .otherwise(_ceil_div(nxt, step) - 1).cast("long"))
              .where(F.col("lo") <= F.col("hi")))
    return (ranged
            .withColumn("grid_points", F.sum(F.col("hi") - F.col("lo") + 1).over(per_key))
            .withColumn("grid_end", F.max("hi").over(per_key))
            .withColumn("grid_peak", F.max("percent_mvc").over(per_key))
            .select(*keys, "id", "lo", "hi", "percent_mvc", "grid_points", "grid_end", "grid_peak", *carry))


def grid_time(index: Column, config: EngineConfig = DEFAULT_CONFIG) -> Column:
    return F.timestamp_micros(index * F.lit(config.grid_step_micros))


def resample_ffill(ranges: DataFrame, keys: Sequence[str] = ("worker_id",),
                   config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every kept grid instant with its forward-filled value. Long gaps are cut
    into stretches first, so no array grows with a gap's length in instants."""
    stretch = 1440
    return (ranges.select(*keys, "percent_mvc", "hi", F.explode(F.sequence("lo", "hi", F.lit(stretch).cast("long"))).alias("from"))
            .select(*keys, "percent_mvc", F.explode(F.sequence("from", F.least("hi", F.col("from") + stretch - 1))).alias("idx"))
            .select(*keys, grid_time(F.col("idx"), config).alias("grid_time"), "percent_mvc"))


def grid_tail(ranges: DataFrame, keys: Sequence[str] = ("worker_id",),
              config: EngineConfig = DEFAULT_CONFIG, length: int | None = None) -> DataFrame:
    """The last ``length`` grid values of keys with at least that many points.

    Only ranges that reach into the tail are exploded, so the cost is bounded
    by ``length`` rows per key whatever the gaps. ``x`` is 0 for the oldest.
    """
    n = length or config.history_length
    start = F.col("grid_end") - (n - 1)
    return (ranges.where((F.col("grid_points") >= n) & (F.col("hi") >= start))
            .select(*keys, "percent_mvc", "grid_end", "grid_peak", "grid_points",
                    F.explode(F.sequence(F.greatest("lo", start), "hi")).alias("idx"))
            .withColumn("x", F.col("idx") - (F.col("grid_end") - (n - 1))))


def history_sequence(tail: DataFrame, keys: Sequence[str] = ("worker_id",),
                     config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per key: the tail values as an array, oldest first, and the last grid instant."""
    ordered = F.sort_array(F.collect_list(F.struct("idx", "percent_mvc")))
    return (tail.groupBy(*keys)
            .agg(F.max("grid_end").alias("_end"), ordered.alias("_pts"))
            .select(*keys, grid_time(F.col("_end"), config).alias("last_grid_time"),
                    F.transform("_pts", lambda p: p["percent_mvc"]).alias("history")))


def zscore_sequence(sequences: DataFrame, floor: float = 1e-6) -> DataFrame:
    """Standardise each ``history`` array by its own mean and population
    deviation; a deviation at or below ``floor`` counts as 1."""
    size = F.size("history")
    mean = F.aggregate("history", F.lit(0.0), lambda acc, x: acc + x) / size
    with_mean = sequences.withColumn("_mean", mean)
    var = F.aggregate("history", F.lit(0.0),
                      lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean"))) / size
    sd = F.sqrt(var)
    return (with_mean.withColumn("_sd", F.when(sd <= floor, 1.0).otherwise(sd))
            .withColumn("zscores", F.transform("history", lambda x: (x - F.col("_mean")) / F.col("_sd")))
            .drop("_mean", "_sd"))


def linear_fit(tail: DataFrame, keys: Sequence[str] = ("worker_id",)) -> DataFrame:
    """Least-squares line of the tail values against their index 0..L-1,
    unclamped. A constant series has slope 0."""
    return (tail.groupBy(*keys)
            .agg(F.coalesce(F.regr_slope("percent_mvc", "x"), F.lit(0.0)).alias("slope"),
                 F.coalesce(F.regr_intercept("percent_mvc", "x"), F.avg("percent_mvc")).alias("intercept"),
                 F.max("grid_end").alias("grid_end"), F.max("grid_peak").alias("grid_peak"),
                 F.max("grid_points").alias("grid_points")))


def forecast_values(config: EngineConfig = DEFAULT_CONFIG) -> Column:
    """Array of ``forecast_horizon`` values extending the fitted line past the
    last grid point, clamped to [0, percent_max]."""
    last_x = config.history_length - 1
    return F.transform(
        F.sequence(F.lit(1), F.lit(config.forecast_horizon)),
        lambda k: F.least(F.greatest(F.col("intercept") + F.col("slope") * (k + last_x), F.lit(0.0)),
                          F.lit(config.percent_max)))


def linear_forecast(fits: DataFrame, keys: Sequence[str] = ("worker_id",),
                    config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per key and step 1..H: the straight-line forecast."""
    return (fits.select(*keys, "grid_end", F.posexplode(forecast_values(config)).alias("_i", "value"))
            .select(*keys, (F.col("_i") + 1).cast("int").alias("step"),
                    grid_time(F.col("grid_end") + F.col("_i") + 1, config).alias("grid_time"),
                    "value", F.lit("naive").alias("source")))


def horizon_rows(tail: DataFrame, fits: DataFrame, keys: Sequence[str] = ("worker_id",),
                 config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per key and horizon m: the tail grid rows followed by forecast steps 1..m,
    as feature input (event_time, percent_mvc, id, rank 1 = newest) with the
    whole grid's peak in ``grid_peak``. The steps are the line's, or those in the
    column ``forecast`` of ``fits``."""
    horizons = F.array(*[F.lit(h) for h in config.horizons])
    past = (tail.select(*keys, "idx", "percent_mvc", "grid_peak")
            .withColumn("horizon", F.explode(horizons)))
    future = (fits.select(*keys, "grid_end", "grid_peak",
                          F.posexplode(F.col("forecast") if "forecast" in fits.columns else forecast_values(config))
                          .alias("_i", "percent_mvc"))
              .withColumn("horizon", F.explode(horizons))
              .where(F.col("_i") < F.col("horizon"))
              .select(*keys, (F.col("grid_end") + F.col("_i") + 1).alias("idx"),
                      "percent_mvc", "grid_peak", "horizon"))
    rows = past.unionByName(future)
    last = F.max("idx").over(Window.partitionBy(*keys, "horizon"))
    return (rows.withColumn("rank", (last - F.col("idx") + 1).cast("int"))
            .withColumn("event_time", grid_time(F.col("idx"), config))
            .withColumnRenamed("idx", "id")
            .withColumn("horizon", F.col("horizon").cast("int")))


def extend_history(ranges: DataFrame, fits: DataFrame, keys: Sequence[str] = ("worker_id",),
                   config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per key and horizon: the whole grid history, then forecast steps 1..m."""
    horizons = F.array(*[F.lit(h) for h in config.horizons])
    eligible = ranges.where(F.col("grid_points") >= config.history_length)
    past = (resample_ffill(eligible, keys, config)
            .withColumn("horizon", F.explode(horizons))
            .withColumn("is_forecast", F.lit(False)))
    future = (linear_forecast(fits, keys, config)
              .withColumn("horizon", F.explode(horizons))
              .where(F.col("step") <= F.col("horizon"))
              .select(*keys, "grid_time", F.col("value").alias("percent_mvc"), "horizon",
                      F.lit(True).alias("is_forecast")))
    return (past.unionByName(future)
            .select(*keys, F.col("horizon").cast("int"), "grid_time", "percent_mvc", "is_forecast"))


def monotone_envelope(history: DataFrame, keys: Sequence[str] = ("worker_id",)) -> DataFrame:
    """Running minimum of ``percent_mvc`` in (event_time, id) order per key.

    A running minimum is associative, so it is computed in two levels: within
    (key, UTC hour) partitions, then combined with the minimum of all
    earlier hours. A worker holding a large share of the rows is thereby
    spread over many tasks instead of one sorted partition.
    """
    with_chunk = history.withColumn("_chunk", utc_hour(F.col("event_time")))
    within = Window.partitionBy(*keys, "_chunk").orderBy("event_time", "id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = with_chunk.withColumn("_local", F.min("percent_mvc").over(within))
    earlier = Window.partitionBy(*keys).orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = (with_chunk.groupBy(*keys, "_chunk").agg(F.min("percent_mvc").alias("_cmin"))
             .withColumn("_prior", F.min("_cmin").over(earlier))
             .select(*keys, "_chunk", "_prior"))
    return (local.join(prior, [*keys, "_chunk"])
            .withColumn("envelope", F.least("_local", "_prior"))
            .drop("_chunk", "_local", "_prior"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the one-minute grid over the newest 240 history
# rows: ranges of grid indices per reading, the grid itself, its last 60
# values and their straight-line fit and forecast.

GRID_SQL = r"""
g0 AS (
  SELECT worker_id, id, t, percent_mvc, epoch_us(t) AS m,
         epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY worker_id ORDER BY t, id) AS gap,
         count(*) OVER (PARTITION BY worker_id) AS n
  FROM latest
),
g1 AS (
  SELECT *, CASE WHEN n >= 3 AND min(gap) OVER (PARTITION BY worker_id) = 60000000
                      AND max(gap) OVER (PARTITION BY worker_id) = 60000000
                 THEN m - m % 60000000 ELSE m END AS m2
  FROM g0
),
g2 AS (SELECT *, lead(m2) OVER (PARTITION BY worker_id ORDER BY t, id) AS nm FROM g1),
ranges AS (
  SELECT worker_id, id, percent_mvc,
         m2 // 60000000 + CASE WHEN m2 % 60000000 <> 0 THEN 1 ELSE 0 END AS lo,
         CASE WHEN nm IS NULL THEN m2 // 60000000
              ELSE nm // 60000000 + CASE WHEN nm % 60000000 <> 0 THEN 1 ELSE 0 END - 1 END AS hi
  FROM g2
),
kept AS (SELECT * FROM ranges WHERE lo <= hi),
grid AS (
  SELECT worker_id, unnest(generate_series(lo, hi)) AS idx, percent_mvc FROM kept
),
grid_stats AS (
  SELECT worker_id, count(*) AS grid_points, max(idx) AS grid_end, max(percent_mvc) AS grid_peak
  FROM grid GROUP BY worker_id
),
tail AS (
  SELECT g.worker_id, g.idx, g.percent_mvc, g.idx - (s.grid_end - 59) AS x, s.grid_end, s.grid_peak
  FROM grid g JOIN grid_stats s USING (worker_id)
  WHERE s.grid_points >= 60 AND g.idx > s.grid_end - 60
),
fits AS (
  SELECT worker_id, coalesce(regr_slope(percent_mvc, x), 0) AS slope,
         regr_intercept(percent_mvc, x) AS intercept, max(grid_end) AS grid_end, max(grid_peak) AS grid_peak
  FROM tail GROUP BY worker_id
),
forecast AS (
  SELECT worker_id, k AS step, grid_end + k AS idx,
         least(greatest(intercept + slope * (59 + k), 0.0), 120.0) AS value
  FROM fits, range(1, 31) r(k)
)"""


def _grid_query(select: str, n: int = 240) -> str:
    return "WITH " + ",".join([HISTORY_SQL, LATEST_SQL.format(n=n), GRID_SQL]) + select


RESAMPLE_FFILL_SQL = _grid_query("""
SELECT worker_id, make_timestamp(idx * 60000000) AS grid_time, percent_mvc FROM grid""")
HISTORY_SEQUENCE_SQL = _grid_query("""
SELECT worker_id, make_timestamp(max(idx) * 60000000) AS last_grid_time,
       list(percent_mvc ORDER BY idx) AS history
FROM tail GROUP BY worker_id""")
LINEAR_FIT_SQL = _grid_query("\nSELECT worker_id, slope, intercept FROM fits")
LINEAR_FORECAST_SQL = _grid_query("""
SELECT worker_id, CAST(step AS INTEGER) AS step, make_timestamp(idx * 60000000) AS grid_time, value,
       'naive' AS source
FROM forecast""")

# Reference SQL (DuckDB): running minimum per worker in (t, id) order.
MONOTONE_ENVELOPE_SQL = ("WITH " + HISTORY_SQL + """
SELECT id, worker_id, t AT TIME ZONE 'UTC' AS event_time, percent_mvc,
       min(percent_mvc) OVER (PARTITION BY worker_id ORDER BY t, id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS envelope
FROM history""")
