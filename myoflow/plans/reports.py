"""Worker reports: status, forecast, summary and data sufficiency.

Every report runs for all requested workers at once. Requested ids are
resolved, de-duplicated and semi-joined to the history before the per-worker
top-N, so only requested workers are ranked; Spark broadcasts the id list
when its measured size is under the broadcast threshold and shuffles it
otherwise. The newest rows of each worker (at most a few hundred per worker,
far fewer than the history) are written once to the shared work folder, and
every branch of a report reads them from there. Reports take a scorer: the
trained forest, or the threshold rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import (
    DEFAULT_CONFIG, RISK_COLORS, RISK_LABELS, STATUS_INSUFFICIENT, STATUS_NO_DATA, STATUS_OK,
    EngineConfig,
)
from myoflow.functions import resolve_requested_id
from myoflow.model.risk_model import Scorer
from myoflow.session import materialize
from myoflow.operators.features import fatigue_features
from myoflow.operators.history import latest_n, worker_history
from myoflow.operators.inference import DenseLayer
from myoflow.operators.risk import decode_risk
from myoflow.operators.timeseries import (
    forecast_values, grid_ranges, grid_tail, history_sequence, horizon_rows, linear_fit,
)

KEYS = ("worker_id",)


def requested_ids(requests: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct resolved worker ids of a request table."""
    return (requests.select(resolve_requested_id(F.col("worker_id"), config.default_worker)
                            .alias("worker_id")).distinct())


def stored_ids(readings: DataFrame) -> DataFrame:
    """Every distinct worker id in the store, whatever its rows' types or times."""
    return readings.select("worker_id").distinct()


def _history_of(readings: DataFrame, ids: DataFrame | None, config: EngineConfig,
                extra=("rms",)) -> DataFrame:
    history = worker_history(readings, config, extra=extra)
    return history if ids is None else history.join(ids, "worker_id", "left_semi")


def _row_summary(latest: DataFrame) -> DataFrame:
    newest = F.min_by(F.struct("event_time", "percent_mvc", "rms"), "rank")
    return (latest.groupBy("worker_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_rows"), newest.alias("_n"))
            .select("worker_id", "n_rows",
                    F.col("_n.event_time").alias("last_timestamp"),
                    F.col("_n.percent_mvc").alias("last_percent_mvc"),
                    F.nanvl(F.col("_n.rms"), F.lit(None).cast("double")).alias("last_rms")))


def _status(n_rows) -> F.Column:
    n = F.coalesce(n_rows, F.lit(0))
    return (F.when(n == 0, STATUS_NO_DATA).when(n == 1, STATUS_INSUFFICIENT).otherwise(STATUS_OK))


def status_report(readings: DataFrame, ids: DataFrame | None, scorer: Scorer,
                  config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Status, risk and last reading of each id, from its newest ``status_rows`` rows.

    Workers with no rows are reported as '無資料' and low risk, with one row as
    '資料不足' and low risk; risk columns come from the scorer only when ok.
    ``ids=None`` reports every stored worker without filtering the history.
    """
    latest = materialize(latest_n(_history_of(readings, ids, config), config.status_rows), "latest")
    ids = stored_ids(readings) if ids is None else ids
    scored = decode_risk(scorer(fatigue_features(latest, KEYS, config)))
    summary = _row_summary(latest)
    return (ids.join(summary, "worker_id", "left")
            .join(scored.select("worker_id", "risk_class", "risk_label", "risk_level", "risk_color",
                                "prob_low", "prob_medium", "prob_high"), "worker_id", "left")
            .select(*status_columns()))


def status_columns() -> list[F.Column]:
    """The report's columns from the number of rows, the scorer's and the last reading's columns."""
    status = _status(F.col("n_rows"))
    ok = status == STATUS_OK
    low = lambda c, default: F.when(ok, F.col(c)).otherwise(F.lit(default))
    return [F.col("worker_id"), status.alias("status"), low("risk_label", RISK_LABELS[0]).alias("risk_label"),
            low("risk_level", 1).cast("int").alias("risk_level"), low("risk_color", RISK_COLORS[0]).alias("risk_color"),
            low("risk_class", 0).cast("int").alias("risk_class"),
            *[F.when(ok, F.col(c)).alias(c) for c in ("prob_low", "prob_medium", "prob_high")],
            F.col("last_timestamp"), F.col("last_percent_mvc"), F.col("last_rms")]


STATUS_COLUMNS = ["worker_id", "status", "risk_label", "risk_level", "risk_color", "prob_low",
                  "prob_medium", "prob_high", "last_timestamp", "last_percent_mvc", "last_rms"]
RULE_STATUS_COLUMNS = ["worker_id", "status", "risk_label", "risk_level", "risk_color", "risk_class",
                       "last_timestamp", "last_percent_mvc", "last_rms"]


def _grid_of(latest: DataFrame, config: EngineConfig):
    ranges = grid_ranges(latest, KEYS, config)
    tail = grid_tail(ranges, KEYS, config)
    fits = linear_fit(tail, KEYS)
    return ranges, tail, fits


def horizon_features(tail: DataFrame, fits: DataFrame,
                     config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Features per worker and horizon over the grid history plus forecast points."""
    rows = horizon_rows(tail, fits, KEYS, config)
    return fatigue_features(rows, ("worker_id", "horizon"), config, peak_floor="grid_peak")


def _classes_by_horizon(scored: DataFrame, config: EngineConfig) -> DataFrame:
    return (scored.groupBy("worker_id")
            .agg(*[F.max(F.when(F.col("horizon") == h, F.col("risk_class"))).cast("int")
                   .alias(f"risk_class_{h}") for h in config.horizons]))


def forecast_report(readings: DataFrame, ids: DataFrame | None, scorer: Scorer,
                    config: EngineConfig = DEFAULT_CONFIG, rows: int | None = None,
                    min_rows: int | None = None, model: DenseLayer | None = None) -> DataFrame:
    """Forecast of each id's next ``forecast_horizon`` minutes and its risk at each horizon.

    'refused' under ``min_forecast_rows`` rows, 'insufficient' under
    ``history_length`` grid points, else 'ok' with the straight-line forecast
    ('naive'), or that of the sequence ``model`` ('lstm'), and the scorer's class
    at each horizon. ``ids=None`` reports every stored worker without filtering
    the history.
    """
    n_rows = rows or config.forecast_rows
    gate = config.min_forecast_rows if min_rows is None else min_rows
    per_worker = Window.partitionBy("worker_id")
    latest = materialize(
        latest_n(_history_of(readings, ids, config, extra=()), n_rows)
        .withColumn("n_rows", F.count(F.lit(1)).over(per_worker))
        .withColumn("last_update", F.max("event_time").over(per_worker)), "latest")
    ids = stored_ids(readings) if ids is None else ids
    counts = latest.groupBy("worker_id").agg(F.max("n_rows").alias("n_rows"),
                                             F.max("last_update").alias("last_update"))
    ranges = grid_ranges(latest, KEYS, config, carry=("n_rows",))
    points = ranges.groupBy("worker_id").agg(F.max("grid_points").alias("grid_points"))
    eligible = ranges.where((F.col("n_rows") >= gate) & (F.col("grid_points") >= config.history_length))
    tail = grid_tail(eligible, KEYS, config)
    fits = linear_fit(tail, KEYS).withColumn("forecast", forecast_values(config))
    if model is not None:
        outputs = F.slice(model.forecast(F.col("history")), 1, config.forecast_horizon)
        clamped = F.transform(outputs, lambda v: F.least(F.greatest(v, F.lit(0.0)), F.lit(config.percent_max)))
        modelled = history_sequence(tail, KEYS, config).select("worker_id", clamped.alias("forecast"))
        fits = materialize(fits.drop("forecast").join(modelled, "worker_id"), "modelled")
    classes = _classes_by_horizon(scorer(horizon_features(tail, fits, config)), config)
    forecasts = fits.select("worker_id", "forecast")
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    status = (F.when(n < gate, "refused")
              .when(F.coalesce(F.col("grid_points"), F.lit(0)) < config.history_length, "insufficient")
              .otherwise("ok"))
    ok = F.col("status") == "ok"
    return (ids.join(counts, "worker_id", "left").join(points, "worker_id", "left")
            .join(forecasts, "worker_id", "left").join(classes, "worker_id", "left")
            .withColumn("status", status)
            .select("worker_id", "status", "last_update",
                    F.lit(config.forecast_horizon).cast("int").alias("horizon_min"),
                    F.lit(config.grid_step_minutes).cast("int").alias("step_min"),
                    F.when(ok, F.lit("naive" if model is None else "lstm")).alias("source"),
                    F.when(ok, F.col("forecast")).alias("forecast"),
                    *[F.when(ok, F.col(f"risk_class_{h}")).alias(f"risk_class_{h}")
                      for h in config.horizons]))


def worker_summary(readings: DataFrame, scorer: Scorer,
                   config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stored worker: last update, current risk label, and the forecast from
    the same newest ``status_rows`` rows (no row-count gate; null under
    ``history_length`` grid points)."""
    ids = stored_ids(readings)
    latest = materialize(latest_n(_history_of(readings, None, config, extra=()), config.status_rows), "latest")
    counts = latest.groupBy("worker_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.max("event_time").alias("last_update"))
    labels = decode_risk(scorer(fatigue_features(latest, KEYS, config))).select("worker_id", "risk_label")
    _, _, fits = _grid_of(latest, config)
    forecasts = fits.select("worker_id", forecast_values(config).alias("forecast"))
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    return (ids.join(counts, "worker_id", "left")
            .join(labels.withColumnRenamed("risk_label", "_label"), "worker_id", "left")
            .join(forecasts, "worker_id", "left")
            .select("worker_id", "last_update",
                    F.when(n == 0, STATUS_NO_DATA).when(n == 1, STATUS_INSUFFICIENT)
                    .otherwise(F.col("_label")).alias("risk_label"),
                    "forecast"))


def data_sufficiency(readings: DataFrame, ids: DataFrame,
                     config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether each id has no data, too little, enough to score, or enough to forecast."""
    latest = latest_n(_history_of(readings, ids, config, extra=()), config.forecast_rows)
    counts = latest.groupBy("worker_id").agg(
        F.sum((F.col("rank") <= config.status_rows).cast("int")).alias("n120"),
        F.count(F.lit(1)).cast("int").alias("n240"))
    points = grid_ranges(latest, KEYS, config).groupBy("worker_id").agg(
        F.max("grid_points").alias("grid_points"))
    n120 = F.coalesce(F.col("n120"), F.lit(0)).cast("int")
    n240 = F.coalesce(F.col("n240"), F.lit(0)).cast("int")
    gp = F.coalesce(F.col("grid_points"), F.lit(0)).cast("long")
    return (ids.join(counts, "worker_id", "left").join(points, "worker_id", "left")
            .select("worker_id", n120.alias("n120"), n240.alias("n240"), gp.alias("grid_points"),
                    F.when(n120 == 0, "no_data").when(n120 == 1, "insufficient")
                    .otherwise("scorable").alias("status"),
                    ((n240 >= config.min_forecast_rows) & (gp >= config.history_length))
                    .alias("can_forecast")))


def risk_mix(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Number of stored workers per (data status, rule risk class)."""
    from myoflow.model.risk_model import rule_scorer
    ids = stored_ids(readings)
    latest = latest_n(_history_of(readings, None, config, extra=()), config.status_rows)
    counts = latest.groupBy("worker_id").agg(F.count(F.lit(1)).alias("n_rows"))
    classes = rule_scorer(fatigue_features(latest, KEYS, config)).select("worker_id", "risk_class")
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    per_worker = (ids.join(counts, "worker_id", "left").join(classes, "worker_id", "left")
                  .select(F.when(n == 0, "no_data").when(n == 1, "insufficient").otherwise("ok")
                          .alias("status"),
                          F.when(n >= 2, F.col("risk_class")).cast("int").alias("risk_class")))
    return per_worker.groupBy("status", "risk_class").agg(F.count(F.lit(1)).alias("workers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the rule-scored and count reports.

REQUESTED_IDS_SQL = r"""
requested AS (
  SELECT DISTINCT CASE WHEN worker_id = '' THEN 'user001'
                       ELSE regexp_replace(worker_id, '^\s+|\s+$', '', 'g') END AS worker_id
  FROM worker_requests
)"""


def _with_rule_classes(n: int = 120) -> str:
    from myoflow.operators.features import FEATURES_SQL, WINDOW_SQL
    from myoflow.operators.history import HISTORY_SQL, LATEST_SQL
    return ("WITH " + ",".join([HISTORY_SQL, LATEST_SQL.format(n=n), WINDOW_SQL, FEATURES_SQL]) + """,
classed AS (
  SELECT worker_id, CAST(CASE WHEN total_change >= 40 OR change_rate > 2 THEN 2
                              WHEN total_change >= 20 OR change_rate > 1.2 THEN 1 ELSE 0 END AS INTEGER)
           AS risk_class
  FROM features
),
counts AS (
  SELECT worker_id, count(*) AS n_rows,
         arg_min({'t': t, 'v': percent_mvc, 'r': rms}, rank) AS newest
  FROM latest GROUP BY worker_id
)""")


STATUS_RULE_SCORED_SQL = _with_rule_classes() + "," + REQUESTED_IDS_SQL + """,
joined AS (
  SELECT q.worker_id, coalesce(c.n_rows, 0) AS n, c.newest, k.risk_class
  FROM requested q LEFT JOIN counts c USING (worker_id) LEFT JOIN classed k USING (worker_id)
),
decided AS (SELECT *, CASE WHEN n >= 2 THEN risk_class ELSE 0 END AS cls FROM joined)
SELECT worker_id,
       CASE WHEN n = 0 THEN '無資料' WHEN n = 1 THEN '資料不足' ELSE 'ok' END AS status,
       ['低度','中度','高度'][cls + 1] AS risk_label, CAST(cls + 1 AS INTEGER) AS risk_level,
       ['#22C55E','#F59E0B','#EF4444'][cls + 1] AS risk_color, CAST(cls AS INTEGER) AS risk_class,
       newest.t AT TIME ZONE 'UTC' AS last_timestamp, newest.v AS last_percent_mvc,
       CASE WHEN isnan(newest.r) THEN NULL ELSE newest.r END AS last_rms
FROM decided"""

RISK_MIX_SQL = _with_rule_classes() + """,
per_worker AS (
  SELECT w.worker_id, coalesce(c.n_rows, 0) AS n, k.risk_class
  FROM (SELECT DISTINCT worker_id FROM readings) w
  LEFT JOIN counts c USING (worker_id) LEFT JOIN classed k USING (worker_id)
)
SELECT CASE WHEN n = 0 THEN 'no_data' WHEN n = 1 THEN 'insufficient' ELSE 'ok' END AS status,
       CAST(CASE WHEN n >= 2 THEN risk_class END AS INTEGER) AS risk_class,
       count(*) AS workers
FROM per_worker GROUP BY ALL"""


def _grid_with_requests(n: int = 240) -> str:
    from myoflow.operators.timeseries import GRID_SQL
    from myoflow.operators.history import HISTORY_SQL, LATEST_SQL
    return "WITH " + ",".join([HISTORY_SQL, LATEST_SQL.format(n=n), GRID_SQL, REQUESTED_IDS_SQL])


DATA_SUFFICIENCY_SQL = _grid_with_requests() + """,
counts AS (
  SELECT worker_id, count(*) FILTER (WHERE rank <= 120) AS n120, count(*) AS n240
  FROM latest GROUP BY worker_id
),
joined AS (
  SELECT q.worker_id, CAST(coalesce(c.n120, 0) AS INTEGER) AS n120,
         CAST(coalesce(c.n240, 0) AS INTEGER) AS n240, CAST(coalesce(s.grid_points, 0) AS BIGINT) AS grid_points
  FROM requested q LEFT JOIN counts c USING (worker_id) LEFT JOIN grid_stats s USING (worker_id)
)
SELECT worker_id, n120, n240, grid_points,
       CASE WHEN n120 = 0 THEN 'no_data' WHEN n120 = 1 THEN 'insufficient' ELSE 'scorable' END AS status,
       n240 >= 15 AND grid_points >= 60 AS can_forecast
FROM joined"""

# Features at each horizon over the grid tail plus forecast points, scored by
# the rule; the peak also covers grid values older than the tail.
FORECAST_RULE_SCORED_SQL = _grid_with_requests() + """,
counts AS (SELECT worker_id, count(*) AS n, max(t) AS last_t FROM latest GROUP BY worker_id),
horizons AS (SELECT unnest([5, 15, 30]) AS h),
ext AS (
  SELECT worker_id, h, idx, percent_mvc FROM tail, horizons
  UNION ALL
  SELECT worker_id, h, idx, value AS percent_mvc FROM forecast, horizons WHERE step <= h
),
e1 AS (SELECT *, max(idx) OVER (PARTITION BY worker_id, h) AS last_idx FROM ext),
e2 AS (
  SELECT *, sum(CASE WHEN idx >= last_idx - 5 THEN 1 ELSE 0 END) OVER (PARTITION BY worker_id, h) AS n_recent,
         row_number() OVER (PARTITION BY worker_id, h ORDER BY idx DESC) AS rk
  FROM e1
),
e3 AS (
  SELECT *, CASE WHEN n_recent < 5 THEN rk <= 30 ELSE idx >= last_idx - 5 END AS in_window,
         CAST(idx - last_idx AS DOUBLE) AS x
  FROM e2
),
hf AS (
  SELECT worker_id, h, arg_min(percent_mvc, rk) AS cur, max(percent_mvc) AS peak,
         least(greatest(CASE WHEN max(x) FILTER (WHERE in_window) = min(x) FILTER (WHERE in_window) THEN 0.0
                             ELSE regr_slope(percent_mvc, x) FILTER (WHERE in_window) END, -2.0), 2.0) AS rate
  FROM e3 GROUP BY worker_id, h
),
hc AS (
  SELECT worker_id, h,
         CASE WHEN greatest(peak, grid_peak) - cur >= 40 OR rate > 2 THEN 2
              WHEN greatest(peak, grid_peak) - cur >= 20 OR rate > 1.2 THEN 1 ELSE 0 END AS cls
  FROM hf JOIN grid_stats USING (worker_id)
),
classes AS (
  SELECT worker_id, max(cls) FILTER (WHERE h = 5) AS c5, max(cls) FILTER (WHERE h = 15) AS c15,
         max(cls) FILTER (WHERE h = 30) AS c30
  FROM hc GROUP BY worker_id
),
values_ AS (SELECT worker_id, list(value ORDER BY step) AS forecast FROM forecast GROUP BY worker_id),
joined AS (
  SELECT q.worker_id, coalesce(c.n, 0) AS n, c.last_t, coalesce(s.grid_points, 0) AS gp,
         v.forecast, k.c5, k.c15, k.c30
  FROM requested q LEFT JOIN counts c USING (worker_id) LEFT JOIN grid_stats s USING (worker_id)
  LEFT JOIN values_ v USING (worker_id) LEFT JOIN classes k USING (worker_id)
),
decided AS (
  SELECT *, CASE WHEN n < 15 THEN 'refused' WHEN gp < 60 THEN 'insufficient' ELSE 'ok' END AS status
  FROM joined
)
SELECT worker_id, status, last_t AT TIME ZONE 'UTC' AS last_update, 30 AS horizon_min, 1 AS step_min,
       CASE WHEN status = 'ok' THEN 'naive' END AS source,
       CASE WHEN status = 'ok' THEN forecast END AS forecast,
       CAST(CASE WHEN status = 'ok' THEN c5 END AS INTEGER) AS risk_class_5,
       CAST(CASE WHEN status = 'ok' THEN c15 END AS INTEGER) AS risk_class_15,
       CAST(CASE WHEN status = 'ok' THEN c30 END AS INTEGER) AS risk_class_30
FROM decided"""
