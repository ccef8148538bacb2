"""What other settings of the service would make of all uploads, before anyone changes them.

Uploads are parsed once. Each setting then only decides on the worker of elements
that name none, on the scale, and on the grid and history that a forecast needs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.operators.features import fatigue_features
from myoflow.operators.history import exclude_heartbeats, latest_n
from myoflow.operators.ingest import to_percent, upload_elements
from myoflow.operators.risk import rule_class
from myoflow.session import materialize

_KEYS = ("settings_id", "worker_id")


def _can_forecast(latest: DataFrame) -> DataFrame:
    """Workers per setting whose newest rows suffice for a forecast."""
    micros = F.unix_micros("event_time")
    gaps = latest.where(F.col("rank") <= 4 * F.col("history_len")).withColumn(
        "gap", micros - F.lag(micros).over(Window.partitionBy(*_KEYS).orderBy("event_time", "id")))
    spans = gaps.groupBy(*_KEYS, "history_len", (F.col("step_min") * 60_000_000).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.min(micros).alias("first"), F.max(micros).alias("last"), F.min("gap").alias("least"), F.max("gap").alias("most"))
    # Readings exactly one step apart are moved onto the grid; else it begins at the first instant after a reading.
    even = (F.col("n") >= 3) & (F.col("least") == F.col("step")) & (F.col("most") == F.col("step"))
    begin = F.when(even, F.expr("first - pmod(first, step)")).otherwise(F.expr("first + pmod(-first, step)"))
    instants = (F.expr("last - pmod(last, step)") - begin) / F.col("step") + 1
    enough = (F.col("n") >= F.greatest(F.lit(5), F.expr("history_len div 4"))) & (instants >= F.col("history_len"))
    return spans.where(enough).groupBy("settings_id").agg(F.count(F.lit(1)).alias("forecast_workers"))


def settings_trial(uploads: DataFrame, settings: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per setting: its readings, how many go to the default worker or reach the
    limit, their mean, the workers at each risk by the rule, and those with enough
    readings for a forecast. ``settings`` are parameters: some rows, not a table of data."""
    named = upload_elements(uploads, replace(config, default_worker=None)).where(~F.col("rejected"))
    elements = materialize(named.select("batch_id", "received_at", "pos", "worker_id", F.col("timestamp").alias("event_time"), "type", "raw_mvc", "scale"),
                           "elements")
    one = F.struct("settings_id", "step_min", "history_len", "default_worker", "sensor_max")
    tried = (elements.withColumn("s", F.explode(settings.agg(F.collect_list(one)).scalar())).select("*", "s.*").drop("s")
             .withColumn("scale", F.when(~F.isnan("sensor_max") & (F.col("sensor_max") > 0), F.col("sensor_max")).otherwise(F.col("scale")))
             .withColumns({"worker_id": F.coalesce("worker_id", "default_worker"), "percent_mvc": to_percent(F.col("raw_mvc"), F.col("scale"), config)}))
    count = lambda condition, name: F.count_if(condition).alias(name)
    totals = tried.groupBy("settings_id").agg(
        F.count(F.lit(1)).alias("readings"), count(F.col("worker_id") == F.col("default_worker"), "default_rows"),
        count(F.col("percent_mvc") == config.percent_max, "limit_rows"), F.avg("percent_mvc").alias("mean_mvc"))
    longest = settings.agg(F.max("history_len")).first()[0] or 0
    history = exclude_heartbeats(tried, config).select(*_KEYS, "event_time", "percent_mvc", "step_min", "history_len",
                                                       F.struct("received_at", "batch_id", "pos").alias("id"))
    latest = materialize(latest_n(history, max(config.status_rows, 4 * longest), _KEYS), "latest")
    risk = fatigue_features(latest.where(F.col("rank") <= config.status_rows), _KEYS, config).select("settings_id", rule_class().alias("risk"))
    risks = risk.groupBy("settings_id").agg(*[count(F.col("risk") == i, f"{n}_workers") for i, n in enumerate(("low", "medium", "high"))])
    found = settings.select("settings_id").join(totals, "settings_id", "left").join(risks, "settings_id", "left").join(
        _can_forecast(latest), "settings_id", "left")
    return found.select("settings_id", *[F.col(c) if c == "mean_mvc" else F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in (
        "readings", "default_rows", "limit_rows", "mean_mvc", "low_workers", "medium_workers", "high_workers", "forecast_workers")])
