"""Forecasts made at past hours, held against what was measured afterwards.

An origin is a worker's hour with readings: what was known at its end gives a grid,
and the grid a forecast. Grids of all hours come from one pass over blocks of each
history (see :mod:`myoflow.plans.timeline`). A later reading belongs to the grid step
that ends at or after it; the last one of each step is what the forecast is held
against, found by a join on the few hours whose forecasts reach that step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.operators.history import worker_history
from myoflow.operators.inference import DenseLayer
from myoflow.operators.trailing import micros_of
from myoflow.plans.timeline import Blocks, history_blocks
from myoflow.session import materialize

_HOUR = 3_600_000_000
_ORIGIN = "settings_id long, worker_id string, origin long, grid_end long, history array<double>"
# Weight of the squares of the trained model's weights for each sample, which keeps it near "nothing changes".
RIDGE = 0.01


@dataclass(frozen=True)
class ForecastSettings:
    settings_id: int = 1
    step_min: int = 1
    history_len: int = 60
    horizon: int = 30

    @property
    def micros(self) -> int:
        return self.step_min * 60_000_000


def _grids(blocks: Blocks, settings: ForecastSettings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the hours whose readings give a forecast: their numbers in ``blocks``, the
    last grid index, and the last grid values."""
    micros, values = micros_of(blocks.rows["event_time"]), blocks.rows["percent_mvc"].to_numpy()
    step, length, at = settings.micros, settings.history_len, blocks.at
    first = np.maximum(blocks.first, at - 4 * length + 1)
    uneven = np.concatenate([[0], np.cumsum(np.diff(micros) != step)])
    # Readings exactly one step apart are moved onto the grid.
    shift = np.where((at - first >= 2) & (uneven[at] == uneven[first]), micros[at] % step, 0)
    end = micros[at] // step
    begin = -(-(micros[first] - shift) // step)
    kept = np.flatnonzero((at - first + 1 >= max(5, length // 4)) & (end - begin + 1 >= length))
    history = np.empty((len(kept), length))
    back = np.arange(1 - length, 1) * step
    numbers = blocks.number[kept]
    for part in np.split(np.arange(len(kept)), np.flatnonzero(np.diff(numbers)) + 1) if len(kept) else []:
        rows = slice(blocks.first[kept[part[0]]], at[kept[part[-1]]] + 1)
        instants = (end[kept[part]] * step + shift[kept[part]])[:, None] + back
        found = np.searchsorted(micros[rows], instants.ravel(), side="right") - 1
        history[part] = values[rows][found].reshape(instants.shape)
    return kept, end[kept], history


def past_origins(readings: DataFrame, settings: Sequence[ForecastSettings], config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """(settings_id, worker_id, origin, grid_end, history) for each hour's end at which a forecast can be made."""
    before = 4 * max(s.history_len for s in settings)
    size = max(4096, 4 * before)

    def origins(frame: pd.DataFrame) -> pd.DataFrame:
        blocks = Blocks(frame, size, only_ends=True)
        hours = blocks.rows.loc[blocks.at, ["worker_id", "start"]].reset_index(drop=True)
        found = []
        for s in settings:
            kept, end, history = _grids(blocks, s)
            found.append(pd.DataFrame({"settings_id": s.settings_id, "worker_id": hours["worker_id"].to_numpy()[kept],
                                       "origin": micros_of(hours["start"])[kept] + _HOUR, "grid_end": end, "history": list(history)}))
        return pd.concat(found, ignore_index=True)
    return history_blocks(readings, config, size, before).applyInPandas(origins, _ORIGIN)


def later_readings(readings: DataFrame, settings: Sequence[ForecastSettings], config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The last reading of each grid step, once for each hour whose forecast can reach it:
    (settings_id, worker_id, origin, cell, measured_at, actual).

    Settings often share a step, and the last reading of a long step is the last one
    of a shorter step within it. So readings are first reduced to the longest step
    that divides all others, then to each different step, and then given to settings."""
    each = F.explode(F.array(*[F.struct(F.lit(s.settings_id).cast("long").alias("settings_id"), F.lit(s.micros).cast("long").alias("of"),
                                        F.lit(s.horizon * s.micros).cast("long").alias("reach")) for s in settings]))
    steps = sorted({s.micros for s in settings})
    shortest = gcd(*steps)
    cell = lambda t, step: F.expr(f"({t} + pmod(-{t}, {step})) div {step}")
    rows = worker_history(readings, config).select("worker_id", F.struct(F.unix_micros("event_time").alias("t"), "id", "percent_mvc").alias("last"))
    last = rows.groupBy("worker_id", cell("last.t", shortest).alias("cell")).agg(F.max("last").alias("last"))
    cells = last.withColumn("step", F.lit(shortest).cast("long"))
    longer = [F.lit(s).cast("long") for s in steps if s > shortest]
    if longer:
        cells = cells.unionByName(last.withColumn("step", F.explode(F.array(*longer)))
                                  .groupBy("worker_id", "step", cell("last.t", "step").alias("cell")).agg(F.max("last").alias("last")))
    cells = cells.withColumn("s", each).select("*", "s.*").where("of = step")
    # Hours from the first whose forecast reaches the cell's end to the reading's own.
    start = F.expr(f"(cell * step - reach + pmod(reach - cell * step, {_HOUR})) div {_HOUR}")
    end = F.expr(f"(last.t - pmod(last.t, {_HOUR})) div {_HOUR}")
    return (cells.where(start <= end)
            .select("settings_id", "worker_id", "cell", F.col("last.t").alias("measured_at"), F.col("last.percent_mvc").alias("actual"),
                    F.explode(F.sequence(start * _HOUR, end * _HOUR, F.lit(_HOUR))).alias("origin")))


def _judged(readings: DataFrame, origins: DataFrame, settings: Sequence[ForecastSettings], config: EngineConfig) -> DataFrame:
    """Origins with each later reading that their forecast is held against, and its step."""
    horizon = F.create_map(*[F.lit(v) for s in settings for v in (s.settings_id, s.horizon)])
    step = F.col("cell") - F.col("grid_end")
    return (later_readings(readings, settings, config).where("measured_at >= origin").join(origins, ["settings_id", "worker_id", "origin"])
            .withColumn("step", step.cast("int")).where((step >= 1) & (step <= horizon[F.col("settings_id").cast("int")])))


def straight_line(history: str = "history") -> tuple[F.Column, F.Column]:
    """Intercept and slope of the least-squares line through an array, against 0, 1, 2 ..."""
    n = F.size(history)
    middle = (n - 1) / 2
    mean = F.aggregate(history, F.lit(0.0), lambda a, v: a + v) / n
    products = F.aggregate(F.transform(history, lambda v, i: v * (i - middle)), F.lit(0.0), lambda a, v: a + v)
    slope = F.when(n > 1, products / (n * (n * n - 1) / 12)).otherwise(0.0)
    return mean - slope * middle, slope


def forecast_backtest(readings: DataFrame, settings: Sequence[ForecastSettings], config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per setting and step: how many forecasts could be judged, their mean absolute
    error and bias, and the error of taking the last grid value as forecast."""
    readings = materialize(worker_history(readings, config), "history")  # read several times, and parsing its times is slow
    intercept, slope = straight_line()
    lines = past_origins(readings, settings, config).select(
        "settings_id", "worker_id", "origin", "grid_end", intercept.alias("intercept"), slope.alias("slope"),
        F.size("history").alias("length"), F.element_at("history", -1).alias("last"))
    line = F.col("intercept") + F.col("slope") * (F.col("length") - 1 + F.col("step"))
    error = F.least(F.greatest(line, F.lit(0.0)), F.lit(config.percent_max)) - F.col("actual")
    return (_judged(readings, lines, settings, config).groupBy("settings_id", "step")
            .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
                 F.avg(F.abs(F.col("last") - F.col("actual"))).alias("mae_last")))


def _sums(length: int, offset: float, scale: float):
    """What least squares needs of the samples: for each step the sums of all products of inputs and change."""
    def run(frames):
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            x = (np.stack(frame["history"]) - offset) / scale if len(frame) else np.empty((0, length))
            cells = np.column_stack([x, np.ones(len(x)), frame["actual"] - frame["last"]])
            for step, rows in frame.groupby("step").indices.items():
                sums[step] = sums.get(step, 0.0) + cells[rows].T @ cells[rows]
        for step, s in sums.items():
            yield pd.DataFrame({"step": step, "place": np.arange(s.size), "total": s.ravel()})
    return run


def fit_dense_layer(samples: DataFrame, settings: ForecastSettings) -> DenseLayer:
    """Ridge regression of each step's change from the last value on the scaled history.

    ``samples`` have history, step and actual. Steps without samples stay at the
    last value. Only sums of products leave the executors.
    """
    length = settings.history_len
    flat = samples.select(F.aggregate("history", F.lit(0.0), lambda a, v: a + v).alias("s"),
                          F.aggregate("history", F.lit(0.0), lambda a, v: a + v * v).alias("q"))
    n, s, q = flat.agg(F.count(F.lit(1)), F.sum("s"), F.sum("q")).first()
    offset = s / (n * length) if n else 0.0
    scale = max(1e-6, q / (n * length) - offset ** 2) ** 0.5 if n else 1.0
    rows = samples.select("step", "history", "actual", F.element_at("history", -1).alias("last"))
    sums = (rows.mapInPandas(_sums(length, offset, scale), "step int, place int, total double")
            .groupBy("step", "place").agg(F.sum("total").alias("total")).toPandas())
    weights, bias = np.zeros((settings.horizon, length)), np.full(settings.horizon, offset)
    weights[:, -1] = scale
    for step, part in sums.groupby("step"):
        cells = part.sort_values("place")["total"].to_numpy().reshape(length + 2, length + 2)
        penalty = np.diag([RIDGE * cells[length, length]] * length + [0.0])
        found = np.linalg.solve(cells[:-1, :-1] + penalty, cells[:-1, -1])
        weights[step - 1] += found[:-1]
        bias[step - 1] += found[-1]
    return DenseLayer(bias, weights, offset, scale)


def train_forecast_model(spark: SparkSession, readings: DataFrame, path: str, settings: ForecastSettings = ForecastSettings(),
                         config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Train a sequence model on earlier hours, save it at ``path``, and hold it against the straight line on the latest fifth.

    Nothing measured from the first test hour on is learnt from. One row per step
    with test targets: their number and the mean absolute error of both forecasts.
    """
    readings = materialize(worker_history(readings, config), "history")
    origins = materialize(past_origins(readings, [settings], config), "origins")
    judged = materialize(_judged(readings, origins, [settings], config), "judged")
    hours = origins.select("origin").distinct()
    n = hours.count()
    late = hours.orderBy(F.desc("origin")).limit(-(-n // 5)).agg(F.min("origin")).first()[0] or 0
    fit_dense_layer(judged.where((F.col("origin") < late) & (F.col("measured_at") < late)), settings).save(spark, path)
    model = DenseLayer.load(spark, path)
    intercept, slope = straight_line()
    clamp = lambda v: F.least(F.greatest(v, F.lit(0.0)), F.lit(config.percent_max))
    tested = judged.where(F.col("origin") >= late).withColumn("modelled", model.forecast(F.col("history"))[F.col("step") - 1])
    line = intercept + slope * (settings.history_len - 1 + F.col("step"))
    return tested.groupBy("step").agg(F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(clamp(line) - F.col("actual"))).alias("mae_line"),
                                      F.avg(F.abs(clamp(F.col("modelled")) - F.col("actual"))).alias("mae_model"))
