"""Backtests, the trained model and the supplied one against plain restatements on small histories."""

import random
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from myoflow.model.risk_model import rule_scorer
from myoflow.operators.history import worker_history
from myoflow.operators.inference import DenseLayer
from myoflow.plans import backtest, reports
from myoflow.plans.backtest import ForecastSettings
from myoflow.session import sub_dir
from tests.builders import readings, series

HOUR = 3600


@pytest.fixture(scope="module")
def stored(spark):
    """Uneven, regular, dense and sparse histories, with equal times and late rows."""
    rng = random.Random(9)
    rows = [("uneven", rng.uniform(0, 400), rng.uniform(20, 90)) for _ in range(300)] + series("even", [60 + i % 7 - i / 9 for i in range(190)], start=0.4)
    rows += [("gaps", 47 * i + rng.choice([0, 0, 0.5]), 50 + i) for i in range(40)] + [("dense", 100 + i / 12, 40 + i % 11) for i in range(700)]
    rows += [("uneven", 60, 11), ("uneven", 60, 22), ("beat", 5, 5, "heartbeat")]
    rng.shuffle(rows)
    return readings(spark, rows)


def grid_before(rows, origin, s):
    """The grid at ``origin`` as (index, value), or None without a forecast."""
    known = [r for r in rows if r[0] < origin][-4 * s.history_len:]
    step = s.step_min * 60
    if len(known) < max(5, s.history_len // 4):
        return None
    times = [t for t, _, _ in known]
    if len(known) >= 3 and all(abs(b - a - step) < 1e-7 for a, b in zip(times, times[1:])):
        times = [t // step * step for t in times]
    grid = [(i, [v for t, (_, _, v) in zip(times, known) if t <= i * step][-1])
            for i in range(int(-(-times[0] // step)), int(times[-1] // step) + 1)]
    return grid if len(grid) >= s.history_len else None


def judged(stored, s):
    """(step, forecast, last value, actual, origin) for every forecast that can be judged."""
    by_worker = defaultdict(list)
    for r in worker_history(stored).withColumn("t", F.unix_micros("event_time") / 1e6).collect():
        by_worker[r["worker_id"]].append((r["t"], r["id"], r["percent_mvc"]))
    out, step = [], s.step_min * 60
    for rows in by_worker.values():
        rows.sort()
        for origin in sorted({int(t // HOUR + 1) * HOUR for t, _, _ in rows}):
            grid = grid_before(rows, origin, s)
            if grid is None:
                continue
            last = [v for _, v in grid[-s.history_len:]]
            slope, start = np.polyfit(range(len(last)), last, 1)
            for k in range(1, s.horizon + 1):
                end = (grid[-1][0] + k) * step
                actual = [v for t, _, v in rows if t >= origin and end - step < t <= end]
                if actual:
                    out.append((k, min(120, max(0, start + slope * (len(last) - 1 + k))), last[-1], actual[-1], origin))
    return out


def test_backtest_equals_a_replay(spark, stored):
    settings = [ForecastSettings(1, 1, 60, 30), ForecastSettings(2, 5, 12, 40), ForecastSettings(7, 2, 1, 3)]
    got = {(r["settings_id"], r["step"]): r for r in backtest.forecast_backtest(stored, settings).collect()}
    want = defaultdict(list)
    for s in settings:
        for k, line, last, actual, _ in judged(stored, s) if s.history_len > 1 else []:
            want[s.settings_id, k].append((abs(line - actual), line - actual, abs(last - actual)))
    assert {k for k in got if k[0] != 7} == want.keys() and len(want) > 40
    for key, errors in want.items():
        row = got[key]
        assert row["forecasts"] == len(errors)
        assert np.allclose([row["mae"], row["bias"], row["mae_last"]], np.mean(errors, axis=0), atol=1e-6), key


def test_backtest_parses_time_text_once(spark, stored, capsys):
    backtest.forecast_backtest(stored, [ForecastSettings()]).explain()
    plan = capsys.readouterr().out
    assert "parquet" in plan and "RLIKE" not in plan


def test_later_readings_of_steps_that_do_not_divide_each_other(spark, stored):
    both = [ForecastSettings(1, 2, 60, 9), ForecastSettings(2, 5, 12, 9)]
    rows = lambda settings: sorted(tuple(r) for r in backtest.later_readings(stored, settings).collect())
    assert rows(both) == sorted(rows(both[:1]) + rows(both[1:]))


def test_trained_model_is_tested_on_later_hours(spark, stored):
    path, s = sub_dir(spark, "models", uuid.uuid4().hex), ForecastSettings(horizon=10)
    got = {r["step"]: r for r in backtest.train_forecast_model(spark, stored, path, s).collect()}
    origins = sorted(r[0] // 1_000_000 for r in backtest.past_origins(stored, [s]).select("origin").distinct().collect())
    late = origins[-(-len(origins) // 5) * -1]
    errors = defaultdict(list)
    for k, line, _, actual, origin in judged(stored, s):
        if origin >= late:
            errors[k].append(abs(line - actual))
    assert {k: r["forecasts"] for k, r in got.items()} == {k: len(e) for k, e in errors.items()}
    assert all(abs(got[k]["mae_line"] - np.mean(e)) < 1e-6 for k, e in errors.items())
    model = DenseLayer.load(spark, path)
    assert model.weights.shape == (10, 60) and np.isfinite(model.weights).all()
    DenseLayer(model.bias + 1, model.weights, model.offset, model.scale).save(spark, path)
    assert np.allclose(DenseLayer.load(spark, path).bias, model.bias + 1)


def test_a_trend_is_learnt(spark):
    """Values that swing back: the last value and the line are both wrong, the model isn't."""
    rows = [(h, [float(50 + 10 * np.sin((i + h) / 5)) for i in range(60)]) for h in range(400)]
    samples = spark.createDataFrame([(k, v, float(50 + 10 * np.sin((59 + k + h) / 5))) for h, v in rows for k in (1, 9)],
                                    "step int, history array<double>, actual double")
    model = backtest.fit_dense_layer(samples, ForecastSettings(horizon=9))
    error = samples.select(F.avg(F.abs(model.forecast(F.col("history"))[F.col("step") - 1] - F.col("actual")))).first()[0]
    assert error < 1.0


def test_supplied_model_forecasts(spark, stored):
    """A model that repeats the oldest value, and none."""
    outputs = spark.createDataFrame([(i, 1.0, [2.0] + [0.0] * 59) for i in range(35, 0, -1)], "output_id long, bias double, weights array<double>")
    scalers = spark.createDataFrame([(2, 0.0, 9.0), (1, 10.0, 2.0)], "scaler_id long, offset double, scale double")
    model = DenseLayer.supplied(outputs, scalers)
    line = {r["worker_id"]: r for r in reports.forecast_report(stored, None, rule_scorer).collect()}
    got = {r["worker_id"]: r for r in reports.forecast_report(stored, None, rule_scorer, model=model).collect()}
    assert got.keys() == line.keys()
    for worker, row in got.items():
        assert (row["status"], row["last_update"]) == (line[worker]["status"], line[worker]["last_update"])
        if row["status"] == "ok":
            rows = sorted((r["t"], r["id"], r["percent_mvc"]) for r in worker_history(stored.where(F.col("worker_id") == worker))
                          .withColumn("t", F.unix_micros("event_time") / 1e6).collect())
            oldest = grid_before(rows, 1e12, ForecastSettings())[-60][1]
            assert row["source"] == "lstm" and np.allclose(row["forecast"], [min(120, max(0, 1 + oldest - 10))] * 30)
        else:
            assert row["source"] is None and row["forecast"] is None and row["risk_class_5"] is None
    assert any(r["status"] == "ok" for r in got.values())
    assert DenseLayer.supplied(outputs.where("false"), scalers) is None
