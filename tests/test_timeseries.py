"""The one-minute grid, sequences, straight-line forecast and horizon features."""

import math

import pytest
from pyspark.sql import functions as F

from myoflow.model.risk_model import rule_scorer
from myoflow.operators import timeseries as ts
from myoflow.operators.history import latest_n, worker_history
from myoflow.plans import reports
from tests.builders import iso, readings, series


def grid(spark, rows, n=240):
    latest = latest_n(worker_history(readings(spark, rows)), n)
    return ts.grid_ranges(latest)


def values_at(spark, rows):
    out = ts.resample_ffill(grid(spark, rows)).orderBy("grid_time").toPandas()
    return [(t.strftime("%H:%M"), v) for t, v in zip(out.grid_time, out.percent_mvc)]


@pytest.mark.parametrize("rows,expected", [
    ([("w", 0, 10), ("w", 3, 40)], [("08:00", 10), ("08:01", 10), ("08:02", 10), ("08:03", 40)]),
    ([("w", 0.5, 10), ("w", 50 / 60, 20), ("w", 2 + 10 / 60, 30)], [("08:01", 20), ("08:02", 20)]),
    ([("w", 10 / 60, 10), ("w", 50 / 60, 20)], []),
    ([("w", 0.5, 10), ("w", 1.5, 20), ("w", 2.5, 30)], [("08:00", 10), ("08:01", 20), ("08:02", 30)]),
    ([("w", 0, 10), ("w", 0, 20)], [("08:00", 20)]),
])
def test_resampling_cases(spark, rows, expected):
    assert values_at(spark, rows) == expected


def test_grid_ranges_match_a_brute_force_asof(spark):
    import random
    rnd = random.Random(7)
    rows, t = [], 0.0
    for i in range(200):
        t += rnd.choice([0, 0.1, 0.5, 1, 1, 2.5, 7, 30])
        rows.append(("w", round(t, 4), float(i)))
    got = dict((r.grid_time.strftime("%d %H:%M"), r.percent_mvc)
               for r in ts.resample_ffill(grid(spark, rows)).collect())
    # Brute force: each whole minute from floor(first) to floor(last) takes the latest reading at or before it.
    import datetime as dt
    times = [(dt.datetime.fromisoformat(iso(m)), i, v) for i, (_, m, v) in enumerate(rows)]
    first, last = times[0][0], times[-1][0]
    g = first.replace(second=0, microsecond=0)
    expected = {}
    while g <= last:
        before = [x for x in times if x[0] <= g]
        if before:
            expected[g.strftime("%d %H:%M")] = max(before, key=lambda x: (x[0], x[1]))[2]
        g += dt.timedelta(minutes=1)
    assert got == expected


def ramp(spark):
    return readings(spark, series("w", [90 - 0.5 * i for i in range(60)]))


def test_ramp_forecast_and_horizon_features(spark):
    latest = latest_n(worker_history(ramp(spark)), 240)
    ranges = ts.grid_ranges(latest)
    tail = ts.grid_tail(ranges)
    fits = ts.linear_fit(tail)
    fit = fits.first()
    assert math.isclose(fit.slope, -0.5) and math.isclose(fit.intercept, 90)
    fc = ts.linear_forecast(fits).orderBy("step").toPandas()
    assert [round(v, 9) for v in fc.value] == [60.5 - 0.5 * k for k in range(1, 31)]
    hz = reports.horizon_features(tail, fits).orderBy("horizon").toPandas()
    assert list(hz.horizon) == [5, 15, 30]
    for row, (cur, change, avg) in zip(hz.itertuples(), [(58, 32, 59.25), (53, 37, 54.25), (45.5, 44.5, 46.75)]):
        assert math.isclose(row.current_mvc, cur) and math.isclose(row.total_change, change)
        assert math.isclose(row.change_rate, -0.5) and math.isclose(row.avg_mvc, avg)
        assert math.isclose(row.std_mvc, 0.853913, rel_tol=1e-5)


def test_forecast_is_clamped_at_zero(spark):
    df = readings(spark, series("w", [70 - i for i in range(60)]))
    fits = ts.linear_fit(ts.grid_tail(ts.grid_ranges(latest_n(worker_history(df), 240))))
    values = ts.linear_forecast(fits).orderBy("step").toPandas().value.tolist()
    assert values[:10] == [10 - k for k in range(10)] and all(v == 0 for v in values[10:])


def test_59_rows_give_no_sequence_and_zscores(spark):
    short = readings(spark, series("w", [90 - 0.5 * i for i in range(59)]))
    assert ts.grid_tail(ts.grid_ranges(latest_n(worker_history(short), 240))).count() == 0
    seq = ts.history_sequence(ts.grid_tail(ts.grid_ranges(latest_n(worker_history(ramp(spark)), 240))))
    z = ts.zscore_sequence(seq).first().zscores
    assert len(z) == 60 and math.isclose(z[0], 1.703420, rel_tol=1e-5)
    const = readings(spark, series("c", [40.0] * 60))
    zc = ts.zscore_sequence(ts.history_sequence(ts.grid_tail(ts.grid_ranges(
        latest_n(worker_history(const), 240))))).first().zscores
    assert zc == [0.0] * 60


def test_monotone_envelope_and_idempotence(spark):
    df = readings(spark, [("w", m, v) for m, v in enumerate([30, 32, 28, 29, 25])] +
                  [("w", 60 * 5 + m, v) for m, v in enumerate([27, 24])])
    env = ts.monotone_envelope(worker_history(df)).orderBy("event_time").toPandas()
    assert list(env.envelope) == [30, 30, 28, 28, 25, 25, 24]
    again = ts.monotone_envelope(ts.monotone_envelope(worker_history(df))
                                 .withColumn("percent_mvc", F.col("envelope")).drop("envelope"))
    assert list(again.orderBy("event_time").toPandas().envelope) == [30, 30, 28, 28, 25, 25, 24]


def test_forecast_report_states(spark):
    rows = (series("ok", [90 - 0.5 * i for i in range(60)])
            + [("sparse", 0, 10), ("sparse", 59, 20)]
            + series("dense_short", [50] * 20, step_minutes=0.1))
    df = readings(spark, rows)
    ids = spark.createDataFrame([("ok",), ("sparse",), ("dense_short",), ("unknown",)], "worker_id string")
    got = reports.forecast_report(df, ids, rule_scorer).toPandas().set_index("worker_id")
    assert got.loc["ok"].status == "ok" and got.loc["ok"].source == "naive"
    assert [got.loc["ok"][f"risk_class_{h}"] for h in (5, 15, 30)] == [1, 1, 2]
    assert got.loc["sparse"].status == "refused" and got.loc["unknown"].status == "refused"
    assert got.loc["dense_short"].status == "insufficient"
    summary = reports.worker_summary(df, rule_scorer).toPandas().set_index("worker_id")
    # Two readings an hour apart fill 60 grid points: the summary forecasts them.
    assert summary.loc["sparse"].forecast is not None and len(summary.loc["sparse"].forecast) == 30
