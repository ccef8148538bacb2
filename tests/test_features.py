"""Fatigue features, the recent-trend window and the rule on worked cases."""

import math

import pytest

from myoflow.plans.current_risk import current_features, rule_risk_now
from myoflow.operators.features import latest_reading
from myoflow.operators.history import latest_n, worker_history
from tests.builders import readings, series


def features_of(spark, rows):
    got = current_features(readings(spark, rows)).toPandas().set_index("worker_id")
    return got


def close(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("rows,expected", [
    # Ramp 90 - 0.5 i, one a minute.
    (series("w", [90 - 0.5 * i for i in range(60)]), (60.5, 29.5, -0.5, 61.75, 0.853913, 1)),
    # Too few rows in five minutes: the last 30 (here all three) are used.
    ([("w", 0, 80), ("w", 10, 70), ("w", 20, 50)], (50, 30, -1.5, 66.666667, 12.472191, 1)),
    # The five-minute bound is inclusive.
    ([("w", m, v) for m, v in [(0, 99), (10, 50), (11, 51), (12, 52), (13, 53), (15, 55)]],
     (55, 44, 1.0, 52.2, 1.720465, 2)),
    # The slope is clamped to 2 %/min.
    ([("w", 0, 30), ("w", 1, 60)], (60, 0, 2.0, 45, 15, 1)),
    # Two readings at one instant: no slope; the higher id is the newest.
    ([("w", 0, 50), ("w", 0, 40)], (40, 10, 0.0, 45, 5, 0)),
])
def test_worked_feature_cases(spark, rows, expected):
    got = rule_risk_now(readings(spark, rows)).toPandas().iloc[0]
    cur, change, rate, avg, std, cls = expected
    assert close(got.current_mvc, cur) and close(got.total_change, change)
    assert close(got.change_rate, rate) and close(got.avg_mvc, avg, 1e-5) and close(got.std_mvc, std, 1e-5)
    assert got.risk_class == cls


def test_one_reading_or_only_heartbeats_give_no_features(spark):
    rows = [("a", 0, 10), ("b", 0, 10, "heartbeat"), ("b", 1, 20, "heartbeat")]
    assert current_features(readings(spark, rows)).count() == 0


def test_heartbeat_filter_is_exact(spark):
    rows = [("w", 0, 10, "heartbeat"), ("w", 1, 20, "Heartbeat"), ("w", 2, 30, None),
            ("w", 3, 40, " heartbeat"), ("w", 4, 50, "imu")]
    latest = latest_n(worker_history(readings(spark, rows)), 120).toPandas()
    assert sorted(latest.percent_mvc) == [20, 30, 40, 50]


def test_peak_older_than_newest_120_does_not_count(spark):
    rows = [("w", 0, 100)] + series("w", [50] * 120, start=1)
    got = features_of(spark, rows).loc["w"]
    assert got.total_change == 0 and got.current_mvc == 50


def test_unparseable_times_are_dropped_before_the_limit(spark):
    bad = [("w", "N/A", 99), ("w", "21/10/2025 09:31", 99), ("w", "2025-13-45T99:00:00", 99),
           ("w", "1761010260", 99)]
    got = features_of(spark, bad + [("w", 0, 10), ("w", 1, 20)]).loc["w"]
    assert got.current_mvc == 20 and got.total_change == 0


def test_time_text_forms_and_offsets(spark):
    rows = [("w", "2025-10-01T16:00:00+08:00", 10), ("w", "2025-10-01T08:01:00Z", 20),
            ("w", "2025-10-01 08:02:00", 30), ("w", "2025-10-01", 5)]
    latest = latest_n(worker_history(readings(spark, rows)), 120).orderBy("rank").toPandas()
    assert list(latest.percent_mvc) == [30, 20, 10, 5]


def test_latest_reading_turns_nan_rms_into_null(spark):
    rows = [("w", 0, 10, "mvc", 0.5), ("w", 1, 20, "emg", float("nan"))]
    got = latest_reading(latest_n(worker_history(readings(spark, rows), extra=("rms",)), 1)).toPandas()
    assert got.last_percent_mvc[0] == 20 and got.last_rms.isna()[0]


def test_features_do_not_depend_on_input_order_or_partitioning(spark):
    rows = series("a", [30 + (i % 7) for i in range(150)], step_minutes=0.25) + \
        series("b", [80 - i for i in range(40)], step_minutes=2)
    df = readings(spark, rows)
    one = current_features(df).toPandas().sort_values("worker_id").reset_index(drop=True)
    shuffled = current_features(df.repartition(7).orderBy("percent_mvc")).toPandas() \
        .sort_values("worker_id").reset_index(drop=True)
    assert one.round(9).equals(shuffled.round(9))


def test_intermediate_tables_are_released(spark):
    from myoflow.session import materialize, release_tables
    import myoflow.session as session
    before = len(session._WRITTEN)
    table = materialize(spark.range(5), "release-check")
    assert table.count() == 5 and len(session._WRITTEN) == before + 1
    assert release_tables(spark) >= 1 and session._WRITTEN == []
