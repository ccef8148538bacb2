"""Worker reports and ingest receipts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from myoflow.config import STATUS_INSUFFICIENT, STATUS_NO_DATA
from myoflow.model.risk_model import rule_scorer
from myoflow.operators.features import fatigue_features
from myoflow.operators.history import latest_n, worker_history
from myoflow.plans import reports
from myoflow.plans.timeline import risk_asof_timeline
from tests.builders import readings, series


def test_status_covers_all_three_states(spark):
    df = readings(spark, [("one", 0, 40, "mvc", 0.2)] + series("ramp", [90 - 0.5 * i for i in range(60)])
                  + [("beats", 0, 0, "heartbeat")])
    requests = spark.createDataFrame([(1, dt.datetime(2025, 10, 2), w) for w in
                                      ["one", " ramp\t", "beats", "unknown", "RAMP", "ramp"]],
                                     "request_id long, requested_at timestamp, worker_id string")
    got = reports.status_report(df, reports.requested_ids(requests), rule_scorer).toPandas().set_index("worker_id")
    assert len(got) == 5
    assert got.loc["one"].status == STATUS_INSUFFICIENT and got.loc["one"].last_rms == 0.2
    assert got.loc["beats"].status == STATUS_NO_DATA and got.loc["unknown"].status == STATUS_NO_DATA
    assert got.loc["RAMP"].status == STATUS_NO_DATA
    assert got.loc["ramp"].status == "ok" and got.loc["ramp"].risk_class == 1
    assert got.loc["ramp"].risk_label == "中度" and got.loc["ramp"].risk_color == "#F59E0B"
    assert got.loc["beats"].risk_label == "低度" and got.loc["beats"].risk_level == 1


def upload_frame(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, received_at timestamp, payload string")


def test_hourly_timeline_matches_direct_computation(spark):
    rows = series("w", [50 + (i % 9) - i * 0.2 for i in range(300)], step_minutes=0.75)
    df = readings(spark, rows)
    got = risk_asof_timeline(df).orderBy("hour_end").toPandas()
    hist = worker_history(df).cache()
    for r in got.itertuples():
        expect = fatigue_features(latest_n(hist.where(F.col("event_time") < F.lit(r.hour_end)), 120)).first()
        assert abs(expect.current_mvc - r.current_mvc) < 1e-9 and abs(expect.total_change - r.total_change) < 1e-9
        assert abs(expect.change_rate - r.change_rate) < 1e-9 and abs(expect.std_mvc - r.std_mvc) < 1e-9
    assert len(got) == 4


def test_hourly_timeline_ignores_the_session_time_zone(spark):
    df = readings(spark, series("w", [50 + (i % 4) for i in range(200)], step_minutes=0.5))
    before = spark.conf.get("spark.sql.session.timeZone")
    base = [(r.u, r.risk_class) for r in risk_asof_timeline(df).select(
        F.unix_micros("hour_end").alias("u"), "risk_class").orderBy("u").collect()]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = [(r.u, r.risk_class) for r in risk_asof_timeline(df).select(
            F.unix_micros("hour_end").alias("u"), "risk_class").orderBy("u").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert base == shifted and all(u % 3_600_000_000 == 0 for u, _ in base)
