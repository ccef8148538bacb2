"""Upload parsing, coercion, scale, ids and the readings store."""

import datetime as dt
import math
import re
import uuid

import pytest

from pyspark.sql import functions as F

from myoflow.config import EngineConfig
from myoflow.operators import ingest as ing
from myoflow.operators.features import fatigue_features
from myoflow.operators.history import latest_n
from myoflow.operators.risk import rule_labels
from myoflow.operators.timeseries import grid_ranges
from myoflow.plans.settings import settings_trial
from myoflow.sources import read_table
from tests.builders import readings

RECEIVED = dt.datetime(2025, 10, 21, 2, 0, 0, tzinfo=dt.timezone.utc)
RECEIVED_EPOCH = RECEIVED.timestamp()


def uploads(spark, payloads, start=1):
    rows = [(start + i, RECEIVED + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "batch_id long, received_at timestamp, payload string")


def elements(spark, payloads):
    return ing.upload_elements(uploads(spark, payloads)).orderBy("batch_id", "pos").toPandas()


@pytest.mark.parametrize("raws,scale,percents", [
    ([0.25, 1], 1, [25, 100]), ([15], 20, [75]), ([1, 20], 20, [5, 100]), ([15, 55], 100, [15, 55]),
    ([-5, 120], 100, [0, 120]), ([100, 400], 400, [25, 100]), ([None], 100, [0]),
])
def test_scale_and_percent(spark, raws, scale, percents):
    body = "[" + ",".join('{"mvc": %s}' % ("null" if r is None else r) for r in raws) + "]"
    got = elements(spark, [body])
    assert (got.scale == scale).all()
    assert [round(v, 9) for v in got.percent_mvc] == percents


def test_configured_scale_hint(spark):
    from myoflow.config import EngineConfig
    df = ing.upload_elements(uploads(spark, ['[{"mvc": 25}, {"mvc": 100}]']), EngineConfig(scale_hint=50))
    assert [r.percent_mvc for r in df.orderBy("pos").collect()] == [50, 120]


def test_alias_and_value_rules(spark):
    got = elements(spark, [
        '{"percent_mvc":"x","MVC":"40","mvc":90}', '{"percent_mvc":0,"MVC":40}',
        '{"RMS":null,"emg_rms":"0.3","rms":9}', '{"mvc":"NaN"}', '{"mvc":" 1e1 "}', '{"mvc":true}',
        '{"mvc":"5d"}', '{"mvc":15,"mvc":55}'])
    assert got.raw_mvc.tolist()[:2] == [40, 0]
    assert got.rms[2] == 0.3
    assert math.isnan(got.raw_mvc[3]) and got.raw_mvc[4] == 10 and got.raw_mvc[5] == 1
    assert math.isnan(got.raw_mvc[6])
    assert got.raw_mvc[7] == 55  # a repeated key keeps its last value


def test_worker_ids(spark):
    ids = ['""', '"  "', "0", "null", "false", '" a "', "7", '"0"', "7.5", "7.0", "true", '"\\tb\\n"']
    got = elements(spark, ["[" + ",".join('{"worker_id": %s}' % v for v in ids) + ", {}]"])
    assert got.worker_id.tolist() == ["user001"] * 5 + ["a", "7", "0", "7.5", "7.0", "True", "b", "user001"]


def test_event_times(spark):
    got = elements(spark, [
        '{"timestamp":"2025-10-21T09:31:00+08:00"}', '{"timestamp":"","ts":1761010260}',
        '{"timestamp":"junk","ts":1761010260}', '{"ts":"1761010260"}', '{"ts":12.5}',
        '{"ts":946684800}', '{"ts":1761010260000}', '{}', '{"timestamp":"2025-10-21T01:31:00"}'])
    ts = got.ts.tolist()
    assert ts[0] == 1761010260 and ts[1] == 1761010260
    assert ts[2] == pytest.approx(RECEIVED_EPOCH + 2) and ts[3] == pytest.approx(RECEIVED_EPOCH + 3)
    assert ts[4] == 12.5 and got.timestamp[4] == RECEIVED.replace(tzinfo=None) + dt.timedelta(seconds=4)
    assert got.timestamp[5] == dt.datetime(2000, 1, 1)
    assert bool(got.rejected[6]) and got.timestamp.isna()[6]
    assert ts[8] == 1761010260
    assert not got.rejected[[0, 1, 2, 3, 4, 5, 7, 8]].any()


def test_types_are_kept_as_text(spark):
    got = elements(spark, ['[{"type": 3}, {"type": " Heartbeat "}, {"type": true}, {"type": null}, {}]'])
    assert got["type"].tolist()[:3] == ["3", " Heartbeat ", "True"] and got["type"][3:].isna().all()


def test_rejected_uploads_and_reasons(spark):
    bodies = ["[]", "[1]", "{bad", None, '"s"', "null", '[{"a":1},[1]]', "", '[{"a":1},{"a":2}]', "{}"]
    out = ing.upload_outcomes(uploads(spark, bodies)).orderBy("batch_id").toPandas()
    assert out.reason.tolist()[:8] == ["empty", "not_object", "malformed", "null", "not_object",
                                       "not_object", "not_object", "malformed"]
    assert out.accepted.tolist()[8:] == [True, True] and out.inserted.tolist() == [0] * 8 + [2, 1]
    q = ing.quarantine_uploads(uploads(spark, bodies)).toPandas()
    assert len(q) == 8 and q.payload.isna().sum() == 1


def test_empty_containers_are_times_that_do_not_parse(spark):
    values = ("[]", "{}", '"x"', "null", "0", "false", '""')
    got = elements(spark, ["[" + ",".join('{"timestamp":%s,"ts":1700000000}' % v for v in values) + "]"])
    assert got.ts.tolist() == [RECEIVED_EPOCH] * 3 + [1.7e9] * 4


def test_settings_trial_equals_the_jobs_run_with_each_setting(spark, data_root):
    rows = [(1, 1, 60, 30, "user001", float("nan")), (2, 1, 30, 15, "user001", 1023.0), (3, 5, 8, 6, "w9", None), (9, 2, 1, 3, "shared", 0.0)]
    settings = spark.createDataFrame(rows, "settings_id long, step_min long, history_len long, horizon long, default_worker string, sensor_max double")
    sent = read_table(spark, f"{data_root}/sf0.001", "uploads")
    got = {r["settings_id"]: r for r in settings_trial(sent, settings).collect()}
    for number, step, length, _, default, full in rows:
        cfg = EngineConfig(step, length, default_worker=default, scale_hint=full if full and full > 0 else None)
        found = ing.normalize_readings(sent, cfg).cache()
        row, all_rows = got[number], found.toPandas()
        assert (row["readings"], row["default_rows"], row["limit_rows"]) == (
            len(all_rows), (all_rows.worker_id == default).sum(), (all_rows.percent_mvc == 120).sum())
        assert abs(row["mean_mvc"] - all_rows.percent_mvc.mean()) < 1e-9
        history = (found.where("type is null or type <> 'heartbeat'").withColumnRenamed("timestamp", "event_time")
                   .withColumn("id", F.struct("batch_id", "pos")))
        risks = [r["risk_class"] for r in rule_labels(fatigue_features(latest_n(history, 120), config=cfg)).collect()]
        assert [row["low_workers"], row["medium_workers"], row["high_workers"]] == [risks.count(k) for k in range(3)]
        latest = latest_n(history, 4 * length)
        many = {r["worker_id"] for r in latest.groupBy("worker_id").count().where(F.col("count") >= max(5, length // 4)).collect()}
        points = grid_ranges(latest, config=cfg).where(F.col("grid_points") >= length).select("worker_id").distinct().collect()
        assert row["forecast_workers"] == len(many & {r["worker_id"] for r in points})
    assert settings_trial(sent.where("false"), settings).first()["readings"] == 0


def test_an_ingest_parses_uploads_once(spark, tmp_path, monkeypatch):
    """These bodies are made up for the test; two of them can't be ingested."""
    from myoflow import jobs
    calls, parse = [], ing.parse_uploads
    monkeypatch.setattr(ing, "parse_uploads", lambda df: calls.append(1) or parse(df))
    uploads(spark, ['[{"mvc": 25}, {"mvc": 100}]', "[]", None, '{"mvc": 3, "ts": 1e15}']).write.parquet(str(tmp_path / "uploads.parquet"))
    for name in ("readings", "legacy_readings"):
        readings(spark, [("a", 0, 1.0)]).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r["batch_id"]: (r["accepted"], r["reason"], r["inserted"]) for r in jobs.ingest_uploads_job(spark, str(tmp_path)).collect()}
    assert found == {1: (True, None, 2), 2: (False, "empty", 0), 3: (False, "null", 0), 4: (True, None, 0)}
    assert len(calls) == 1


def test_record_code_is_short_enough_to_compile(spark, capsys):
    """The JVM leaves methods of more than 8000 bytes to its slow interpreter."""
    summary = ing.with_upload_summary(ing.parse_uploads(uploads(spark, ['{"mvc": 25}'])))
    ing.resolve_elements(ing.explode_elements(summary, ("reason", "inserted", "payload"))).select(
        "batch_id", "received_at", "reason", "inserted", "scale", "payload", "pos", "seq", "rejected",
        "worker_id", "timestamp", "percent_mvc", "ts", "rms", "type").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
