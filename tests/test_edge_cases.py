"""Rare inputs of ingest, grids and streams, with their exact results."""

import json

import pytest
from pyspark.sql import functions as F

from myoflow import jobs
from myoflow.functions import parse_iso_instant
from myoflow.operators.ingest import parse_uploads, with_upload_summary
from myoflow.operators.timeseries import resample_ffill
from tests.test_ingest import elements, uploads


def test_text_after_a_value_is_malformed(spark):
    payloads = ['{"a":1} x', '{"a":1}{"b":2}', '[{"a":1}],', '{"a":1},{"b":2}', ' {"a":1} ', '[{"a":1}]', "null", ""]
    reasons = [r["reason"] for r in parse_uploads(uploads(spark, payloads)).orderBy("batch_id").collect()]
    assert reasons == ["malformed"] * 4 + [None, None, "not_object", "malformed"]


def test_decimal_worker_ids_have_no_exponent(spark):
    ids = ["12345678.0", "1e-4", "0.00012345678901234567", "7.50", "123456789.25", "-1.5e8"]
    got = elements(spark, ["[" + ",".join(f'{{"worker_id":{i}}}' for i in ids) + "]"])
    assert list(got["worker_id"]) == ["12345678.0", "0.0001", "0.00012345678901234567", "7.5", "123456789.25", "-150000000.0"]


def test_iso_time_past_the_last_year_is_rejected(spark):
    payload = json.dumps([{"timestamp": "9999-12-31T23:00:00-05:00"}, {"timestamp": "9999-12-31T23:00:00+00:00"}])
    assert with_upload_summary(parse_uploads(uploads(spark, [payload]))).first()["inserted"] == 1


def test_gap_of_decades_is_filled(spark):
    ranges = spark.createDataFrame([("a", 0, 20_000_000, 5.0), ("b", 3, 3, 6.0)], "worker_id string, lo long, hi long, percent_mvc double")
    got = resample_ffill(ranges).groupBy("worker_id").agg(F.count("*").alias("n"), F.countDistinct("grid_time").alias("d"))
    assert {tuple(r) for r in got.collect()} == {("a", 20_000_001, 20_000_001), ("b", 1, 1)}


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_of_any_number_of_files(spark, data_root, tmp_path, files):
    for name in ("uploads", "readings", "legacy_readings"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(files).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = jobs.normalize_readings_job(spark, str(tmp_path)).count()
    assert expected > 0 and jobs.stream_ingest_job(spark, str(tmp_path)).count() == expected


def test_time_text_is_read_a_few_times_only(spark):
    texts = ["2025-10-01", "2025-10-01T00:00", "2025-10-01 08:00+08:00", "2025-10-01T00:00:00.0", "2025-10-01T00:00:00Z", "2025", "2025-02-30"]
    times = spark.createDataFrame([(t,) for t in texts], "sent string").select(F.unix_seconds(parse_iso_instant(F.col("sent"))).alias("t"))
    assert [r["t"] for r in times.collect()] == [1_759_276_800] * 5 + [None] * 2
    assert times._jdf.queryExecution().optimizedPlan().toString().count("sent#") < 10


def test_late_time_behind_escapes_is_rejected(spark):
    payloads = [r'[{"timestamp":"\u00399' + '99-12-31T23:00:00-05:00"},{}]', '[{"ts":1e12},{}]', '[{"ts":1000000000000},{}]', '[{"ts":1},{}]']
    assert [r["inserted"] for r in with_upload_summary(parse_uploads(uploads(spark, payloads))).orderBy("batch_id").collect()] == [1, 1, 1, 2]
