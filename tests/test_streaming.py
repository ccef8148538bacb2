"""Streams equal the batch results, across micro-batch splits and restarts."""

import uuid

from pyspark.sql import functions as F

from myoflow.model.risk_model import load_or_train_model
from myoflow.operators.ingest import normalize_readings
from myoflow.plans.current_risk import current_features
from myoflow.session import sub_dir
from myoflow.sources import read_table
from myoflow.sources.tables import SCHEMAS
from myoflow.streaming.risk_stream import latest_risk, start_risk_stream
from tests.builders import readings, series


def scratch(spark, name):
    return sub_dir(spark, "test-streams", f"{name}-{uuid.uuid4().hex[:8]}")


def write_parts(df, folder, parts, first=0):
    for i, part in enumerate(parts, start=first):
        df.where(part).coalesce(1).write.mode("overwrite").parquet(f"{folder}/p{i}")


def test_stream_risk_equals_batch_with_late_rows_and_restart(spark, data_root):
    model, _ = load_or_train_model(spark, read_table(spark, f"{data_root}/sf0.001", "feature_ranges"), None)
    full = readings(spark, series("a", [50 + (i % 5) for i in range(150)], step_minutes=0.5)
                    + series("b", [80 - i for i in range(30)])
                    + [("c", 0, 10)])
    source, ckpt, results = scratch(spark, "src"), scratch(spark, "ckpt"), scratch(spark, "results")
    # Newest rows first, oldest rows last: the late rows arrive after a full buffer.
    write_parts(full, source, [F.col("id") > 100, (F.col("id") > 40) & (F.col("id") <= 100)])

    def run():
        stream = (spark.readStream.schema(SCHEMAS["readings"]).option("maxFilesPerTrigger", 1)
                  .parquet(source + "/*"))
        start_risk_stream(spark, stream, model, results, ckpt).awaitTermination()

    run()
    write_parts(full, source, [F.col("id") <= 40], first=2)
    run()
    got = latest_risk(spark, results).toPandas().set_index("worker_id").sort_index()
    expected = current_features(full).toPandas().set_index("worker_id").sort_index()
    assert list(got.index) == ["a", "b"]
    for c in expected.columns:
        assert ((got[c] - expected[c]).abs() < 1e-9).all(), c


def test_delete_marker_clears_stream_state(spark, data_root):
    model, _ = load_or_train_model(spark, read_table(spark, f"{data_root}/sf0.001", "feature_ranges"), None)
    data = readings(spark, series("a", [50, 51, 52]) + series("b", [40, 41]))
    source, deletes, ckpt, results = (scratch(spark, n) for n in ("src", "del", "ckpt", "results"))
    data.coalesce(1).write.parquet(source + "/p0")
    spark.createDataFrame([], "worker_id string").write.parquet(deletes + "/p0")

    def run():
        stream = spark.readStream.schema(SCHEMAS["readings"]).parquet(source + "/*")
        dels = spark.readStream.schema("worker_id string").parquet(deletes + "/*")
        start_risk_stream(spark, stream, model, results, ckpt, deletes=dels).awaitTermination()

    run()
    assert sorted(latest_risk(spark, results).toPandas().worker_id) == ["a", "b"]
    spark.createDataFrame([("a",)], "worker_id string").write.parquet(deletes + "/p1")
    run()
    assert sorted(latest_risk(spark, results).toPandas().worker_id) == ["b"]
