"""Physical plans stay Spark-native: no Python in the hot path, one shuffle
for the features, and the per-worker limit applied before the shuffle."""

from myoflow.plans.current_risk import current_features
from myoflow.sources import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan(spark, data_root):
    readings = read_table(spark, f"{data_root}/sf0.001", "readings")
    plan = plan_of(current_features(readings))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns_and_pushes_the_heartbeat_filter(spark, data_root):
    readings = read_table(spark, f"{data_root}/sf0.001", "readings")
    plan = plan_of(current_features(readings))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "rms" not in scan.split("ReadSchema")[1] and "ts:" not in scan.split("ReadSchema")[1]
    assert "PushedFilters" in scan


def test_report_plans_stay_in_the_jvm(spark, data_root):
    from myoflow.model.risk_model import rule_scorer
    from myoflow.plans import reports
    base = f"{data_root}/sf0.001"
    readings = read_table(spark, base, "readings")
    ids = reports.requested_ids(read_table(spark, base, "worker_requests"))
    for df in (reports.status_report(readings, ids, rule_scorer),
               reports.forecast_report(readings, ids, rule_scorer)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    latest_plan = plan_of(reports.latest_n(reports._history_of(readings, ids, reports.DEFAULT_CONFIG), 120))
    assert "WindowGroupLimit" in latest_plan
