"""Current fatigue risk of every worker, by the threshold rule or a model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.operators.features import fatigue_features
from myoflow.operators.history import latest_n, worker_history
from myoflow.operators.risk import _rule_query, decode_risk, rule_labels


def current_features(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fatigue features of every worker from its newest ``status_rows`` readings."""
    latest = latest_n(worker_history(readings, config), config.status_rows)
    return fatigue_features(latest, ("worker_id",), config)


def rule_risk_now(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every worker's current features, rule class and public risk decoding."""
    return decode_risk(rule_labels(current_features(readings, config)))


# Reference SQL (DuckDB) for rule_risk_now.
RULE_RISK_NOW_SQL = _rule_query("""
SELECT worker_id, current_mvc, total_change, change_rate, avg_mvc, std_mvc, risk_class,
       ['低度','中度','高度'][risk_class + 1] AS risk_label, CAST(risk_class + 1 AS INTEGER) AS risk_level,
       ['#22C55E','#F59E0B','#EF4444'][risk_class + 1] AS risk_color
FROM classed""")
