"""Risk classes: the threshold rule and the public decoding of a class."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myoflow.config import RISK_COLORS, RISK_LABELS, RISK_LEVELS

# Thresholds of the rule the risk model is trained on: total_change is
# compared inclusively, change_rate strictly.
HIGH_DROP, HIGH_RATE = 40.0, 2.0
MEDIUM_DROP, MEDIUM_RATE = 20.0, 1.2
HIGH = 2


def rule_class(total_change: Column | str = "total_change",
               change_rate: Column | str = "change_rate") -> Column:
    """0 (low), 1 (medium) or 2 (high) by the drop from the peak and the slope."""
    tc = F.col(total_change) if isinstance(total_change, str) else total_change
    cr = F.col(change_rate) if isinstance(change_rate, str) else change_rate
    return (F.when((tc >= HIGH_DROP) | (cr > HIGH_RATE), 2)
            .when((tc >= MEDIUM_DROP) | (cr > MEDIUM_RATE), 1)
            .otherwise(0).cast("int"))


def rule_classes(total_change: np.ndarray, change_rate: np.ndarray) -> np.ndarray:
    """As :func:`rule_class`, for arrays."""
    drop, rate = np.asarray(total_change), np.asarray(change_rate)
    return np.select([(drop >= HIGH_DROP) | (rate > HIGH_RATE), (drop >= MEDIUM_DROP) | (rate > MEDIUM_RATE)], [HIGH, 1], 0)


def rule_labels(features: DataFrame) -> DataFrame:
    """Add ``risk_class`` by the threshold rule to any feature table."""
    return features.withColumn("risk_class", rule_class())


def _pick(values, cls: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), cls + 1)


def decode_risk(df: DataFrame, class_col: str = "risk_class") -> DataFrame:
    """Add ``risk_label``, ``risk_level`` and ``risk_color`` for a class 0..2."""
    cls = F.col(class_col)
    return (df.withColumn("risk_label", _pick(RISK_LABELS, cls))
            .withColumn("risk_level", _pick(RISK_LEVELS, cls).cast("int"))
            .withColumn("risk_color", _pick(RISK_COLORS, cls)))


def _rule_query(select: str) -> str:
    from myoflow.operators.features import FEATURES_SQL, WINDOW_SQL
    from myoflow.operators.history import HISTORY_SQL, LATEST_SQL
    return ("WITH " + ",".join([HISTORY_SQL, LATEST_SQL.format(n=120), WINDOW_SQL, FEATURES_SQL]) + """,
classed AS (
  SELECT *, CAST(CASE WHEN total_change >= 40 OR change_rate > 2 THEN 2
                      WHEN total_change >= 20 OR change_rate > 1.2 THEN 1 ELSE 0 END AS INTEGER) AS risk_class
  FROM features
)""" + select)


# Reference SQL (DuckDB): rule class, and its public decoding, per worker.
RULE_LABELS_SQL = _rule_query("\nSELECT worker_id, risk_class FROM classed")
DECODE_RISK_SQL = _rule_query("""
SELECT worker_id, risk_class, ['低度','中度','高度'][risk_class + 1] AS risk_label,
       CAST(risk_class + 1 AS INTEGER) AS risk_level,
       ['#22C55E','#F59E0B','#EF4444'][risk_class + 1] AS risk_color
FROM classed""")
