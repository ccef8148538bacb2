"""Which single measurements an alert rests on, to tell fatigue from a faulty sensor."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from myoflow.config import DEFAULT_CONFIG, EngineConfig
from myoflow.operators.history import latest_n, worker_history
from myoflow.operators.positions import dealt_out
from myoflow.operators.risk import rule_classes
from myoflow.operators.trailing import gathered_features, micros_of
from myoflow.session import materialize

_EVIDENCE = "worker_id string, risk_class int, total_change double, change_rate double, decisive_ids array<long>, class_without int"


def _judge(values: np.ndarray, micros: np.ndarray, rows: np.ndarray, config: EngineConfig) -> tuple[pd.DataFrame, np.ndarray]:
    """Features and rule class of each line of ``rows``. A single row is too little for a risk."""
    found = gathered_features(values, micros, rows, config)
    return found, np.where((rows >= 0).sum(axis=1) >= 2, rule_classes(found["total_change"], found["change_rate"]), 0)


def without_each(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """A line for each group, with all other rows in their order, moved to the right; -1 fills the left."""
    taken = group == np.arange(group.max() + 1)[:, None]
    order = np.argsort(~taken, axis=1, kind="stable")
    return np.where(np.take_along_axis(taken, order, axis=1), -1, rows[order])


def alert_evidence(readings: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Workers now at medium or high risk by the rule, with the readings each alert hangs on.

    One measurement at a time is taken away, with all rows that repeat its time and
    value; no older one takes its place. ``decisive_ids`` are the rows of those without
    which the risk is lower, and ``class_without`` is the lowest risk so reached.
    """
    def judge(frame: pd.DataFrame) -> pd.DataFrame:
        worker, names = pd.factorize(frame["worker_id"])
        order = np.lexsort([-frame["rank"].to_numpy(), worker])
        values, micros, ids = (c[order] for c in (frame["percent_mvc"].to_numpy(), micros_of(frame["event_time"]), frame["id"].to_numpy()))
        ends = np.cumsum(np.bincount(worker))
        starts = np.concatenate([[0], ends[:-1]])
        newest = ends[:, None] + np.arange(-config.status_rows, 0)
        features, risk = _judge(values, micros, np.where(newest >= starts[:, None], newest, -1), config)
        out = []
        for i in np.flatnonzero(risk):
            rows = np.arange(starts[i], ends[i])
            # Adding 0.0 makes both zeros equal.
            measured = np.column_stack([micros[rows], (values[rows] + 0.0).view(np.int64)])
            group = np.unique(measured, axis=0, return_inverse=True)[1].ravel()
            _, left = _judge(values, micros, without_each(rows, group), config)
            decisive = np.sort(ids[rows[(left < risk[i])[group]]])
            out.append((names[i], risk[i], features["total_change"][i], features["change_rate"][i], decisive, min(risk[i], left.min())))
        return pd.DataFrame(out, columns=["worker_id", "risk_class", "total_change", "change_rate", "decisive_ids", "class_without"])

    latest = materialize(latest_n(worker_history(readings, config), config.status_rows), "latest")
    return dealt_out(latest, ["worker_id"], latest.count()).applyInPandas(judge, _EVIDENCE)
