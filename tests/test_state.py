"""Stored rows, quarantines and stream state across failures and reruns."""

import numpy as np
import pandas as pd
import pytest
from myoflow.config import DEFAULT_CONFIG
from myoflow.operators.inference import linear_trend_predictor, model_forecast, scale_sequence
from myoflow.streaming.risk_stream import _buffer_update


class State:
    exists = False

    def remove(self):
        self.removed = True


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 0, 2), (1, 2, 0)])
def test_delete_counts_in_whichever_chunk_it_comes(order):
    rows = lambda op, n: pd.DataFrame({"op": op, "id": np.arange(n), "micros": np.arange(n), "percent_mvc": 1.0})
    chunks, state = [rows("delete", 1), rows("upsert", 5), rows("upsert", 2)], State()
    found = list(_buffer_update(3)(("a",), iter([chunks[i] for i in order]), state))
    assert state.removed and [f["deleted"].tolist() for f in found] == [[True]]


def test_sequences_are_scaled_and_forecast(spark):
    length, horizon = DEFAULT_CONFIG.history_length, DEFAULT_CONFIG.forecast_horizon
    history = [float(i) for i in range(length)]
    sequences = spark.createDataFrame([("a", history)], "worker_id string, history array<double>")
    scalers = spark.createDataFrame([(1, 0.0, 1.0), (2, 10.0, 4.0)], "scaler_id long, offset double, scale double")
    scaled = scale_sequence(sequences, scalers)
    assert {r["scaler_id"]: r["scaled"] for r in scaled.collect()} == {1: history, 2: [(x - 10) / 4 for x in history]}
    for row in model_forecast(scaled, linear_trend_predictor(horizon)).collect():
        assert row["forecast"] == pytest.approx([float(length + i) for i in range(horizon)])
