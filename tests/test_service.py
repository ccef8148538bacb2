"""The shared store and its answers against an event-by-event replay."""

import datetime as dt
import json
import random
import uuid

import pytest

from myoflow.config import EngineConfig
from myoflow.model.risk_model import rule_scorer
from myoflow.operators.features import fatigue_features
from myoflow.operators.history import latest_n, worker_history
from myoflow.plans import service
from tests.builders import T0, readings, series

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def events(spark):
    """Made-up traffic of three workers: late rows, deletes in between, equal times of arrival."""
    rng = random.Random(8)
    uploads, strict, clears, requests = [], [], [], []
    for i in range(60):
        at, kind = T0 + MINUTE * (10 + i // 2), rng.choice("uuussrrrc" if i > 5 else "u")
        worker = rng.choice(["a", "b", "user001"])
        if kind == "u":
            elements = [{"worker_id": worker, "percent_mvc": rng.randrange(30, 99), "timestamp": (T0 + MINUTE * rng.randrange(40)).isoformat(),
                         "type": rng.choice(["emg", "heartbeat", None])} for _ in range(rng.randrange(1, 5))]
            uploads.append((i, at, rng.choice([json.dumps(elements)] * 9 + ["[", None])))
        elif kind == "s":
            strict.append((i, at, rng.choice([10.0, 95.0, 130.0]), rng.choice([None, "", "junk", (T0 + MINUTE * rng.randrange(40)).isoformat()])))
        elif kind == "c":
            clears.append((i, at, f" {worker}\t"))
        else:
            requests.append((i, at, rng.choice([worker, "nobody", ""])))
    requests += [(100 + k, T0 + MINUTE * 999, w) for k, w in enumerate(["a", "b", "user001", "c"])]
    frame = lambda rows, ddl: spark.createDataFrame(rows, ddl)
    stored = readings(spark, series("a", [50, 90, 40], start=1) + series("c", [80, 30]))
    return (stored, frame(uploads, "batch_id long, received_at timestamp, payload string"),
            frame(strict, "id long, received_at timestamp, percent_mvc double, timestamp string"),
            frame(clears, "request_id long, requested_at timestamp, worker_id string"),
            frame(requests, "request_id long, requested_at timestamp, worker_id string"))


def replay(stored, uploads, strict, clears, requests, arrived):
    """Rows that each request sees, in the order of arrival."""
    by_request = {}
    for r in arrived.collect():
        by_request.setdefault((r["kind"], r["number"]), []).append(r)
    log = [(r[1], 0, r[0], None) for r in uploads.collect()] + [(r[1], 1, r[0], None) for r in strict.collect()]
    log += [(r[1], k, r[0], (r[2].strip() if r[2] else "user001")) for k, t in ((2, clears), (3, requests)) for r in t.collect()]
    now, seen = [(r["worker_id"], r["timestamp"], r["percent_mvc"], r["type"]) for r in stored.orderBy("id").collect()], {}
    for _, kind, number, worker in sorted(log, key=lambda e: e[:3]):
        if kind < 2:
            now += [(r["worker_id"], r["timestamp"], r["percent_mvc"], r["type"])
                    for r in sorted(by_request.get((kind, number), []), key=lambda r: r["pos"] or 0)]
        elif kind == 2:
            now = [r for r in now if r[0] != worker]
        else:
            seen[number] = worker, [r for r in now if r[0] == worker]
    return seen, now


def test_answers_equal_a_replay(spark, events):
    stored, uploads, strict, clears, requests = events
    cfg = EngineConfig(status_rows=4)
    arrived = service.arrivals(uploads, strict).cache()
    got = {r["request_id"]: r for r in service.answer_status_requests(requests, stored, arrived, clears, rule_scorer, cfg).collect()}
    seen, _ = replay(*events, arrived)
    assert got.keys() == seen.keys() and any(len(rows) > 4 for _, rows in seen.values())
    rows = [(i, str(number), t, v, None, None, k) for number, (_, held) in seen.items() for i, (_, t, v, k) in enumerate(held)]
    latest = latest_n(worker_history(spark.createDataFrame(rows, stored.schema), extra=("rms",)), 4).cache()
    last = {int(r["worker_id"]): r for r in latest.where("rank = 1").collect()}
    features = {int(r["worker_id"]): r for r in rule_scorer(fatigue_features(latest, config=cfg)).collect()}
    for number, (worker, _) in seen.items():
        row, want = got[number], features.get(number)
        assert row["worker_id"] == worker
        assert row["status"] == ("ok" if want else "資料不足" if number in last else "無資料")
        assert (row["last_timestamp"], row["last_percent_mvc"]) == ((last[number]["event_time"], last[number]["percent_mvc"]) if number in last else (None, None))
        assert row["risk_level"] == (want["risk_class"] + 1 if want else 1)
        for c in ("total_change", "change_rate"):
            assert row[c] is None if want is None else abs(row[c] - want[c]) < 1e-9
