"""Evidence of alerts, early warnings, drift and upload quality against plain restatements on small rows."""

import datetime as dt
import json
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from myoflow.model.early_warning import model_drift, train_early_warning, warning_samples
from myoflow.operators.features import fatigue_features
from myoflow.operators.history import latest_n, worker_history
from myoflow.operators.risk import HIGH, rule_class
from myoflow.plans.evidence import alert_evidence
from myoflow.plans.timeline import risk_asof_timeline
from myoflow.plans.upload_quality import upload_quality
from myoflow.session import sub_dir
from tests.builders import T0, readings, series


def classes(spark, sets):
    """Rule class of each named set of readings rows; sets of fewer than two have none."""
    rows = [(i, name, r["timestamp"], r["percent_mvc"], None, None, "mvc") for name, s in sets.items() for i, r in enumerate(s, 1)]
    table = spark.createDataFrame(rows, "id long, worker_id string, timestamp string, percent_mvc double, ts double, rms double, type string")
    features = fatigue_features(latest_n(worker_history(table), 120))
    return {r["worker_id"]: r["c"] for r in features.select("worker_id", rule_class().alias("c")).collect()}


def test_evidence_names_the_measurements_an_alert_rests_on(spark):
    rng = random.Random(4)
    rows = series("spike", [80, 41, 40, 39]) + series("calm", [50, 49, 51]) + series("pair", [90, 20]) + [("one", 0, 99), ("beat", 0, 9, "heartbeat")]
    rows += series("twice", [80, 80, 41, 40], step_minutes=0) + [("again", 0, 80), ("again", 0, 80), ("again", 1, 41), ("again", 2, 39)]
    rows += [("long", i, 70 - i / 5) for i in range(150)] + [(f"w{i % 6}", rng.randrange(40), rng.choice([20, 40, 55, 61, 80])) for i in range(60)]
    stored = readings(spark, rows)
    latest = defaultdict(list)
    for r in stored.where("type = 'mvc'").orderBy("timestamp", "id").collect():
        latest[r["worker_id"]].append(r)
    latest = {w: rows[-120:] for w, rows in latest.items()}
    same = lambda r: (r["timestamp"], r["percent_mvc"])
    sets = {w: s for w, s in latest.items()} | {
        f"{w}/{m}": [r for r in s if same(r) != m] for w, s in latest.items() for m in set(map(same, s))}
    by_rule = classes(spark, sets)
    expected = {}
    for w, s in latest.items():
        if by_rule.get(w):
            without = {m: by_rule.get(f"{w}/{m}", 0) for m in set(map(same, s))}
            expected[w] = (by_rule[w], sorted(r["id"] for r in s if without[same(r)] < by_rule[w]), min(by_rule[w], *without.values()))
    got = {r["worker_id"]: (r["risk_class"], r["decisive_ids"], r["class_without"]) for r in alert_evidence(stored).collect()}
    assert got == expected and got["spike"] == (2, [1], 0) and "calm" not in got


def test_samples_say_what_happened_half_an_hour_later(spark):
    rng = random.Random(5)
    rows = [(f"w{i % 5}", rng.uniform(0, 1500), rng.uniform(30, 95)) for i in range(400)] + [("edge", 59, 60), ("edge", 59.5, 61), ("edge", 60, 10), ("edge", 90, 60)]
    stored = readings(spark, rows)
    history = defaultdict(list)
    for r in stored.orderBy("timestamp", "id").collect():
        history[r["worker_id"]].append(r)
    asked, sets = [], {}
    for r in risk_asof_timeline(stored).where(F.col("risk_class") < HIGH).withColumn("s", F.col("hour_end").cast("long")).collect():
        at = lambda minutes: dt.datetime.fromtimestamp(r["s"] + 60 * minutes, dt.timezone.utc)
        own = [(dt.datetime.fromisoformat(x["timestamp"]), x) for x in history[r["worker_id"]]]
        if any(at(0) <= t < at(30) for t, _ in own):
            asked.append((r["worker_id"], r["s"], r["risk_class"]))
            sets[f"{r['worker_id']}/{r['s']}"] = [x for t, x in own if t < at(30)]
    later = classes(spark, sets)
    expected = {(w, s, c, later[f"{w}/{s}"] == HIGH) for w, s, c in asked}
    got = warning_samples(stored).select("worker_id", F.col("hour_end").cast("long"), "risk_class", "turned_high").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 20


def test_warnings_rank_better_than_the_class_now(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.1/readings.parquet")
    tested = train_early_warning(stored, sub_dir(spark, "warning-test")).toPandas()
    assert tested["warning"].between(0, 1).all() and not tested["hour_end"].isna().any()
    turned, other = tested[tested["turned_high"]], tested[~tested["turned_high"]]
    assert min(len(turned), len(other)) >= 50

    def ranked(column):
        a, b = turned[column].to_numpy()[:, None], other[column].to_numpy()
        return ((a > b) + (a == b) / 2).mean()
    assert ranked("warning") > ranked("risk_class")


def test_warnings_without_earlier_hours(spark):
    few = readings(spark, series("w", [60, 61, 59, 60], step_minutes=25))
    assert {r["warning"] for r in train_early_warning(few, sub_dir(spark, "warning-few")).collect()} <= {0.5}
    assert train_early_warning(few.limit(0), sub_dir(spark, "warning-none")).count() == 0


def test_drift_counts_states_outside_the_ranges(spark):
    stored = readings(spark, series("a", [80 - i / 3 for i in range(200)], 10) + series("b", [30 + i % 9 for i in range(90)], 17, start=900))
    ranges = spark.createDataFrame([(1, "current_mvc", 32.0, 60.0), (2, "total_change", 0.0, 20.0)], "feature_id long, feature string, lo double, hi double")
    never_high = lambda features: features.withColumn("risk_class", F.lit(0))
    got = {(str(r["day"]), r["feature"]): tuple(r)[2:] for r in model_drift(stored, ranges, never_high).collect()}
    expected = defaultdict(lambda: [0] * 5)
    for r in risk_asof_timeline(stored).withColumn("day", F.to_date(F.col("hour_end") - F.expr("INTERVAL 1 HOUR"))).collect():
        for _, name, lo, hi in ranges.collect():
            n = expected[str(r["day"]), name]
            outside, error = not lo <= r[name] < hi, r["risk_class"] != 0
            for i, counts in enumerate((True, r[name] < lo, r[name] >= hi, outside and error, not outside and error)):
                n[i] += counts
    assert got == {k: tuple(v) for k, v in expected.items()} and any(v[3] for v in got.values())


def test_upload_quality_equals_a_plain_count(spark):
    """Made-up uploads: late, repeated, hurried and partly unreadable ones."""
    rng = random.Random(6)
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    sent, uploads, received = {}, [], 0.0
    for batch in range(150):
        received += rng.choice([0.0, 0.4, 0.999999, 1.0, 30.0])
        if batch % 7 == 3:
            sent[batch] = sent[batch - 2]
        else:
            sent[batch] = [{"worker_id": rng.choice("abc"), **rng.choice([{"mvc": 50}, {"mvc": "?"}, {}]),
                            **rng.choice([{"timestamp": at(received - rng.choice([2, 5, 60.5, -3])).isoformat()}, {"timestamp": "soon"}, {"ts": 5}, {}])}
                           for _ in range(rng.randrange(1, 4))]
        uploads.append((batch, at(received), json.dumps(sent[batch])))
    uploads += [(900, at(5), "{"), (901, at(5), None)]
    expected, last, seen = defaultdict(lambda: defaultdict(int)), {}, set()
    delays = defaultdict(list)
    for batch, when, payload in uploads[:-2]:
        for worker in {e["worker_id"] for e in sent[batch]}:
            n = expected[worker]
            n["uploads"] += 1
            n["resent"] += payload in seen
            n["rushed"] += worker in last and when - last[worker] < dt.timedelta(seconds=1)
            last[worker] = when
        seen.add(payload)
        for e in sent[batch]:
            n = expected[e["worker_id"]]
            n["readings"] += 1
            n["missing_measures"] += e.get("mvc") != 50
            if e.get("timestamp", "soon") == "soon":
                n["bad_times"] += 1
            else:
                delays[e["worker_id"]].append((when - dt.datetime.fromisoformat(e["timestamp"])).total_seconds())
    table = spark.createDataFrame(uploads, "batch_id long, received_at timestamp, payload string")
    got = upload_quality(table).collect()
    assert len(got) == 3
    for r in got:
        assert r["median_delay_s"] == pytest.approx(median(delays[r["worker_id"]]), abs=2e-6)
        assert {k: r[k] for k in ("uploads", "readings", "missing_measures", "bad_times", "resent", "rushed")} == {
            k: expected[r["worker_id"]][k] for k in ("uploads", "readings", "missing_measures", "bad_times", "resent", "rushed")}
