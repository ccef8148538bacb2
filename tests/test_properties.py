"""Property tests: coercion rules against plain-Python statements of the same rules."""

import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from myoflow.functions import json_number, parse_iso_instant

NUMBER_TEXT = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", re.ASCII)
ISO_TEXT = re.compile(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?")


def expected_number(value):
    if isinstance(value, bool):
        return float(value)
    if isinstance(value, (int, float)):
        return float(value) if math.isfinite(value) else None
    if isinstance(value, str) and NUMBER_TEXT.fullmatch(value):
        x = float(value)
        return x if math.isfinite(x) else None
    return None


def expected_instant(text):
    if not ISO_TEXT.fullmatch(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


digits = st.text("0123456789", min_size=1, max_size=4)
numeric_text = st.builds(lambda s, a, p, b, e, w1, w2: f"{w1}{s}{a}{p}{b}{e}{w2}",
                         st.sampled_from(["", "+", "-"]), digits, st.sampled_from(["", "."]),
                         st.sampled_from(["", "5", "25"]), st.sampled_from(["", "e3", "E-2", "e+1"]),
                         st.sampled_from(["", " ", "\t"]), st.sampled_from(["", " ", "\n"]))
junk_text = st.sampled_from(["x", "NaN", "nan", "inf", "-Infinity", "1_0", "5d", "0x10", "", " ", "1e",
                             ".", "+", "1.2.3", "١٢", "1e999"])
values = st.one_of(numeric_text, junk_text, st.integers(-10**6, 10**6),
                   st.floats(allow_nan=False, allow_infinity=False, width=32), st.booleans(), st.none())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(values, min_size=20, max_size=60))
def test_json_number_follows_the_rule(spark, batch):
    docs = [(i, json.dumps({"v": v})) for i, v in enumerate(batch)]
    df = spark.createDataFrame(docs, "i int, doc string").withColumn("_j", F.expr("parse_json(doc)"))
    got = {r.i: r.n for r in df.select("i", json_number(F.col("_j"), "$.v").alias("n")).collect()}
    for i, v in enumerate(batch):
        want = expected_number(v)
        assert (got[i] is None) == (want is None), (v, got[i])
        if want is not None:
            assert math.isclose(got[i], want, rel_tol=1e-12), (v, got[i])


dates = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2090, 12, 31))
iso_text = st.builds(
    lambda d, sep, h, m, s, frac, zone, form: (
        d.isoformat() if form == 0 else f"{d.isoformat()}{sep}{h:02d}:{m:02d}" + (
            "" if form == 1 else f":{s:02d}{frac}") + zone),
    dates, st.sampled_from(["T", " "]), st.integers(0, 23), st.integers(0, 59), st.integers(0, 59),
    st.sampled_from(["", ".5", ".123", ".123456"]), st.sampled_from(["", "Z", "+08:00", "-05:30", "+00:00"]),
    st.integers(0, 2))
bad_text = st.sampled_from(["N/A", "21/10/2025 09:31", "2025-13-45T99:00:00", "1761010260", "2025",
                            "2025-10-21T25:00:00", "2025-02-30", "now", "", "2025-10-21T01:31:00+0800"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(iso_text, bad_text), min_size=20, max_size=60))
def test_iso_parsing_follows_the_rule(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "i int, s string")
    got = {r.i: r.t for r in df.select("i", parse_iso_instant(F.col("s")).alias("t")).collect()}
    for i, text in enumerate(batch):
        want = expected_instant(text)
        assert got[i] == want, (text, got[i], want)
