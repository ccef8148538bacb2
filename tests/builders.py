"""Small readings tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

READINGS_DDL = ("id BIGINT, worker_id STRING, timestamp STRING, percent_mvc DOUBLE, "
                "ts DOUBLE, rms DOUBLE, type STRING")
T0 = dt.datetime(2025, 10, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def iso(minutes: float = 0.0, seconds: float = 0.0) -> str:
    t = T0 + dt.timedelta(minutes=minutes, seconds=seconds)
    return t.isoformat()


def readings(spark, rows):
    """rows: (worker_id, minutes, value) or (worker_id, minutes, value, type[, rms]); ids in order."""
    out = []
    for i, r in enumerate(rows, start=1):
        worker, minutes, value = r[:3]
        kind = r[3] if len(r) > 3 else "mvc"
        rms = r[4] if len(r) > 4 else None
        stamp = minutes if isinstance(minutes, str) else iso(minutes)
        out.append((i, worker, stamp, float(value), None, rms, kind))
    return spark.createDataFrame(out, READINGS_DDL)


def series(worker: str, values, step_minutes: float = 1.0, start: float = 0.0):
    return [(worker, start + i * step_minutes, v) for i, v in enumerate(values)]
