"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("readings", "legacy_readings", "uploads", "strict_uploads", "worker_requests",
          "clear_requests", "scaler_params", "feature_ranges", "sequence_model", "service_settings")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def duck_tables(**tables: pd.DataFrame) -> duckdb.DuckDBPyConnection:
    """DuckDB with the given frames as tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, frame in tables.items():
        con.register(name, frame)
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        return None if pd.isna(v) else v.tz_localize(None).value if v.tzinfo else v.value
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else int(v.astype("datetime64[ns]").astype("int64"))
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        return int(pd.Timestamp(v).tz_localize(None).value) if getattr(v, "tzinfo", None) else int(pd.Timestamp(v).value)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def mismatches(got: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> list[str]:
    """Differences between two results, matched on ``keys``; empty when equal."""
    problems = []
    if sorted(got.columns) != sorted(expected.columns):
        return [f"columns {sorted(got.columns)} != {sorted(expected.columns)}"]
    if len(got) != len(expected):
        problems.append(f"rows {len(got)} != {len(expected)}")
    g = {tuple(_norm(r[k]) for k in keys): r for _, r in got.iterrows()}
    e = {tuple(_norm(r[k]) for k in keys): r for _, r in expected.iterrows()}
    for k in set(g) ^ set(e):
        problems.append(f"key {k} only in {'spark' if k in g else 'sql'}")
        if len(problems) > 10:
            return problems
    for k in set(g) & set(e):
        for c in got.columns:
            a, b = _norm(g[k][c]), _norm(e[k][c])
            if not _close(a, b, tol):
                problems.append(f"{k} {c}: spark={a!r} sql={b!r}")
                if len(problems) > 10:
                    return problems
    return problems
