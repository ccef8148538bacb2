"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from myoflow.functions.times import epoch_seconds, parse_iso_instant, utc_hour
from myoflow.functions.values import (
    JsonValue, inline, json_given, json_number, json_text, json_truthy, probe, strip_whitespace,
)
from myoflow.functions.ids import resolve_requested_id

__all__ = [
    "epoch_seconds", "parse_iso_instant", "utc_hour",
    "JsonValue", "inline", "json_given", "json_number", "json_text", "json_truthy", "probe", "strip_whitespace",
    "resolve_requested_id",
]
