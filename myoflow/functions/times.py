"""Time parsing and minute-grid arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 as stored and sent: a date, or a date and time joined by 'T' or a
# space, with optional seconds, fraction and a 'Z' or +hh:mm offset. A line may
# end after a time without an offset.
ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
               r"(\z|[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?($|(Z|[+-]\d{2}:\d{2})\z))")
# The same with seconds and an offset, as nearly all text has it.
COMPLETE_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text to an instant; null when the text is not ISO-8601.

    Zone-less text means UTC and a bare date means its midnight. The text is
    completed to date, time with seconds, and an explicit zone before the
    cast, so the result does not depend on the session time zone. Impossible
    dates give null. Each step reads the one before it once: Spark repeats an
    expression wherever it is read, and code that grows too long is not compiled.
    """
    return (F.when(text.rlike(COMPLETE_PATTERN), text)
            .when(text.rlike(ISO_PATTERN), _completed(text)).try_cast("timestamp"))


def _completed(text: Column) -> Column:
    with_time = F.regexp_replace(text, r"^(.{10})\z", "$1T00:00")
    with_seconds = F.regexp_replace(with_time, r"^(.{16})(?!:)", "$1:00")
    return F.regexp_replace(with_seconds, r"^(.{19}(\.\d+)?\s*)\z", "$1+00:00")


def epoch_seconds(ts: Column) -> Column:
    """Instant to fractional epoch seconds."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_start(ts: Column, minutes: int) -> Column:
    """Start of the ``minutes``-long stretch of UTC time holding ``ts``, whatever the session time zone."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(minutes * 60_000_000)))


def utc_hour(ts: Column) -> Column:
    return utc_start(ts, 60)
