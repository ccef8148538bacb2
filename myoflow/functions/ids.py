"""Resolution of worker ids typed by users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from myoflow.functions.values import strip_whitespace


def resolve_requested_id(text: Column, default_worker: str) -> Column:
    """Empty text means the default worker; other text is stripped at both ends,
    so blank text becomes '' and matches no worker. Matching stays case-sensitive."""
    return F.when(text == "", F.lit(default_worker)).otherwise(strip_whitespace(text))
