"""Spreading narrow inputs over the cluster before CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it arrives in fewer
    partitions (a table stored as one large row group is read by one task).
    Inputs already split at least that finely are returned unchanged, so on
    big multi-file tables this adds no shuffle."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
