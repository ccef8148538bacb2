"""Dense, ordered ids without a single-partition window.

A global ``row_number()`` funnels every row through one task. Instead, rows
are range-partitioned by the order key, each partition sums its own weights,
and the (few) partition totals give each partition's starting offset. The
range-partitioned rows are written to the shared work folder first, so
partition ids stay fixed if a task is retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.session import materialize


def running_offsets(df: DataFrame, order: Sequence[str], weight: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``offset``: the sum of ``weight`` over all rows before each row in
    ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()),
                         "ranged")
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    # One row per partition: small by construction, so it is broadcast.
    totals = (ranged.groupBy("_part").agg(F.sum(weight).alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(
                  Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("_part", "_start"))
    return (local.join(F.broadcast(totals), "_part")
            .withColumn("offset", (F.col("_start") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_start"))
