"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myoflow.session import work_dir


def _stars(links: DataFrame) -> DataFrame:
    """One round: link every node's larger neighbours, then the node itself, to
    the smallest node around it. Components stay as they are and get flatter."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return (small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(least.select("a", F.col("m").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): ``component`` is the
    smallest node that can be reached.

    Each round is a few aggregations and joins on nodes; the links only ever
    shrink. Rounds end when nothing changes, which takes about the logarithm of
    the longest chain. Every round is written to the checkpoint folder, so the
    lineage stays short and a lost executor costs one round at most. Links of a
    node to itself and nulls are ignored.
    """
    work_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state, links = now, _stars(links).checkpoint()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
