"""Balanced shards of indivisible document groups by best-fit-decreasing packing.

Packing is done twice with the same routine. Spark deals the groups to tasks;
each task takes its groups from the largest to the smallest and packs them into
bundles of a fixed capacity, a small fraction of a shard. The bundles, whose
number depends on the wanted precision and not on the data, are then packed
into the shards. Groups larger than a bundle are bundles of their own.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from myoflow.llm.frames import read
from myoflow.session import materialize

SHARDS = 16
#: Bundles a shard holds at least: shards differ by about one bundle at most.
BUNDLES_PER_SHARD = 400
#: Tasks that make bundles, so that the bundles stay few however many groups there are.
BUNDLING_TASKS = 512
#: Share by which the fullest shard may exceed the mean before the others are packed anew.
EVEN = 1 / BUNDLES_PER_SHARD
_LEAF = 256


class OpenBins:
    """Bins ordered by remaining capacity, in a B-tree of two levels."""

    def __init__(self) -> None:
        self._leaves: list[list[tuple[int, int]]] = []
        self._tops: list[tuple[int, int]] = []

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (remaining, bin) of the fullest bin that ``size`` still fits in."""
        i = bisect_left(self._tops, (size, -1))
        if i == len(self._tops):
            return None
        leaf = self._leaves[i]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self._tops[i] = leaf[-1]
        else:
            del self._leaves[i], self._tops[i]
        return found

    def add(self, remaining: int, number: int) -> None:
        entry = (remaining, number)
        if not self._leaves:
            self._leaves, self._tops = [[entry]], [entry]
            return
        i = min(bisect_left(self._tops, entry), len(self._tops) - 1)
        leaf = self._leaves[i]
        insort(leaf, entry)
        if len(leaf) > _LEAF:
            self._leaves[i:i + 1] = leaf[:_LEAF // 2], leaf[_LEAF // 2:]
            self._tops[i:i + 1] = self._leaves[i][-1], leaf[-1]
        else:
            self._tops[i] = leaf[-1]


def best_fit(sizes: Iterator[int], capacity: int) -> Iterator[int]:
    """The bin of each item. ``sizes`` come in decreasing order; an item larger
    than ``capacity`` has a bin to itself."""
    bins, opened = OpenBins(), 0
    for size in sizes:
        remaining, number = bins.take_tightest(size) or (capacity, opened)
        opened += number == opened
        if remaining > size:
            bins.add(remaining - size, number)
        yield number


def _fit_evenly(sizes: Sequence[int], shards: int) -> list[int]:
    """Bins of items in decreasing order, under the smallest capacity (to a
    thousandth) at which best fit needs no more than ``shards``."""
    low = max(-(-sum(sizes) // shards), sizes[0])
    high = 2 * low + sizes[0]
    best = list(best_fit(iter(sizes), high))
    step = max(1, low // 1000)
    while low <= high:
        capacity = (low + high) // 2
        tried = list(best_fit(iter(sizes), capacity))
        if max(tried) < shards:
            best, high = tried, capacity - step
        else:
            low = capacity + step
    return best


def fit_into(sizes: Sequence[int], shards: int) -> list[int]:
    """Bins 0 to ``shards`` - 1 of items in decreasing order.

    Large items can hold the capacity above an even share, and best fit would
    then crowd the others into few bins. So an item larger than an even share of
    what is left has a bin to itself, and while bins are uneven, the one with the
    largest item is settled and the rest is fitted into the others anew.
    """
    placed, left = [0] * len(sizes), list(range(len(sizes)))
    while left:
        total = sum(sizes[i] for i in left)
        if sizes[left[0]] * shards > total:
            settled = left[:1]
        else:
            tried, sums = _fit_evenly([sizes[i] for i in left], shards), [0] * shards
            for i, at in zip(left, tried):
                placed[i] = at
                sums[at] += sizes[i]
            if max(sums) * shards <= total * (1 + EVEN):
                break
            settled = [i for i, at in zip(left, tried) if at == tried[0]]
        shards -= 1
        for i in settled:
            placed[i] = shards
        left = sorted(set(left).difference(settled))
    return placed


def _bundle(capacity: int):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import itertools
        frames, ahead = itertools.tee(frames)
        bins = best_fit((size for frame in ahead for size in frame["bytes"].tolist()), capacity)
        for frame in frames:
            yield frame.assign(bundle=list(itertools.islice(bins, len(frame))))
    return pack


def shard_groups(groups: DataFrame, shards: int = SHARDS, bundles_per_shard: int = BUNDLES_PER_SHARD) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to ``groups`` (content, bytes).

    Every group is in one shard whole. Sums of bytes differ by about one bundle.
    A group larger than an even share has a shard to itself, and the sums of the
    other shards differ by about one bundle. An empty table gives an empty table.
    """
    spark = groups.sparkSession
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    capacity = int(total // (shards * bundles_per_shard)) + 1
    tasks = min(BUNDLING_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    small = (groups.where(F.col("bytes") <= capacity).select("content", "bytes").repartition(tasks, "content")
             .sortWithinPartitions(F.desc("bytes"), "content")
             .mapInPandas(_bundle(capacity), "content string, bytes long, bundle long")
             .select("content", "bytes", F.concat_ws(":", F.spark_partition_id(), "bundle").alias("bundle")))
    large = groups.where(F.col("bytes") > capacity).select("content", "bytes", F.col("content").alias("bundle"))
    bundled = materialize(small.unionByName(large), "bundles")
    # At most 2 bundles for each capacity's worth of bytes, and one more for each task.
    bundles = bundled.groupBy("bundle").agg(F.sum("bytes").alias("bytes")).toPandas()
    bundles = bundles.sort_values(["bytes", "bundle"], ascending=[False, True])
    placed = list(zip(bundles["bundle"], fit_into(bundles["bytes"].tolist(), shards)))
    return (bundled.join(F.broadcast(spark.createDataFrame(placed, "bundle string, shard int")), "bundle")
            .select("content", "bytes", "shard"))


def with_slots(rows: DataFrame, group: str, key: str, rows_per_block: int = 20_000) -> DataFrame:
    """Add ``slot``: the number of each row within its ``group``, from 0 without gaps.

    Rows are numbered in blocks by a hash of ``key``, and each block starts where
    the blocks before it end, so no task has to hold a whole group.
    """
    blocks = rows.count() // rows_per_block + 1
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    counts = rows.groupBy(group, "_block").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(key)) - 1
    return (rows.withColumn("_within", within).join(starts, [group, "_block"])
            .withColumn("slot", F.col("_start") + F.col("_within")).drop("_block", "_within", "_start"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every document.

    ``size`` is the text's UTF-8 length plus 1. Documents of equal text share a
    shard; a null text counts as an empty one.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    items = materialize(docs.select(F.col(doc_id).alias("id"), (F.octet_length(words) + 1).cast("long").alias("size"),
                                    F.crc32(words).alias("text_crc32"), F.sha2(words, 256).alias("content")), "items")
    groups = items.groupBy("content").agg(F.sum("size").alias("bytes"))
    placed = items.join(shard_groups(groups, shards).select("content", "shard"), "content").drop("content")
    return with_slots(materialize(placed, "placed"), "shard", "id")


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies of a text together."""
    placed = shard_documents(read(spark, base_dir, "documents"))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
