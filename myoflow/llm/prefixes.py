"""Shared beginnings of conversations: the trie of all their prefixes.

A turn becomes a digest of its role and text, chained to the digests before it, so
that one digest stands for a whole prefix. Conversations sorted by their digests
have equal prefixes side by side. In each block of the sorted conversations a
sparse table over the numbers of turns that neighbours share answers how far any
prefix reaches: its two ends are found by binary search, each on its own. Prefixes
that reach beyond their block are few, one for each turn at a block's edges, and
are put together afterwards.

Only digests and lengths are sorted and compared; texts never leave the first stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myoflow.session import materialize

#: Turns in a block of sorted conversations, about.
TURNS = 250_000
_WIDTH = 16
_ROOT = bytes(_WIDTH)
_NODE = ("block int, node binary, parent binary, open boolean, parent_open boolean, depth long, first long, parent_first long,"
         " n_convs long, n_children long, n_leaves long, saved long, prior long, ends string, ends_sha256 string")


class RangeMinimum:
    """Sparse table: the minima of all stretches of 1, 2, 4 ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            top, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(top[:-half], top[half:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least of the values from each ``start`` up to its ``end``, excluded."""
        level = np.frexp(end - start)[1] - 1
        found = np.empty(len(start), self.levels[0].dtype)
        for k, minima in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(minima[start[at]], minima[end[at] - (1 << k)])
        return found

    def reach(self, at: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest range around each row ``at`` whose neighbours share ``floor`` or
        more, end excluded. Value i belongs to rows i - 1 and i; the outermost
        values must lie below every floor."""
        start, end = at.copy(), at + 1
        for k in range(len(self.levels) - 1, -1, -1):
            minima, step = self.levels[k], 1 << k
            start -= np.where(minima[np.maximum(start - step + 1, 0)] >= floor, step, 0)
            end += np.where(minima[np.minimum(end, len(minima) - 1)] >= floor, step, 0)
        return start, end


def _chain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each conversation's key, its chained digests, and the bytes of text up to each turn."""
    for frame in frames:
        keys, sizes = [], []
        for turns in frame["turns"]:
            key, last = [], _ROOT
            for turn in turns:
                last = hashlib.sha256(last + turn["digest"]).digest()[:_WIDTH]
                key.append(last)
            keys.append(b"".join(key))
            sizes.append(np.cumsum([t["bytes"] for t in turns], dtype="<i8").tobytes())
        yield pd.DataFrame({"id": frame["id"], "key": keys, "sizes": sizes})


def _shared(a: bytes | None, b: bytes) -> int:
    """Number of turns that two conversations have in common; -1 if there is no first one."""
    if a is None:
        return -1
    n = min(len(a), len(b)) // _WIDTH
    x, y = (np.frombuffer(k, "<u8", 2 * n).reshape(n, 2) for k in (a, b))
    return int((x == y).all(axis=1).sum())


def _nodes(edges: dict[int, tuple[int, int]]):
    def find(frame: pd.DataFrame) -> pd.DataFrame:
        """The prefixes in one block. ``edges`` has the turns that its first and last
        conversation share with their neighbours outside, -1 if there are none."""
        frame, block = frame.sort_values(["key", "id"]), int(frame["block"].iloc[0])
        before, after = edges[block]
        ids, n = frame["id"].to_numpy(np.int64), len(frame)
        digests = np.frombuffer(b"".join(frame["key"]), "<u8").reshape(-1, 2)
        sizes = np.frombuffer(b"".join(frame["sizes"]), "<i8")
        length = frame["key"].map(len).to_numpy(np.int64) // _WIDTH
        offset = np.cumsum(length) - length
        # Digests are chained: where two are equal, so are all before them.
        common = np.minimum(length[1:], length[:-1])
        row = np.repeat(np.arange(n - 1), common)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
        same = (digests[offset[row] + turn] == digests[offset[row + 1] + turn]).all(axis=1)
        shared = np.concatenate([[before], np.bincount(row[same], minlength=n - 1), [after]]).astype(np.int64)
        inner = shared.copy()
        inner[[0, -1]] = -1
        # Every conversation asks for the reach of each of its prefixes; the first that holds a prefix keeps it.
        row = np.repeat(np.arange(n), length + 1)
        base = offset + np.arange(n)
        depth = np.arange(len(row)) - base[row]
        start, end = RangeMinimum(inner).reach(row, depth)
        kept = start == row
        number = np.cumsum(kept) - 1
        at = np.flatnonzero(kept)
        up = np.maximum(at - 1, 0)  # the same conversation with a turn less; the root stands for itself
        above = number[base[start[up]] + depth[up]]
        start, end, depth = start[kept], end[kept], depth[kept]
        starts = shared[start] < depth
        is_open = ~starts | (end == n) & (after >= depth)
        upto = lambda at, turns: np.where(turns > 0, np.append(sizes, 0)[offset[at] + np.maximum(turns, 1) - 1], 0)
        total = lambda values: np.concatenate([[0], np.cumsum(values)])
        reused, leaves = total(upto(np.arange(n), np.maximum(shared[:-1], 0))), total(shared[1:] < length)
        first = RangeMinimum(ids).least(start, end)
        # Conversations that end at a prefix come first in its range, by id.
        runs = np.flatnonzero(np.concatenate([[True], (shared[1:-1] < length[1:]) | (length[1:] != length[:-1]), [True]]))
        stop = np.where(length[start] == depth, runs[np.searchsorted(runs, start, side="right")], start)
        ends = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(start.tolist(), stop.tolist())]
        name = [digests[offset[s] + d - 1].tobytes() if d else _ROOT for s, d in zip(start.tolist(), depth.tolist())]
        return pd.DataFrame({
            "block": block, "node": name, "parent": [name[a] if d else None for a, d in zip(above.tolist(), depth.tolist())],
            "open": is_open, "parent_open": is_open[above], "depth": depth, "first": first, "parent_first": first[above],
            "n_convs": end - start, "n_children": np.bincount(above[starts & (depth > 0)], minlength=len(depth)),
            "n_leaves": leaves[end] - leaves[start],
            "saved": reused[end] - reused[start + starts], "prior": upto(start, depth - 1),
            "ends": [e if o else None for e, o in zip(ends, is_open)],
            "ends_sha256": [None if o else hashlib.sha256(e.encode()).hexdigest() for e, o in zip(ends, is_open)]})
    return find


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, which come in order and need not fit in memory together."""
    node, digest, going = None, hashlib.sha256(), False
    for frame in frames:
        for key, ends in zip(frame["node"], frame["ends"]):
            if key != node:
                if node is not None:
                    yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest, going = key, hashlib.sha256(), False
            if ends:
                digest.update((f",{ends}" if going else ends).encode())
                going = True
    if node is not None:
        yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", block_turns: int = TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    Turns are equal if their roles and texts are; nulls are empty. A conversation's
    turns go by ``turn``, null first, and equal numbers by the digests of what they
    say. ``conversations`` names more conversations, which may have no turns. Rows
    without a conversation are left out; ids are whole numbers. A conversation's
    digests must fit in one row, 24 bytes a turn. No conversations give no rows.

    Columns: ``conv_id``, the smallest id among the members (the conversations that
    begin so), ``depth``, ``parent_conv_id`` (of the sequence one turn shorter),
    ``n_convs``, ``n_children``, ``n_leaves`` (sequences in this subtree that none
    continues), ``saved_tokens`` (bytes of text that members share in this subtree)
    and ``ends_sha256`` (of the ids that end here, in order, joined by commas).
    """
    spark = turns.sparkSession
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digest = F.unhex(F.sha2(F.concat(F.octet_length(said[0]).cast("string"), F.lit(":"), *said), 256))
    order = F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), digest.alias("digest"),
                     F.octet_length(said[1]).cast("long").alias("bytes"))
    rows = turns.select(F.col(conversation).cast("long").alias("id"), order.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).cast("long").alias("id")), allowMissingColumns=True)
    listed = rows.where("id is not null").groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    keys = materialize(listed.select("id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes")))
                                     .alias("turns")).mapInPandas(_chain, "id long, key binary, sizes binary"), "keys")
    total = keys.agg(F.sum(F.length("key") + _WIDTH)).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _WIDTH // block_turns + 1)
    # The id parts equal conversations too, however many there are.
    blocks = materialize(keys.repartitionByRange(parts, "key", "id").withColumn("block", F.spark_partition_id()), "blocks")
    shared = F.udf(lambda a, b: _shared(a, b), "int")
    last = F.lag("last").over(Window.orderBy("block"))  # a row for each block
    edges = (blocks.groupBy("block").agg(F.min("key").alias("first"), F.max("key").alias("last")).withColumn("before", last)
             .select("block", shared("before", "first").alias("shared")).orderBy("block").collect())
    befores = [r["shared"] for r in edges] + [-1]
    around = {r["block"]: (befores[i], befores[i + 1]) for i, r in enumerate(edges)}
    nodes = materialize(blocks.groupBy("block").applyInPandas(_nodes(around), _NODE), "nodes")

    split = nodes.where("open")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    digests = (split.select("node", "block", "ends").repartition("node").sortWithinPartitions("node", "block")
               .mapInPandas(_digest, "node binary, ends_sha256 string"))
    joined = materialize(split.groupBy("node").agg(
        F.min("block").alias("block"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.min("first").alias("first"), F.first("prior").alias("prior"), *sums).join(digests, "node"), "joined")
    # Looked up by block as well: no task gets all children of a frequent prefix.
    parents = materialize(split.select("block", F.col("node").alias("parent")).join(
        joined.select(F.col("node").alias("parent"), F.col("first").alias("whole_first")), "parent"), "parents")
    whole = nodes.where("not open").drop("open", "node", "ends").unionByName(
        joined.drop("node").withColumns({"parent_open": F.lit(True), "parent_first": F.lit(None).cast("long")}))
    return whole.join(parents, ["block", "parent"], "left").select(
        F.col("first").alias("conv_id"), "depth", F.when(F.col("parent_open"), F.col("whole_first")).when(F.col("depth") > 0, F.col("parent_first"))
        .alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("saved") - (F.col("n_convs") - 1) * F.col("prior")).alias("saved_tokens"), "ends_sha256")
