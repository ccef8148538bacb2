"""Fixed-length training sequences that all hold one mixture of sources: a given one, or the corpus's own.

Each source is a queue of tokens: its documents one after the other. Windows are
dealt by deficit round-robin: in every window a source earns its share of the
tokens, pays for those it serves, and carries the rest to the next window. A
deficit is always less than a few tokens, so every window holds the target
mixture. Once a queue is empty, the others share its part, so no token is left out.

A rare source can't be in every window without being cut to shreds. Rare sources
have one queue in common, where each document stands at the place that it has among
its source's own: halfway if half of the source precedes it. So they too are spread
evenly, however many there are.

Windows are dealt in blocks. How much of each queue precedes a block follows
from the totals and shares alone, so every task works out the blocks its own documents fall
into. Only the token counts of sources with a queue of their own are gathered, and
only the tokens of rare sources are shuffled.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from myoflow.llm.frames import pack, read, slices, unpack
from myoflow.llm.tokens import word_tokenizer
from myoflow.operators.sequence_ids import running_offsets
from myoflow.session import materialize

WINDOW = 4096
END_ID = 2
#: Windows dealt in one run.
BLOCK = 1024
#: Characters tokenized at a time.
TEXT_BATCH = 1_000_000
#: Documents cut at a time.
CUT_BATCH = 1000
#: A source is rare if it holds less than one in this many tokens. So no more sources than this have a queue of their own.
QUEUES = 1000


def served_before(totals: Sequence[int], tokens: int, weights: Sequence[int] | None = None) -> list[int]:
    """How many tokens of each queue are among the first ``tokens`` dealt.

    A queue's i-th token is due at (i + 0.5) / weight, by default (i + 0.5) /
    length; tokens go in the order in which they are due, ties by queue.
    So the answer never falls when ``tokens`` grows, for any queue.
    """
    weights = weights or totals
    served, left, busy = [0] * len(totals), tokens, [s for s, t in enumerate(totals) if t]
    while busy:
        whole = sum(weights[s] for s in busy)
        empty = {s for s in busy if totals[s] * whole <= left * weights[s]}
        if not empty:
            break
        for s in empty:
            served[s] = totals[s]
        left -= sum(totals[s] for s in empty)
        busy = [s for s in busy if s not in empty]
    for s in busy:
        served[s] = min(totals[s], (2 * left * weights[s] + whole) // (2 * whole))
    due = lambda s, i: ((2 * i + 1) / weights[s], s)
    for _ in range(abs(missing := tokens - sum(served))):
        if missing > 0:
            served[min((s for s, t in enumerate(totals) if served[s] < t), key=lambda s: due(s, served[s]))] += 1
        else:
            served[max((s for s, n in enumerate(served) if n), key=lambda s: due(s, served[s] - 1))] -= 1
    return served


_served = lru_cache(maxsize=4096)(served_before)


def deal(queues: Sequence[int], window: int, weights: Sequence[int] | None = None) -> np.ndarray:
    """Tokens that each queue gives to each window (windows x queues), until all
    queues are empty. All windows but the last are full. Shares follow the
    ``weights`` of the queues that aren't empty, by default the queues' lengths."""
    left = np.array(queues, np.int64)
    share = left / max(1, left.sum())
    deficit, rows = np.zeros(len(left)), []
    while (total := int(left.sum())) > 0:
        room = min(window, total)
        if weights is not None:
            share = np.where(left > 0, weights, 0) / sum(w for w, n in zip(weights, left) if n)
            deficit[left == 0] = 0
        deficit += share * room
        serve = np.minimum(np.maximum(deficit, 0).astype(np.int64), left)
        while short := room - int(serve.sum()):
            order = np.argsort(serve - deficit, kind="stable")
            if short > 0:
                serve[order[(serve < left)[order]][:short]] += 1
            else:
                serve[order[::-1][(serve > 0)[order[::-1]]][:-short]] -= 1
        deficit -= serve
        left -= serve
        rows.append(serve)
    return np.array(rows, np.int64).reshape(len(rows), len(left))


@lru_cache(maxsize=64)
def _block_edges(totals: tuple[int, ...], block: int, window: int, weights: tuple[int, ...] | None) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``block`` begins in each queue, and where each queue's part begins in each window."""
    whole, size = sum(totals), BLOCK * window
    first = np.array(served_before(totals, min(block * size, whole), weights), np.int64)
    last = np.array(served_before(totals, min((block + 1) * size, whole), weights), np.int64)
    served = deal(last - first, window, weights)
    return (np.vstack([first, first + np.cumsum(served, axis=0)]), np.cumsum(served, axis=1) - served)


def pieces_of(position: int, length: int, queue: int, totals: tuple[int, ...],
              window: int, weights: tuple[int, ...] | None = None) -> Iterator[tuple[int, int, int, int]]:
    """(start, length, sequence, offset) for the parts of a document whose first
    token is number ``position`` in its queue."""
    size, done = BLOCK * window, 0
    if weights is None:
        block = max(0, position * sum(totals) // totals[queue] // size - 1)
    else:
        block = bisect_right(range(1, -(-sum(totals) // size)), position, key=lambda b: _served(totals, b * size, weights)[queue])
    while done < length:
        edges, offsets = _block_edges(totals, block, window, weights)
        begins = edges[:, queue]
        while done < length and position + done < begins[-1]:
            at = position + done
            w = int(np.searchsorted(begins, at, side="right")) - 1
            take = min(length - done, int(begins[w + 1]) - at)
            yield done, take, block * BLOCK + w, int(offsets[w, queue]) + at - int(begins[w])
            done += take
        block += 1


def _tokenize(vocabulary: str, end_id: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(vocabulary)
        queued: dict[str, int] = {}
        for whole in frames:
            for a, b in slices(whole["text"].fillna("").tolist(), TEXT_BATCH):
                frame, before, ids = whole.iloc[a:b], [], []
                for tokens, source in zip(tokenizer.encode(frame["text"].tolist()), frame["source"]):
                    ids.append(np.append(tokens, np.uint32(end_id)))
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + len(ids[-1])
                yield pd.DataFrame({"id": frame["id"], "source": frame["source"], "queued": before,
                                    "tokens": [len(x) for x in ids], "ids": [pack(x) for x in ids]})
    return run


def _cut(totals: tuple[int, ...], window: int, weights: tuple[int, ...] | None):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for top in range(0, len(whole), CUT_BATCH):
                rows = []
                for doc_id, queue, position, tokens, data in whole.iloc[top:top + CUT_BATCH].itertuples(index=False, name=None):
                    ids = unpack(data).astype("<u4")
                    rows += [(doc_id, start, length, ids[start:start + length].tobytes(), tokens, sequence, offset)
                             for start, length, sequence, offset in pieces_of(position, tokens, queue, totals, window, weights)]
                yield pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_mixture(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID,
                 doc_id: str = "doc_id", text: str = "text", source: str = "source", shares: Mapping[str, float] | None = None) -> DataFrame:
    """Cut all documents into sequences of ``window`` tokens that hold one mixture of sources.

    ``shares`` names each source's part of the tokens, in any unit; by default it is
    that of the corpus. Sources without a share come in at one token in a million
    until the others are used up. Those with a share are never rare.

    Returns one row per piece: id, start (tokens of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset in the sequence. Every document ends with ``end_id``; a null text is
    empty. Every token is in exactly one piece, and all sequences but the last
    are full. Documents without a source form a source of their own.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    columns = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                          F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
    tokens = materialize(
        columns.mapInPandas(_tokenize(vocabulary, end_id),
                            f"id {kind}, source string, queued long, tokens long, ids binary")
        .withColumn("part", F.spark_partition_id()), "tokens")
    counts = tokens.groupBy("source", "part").agg(F.sum("tokens").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("source", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    sizes = materialize(counts.groupBy("source").agg(F.sum("n").alias("size")), "sizes")
    whole = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    common = (F.col("size") * QUEUES < whole) & ~F.col("source").isin(*(shares or {}))
    own = sizes.where(~common).orderBy("source").collect()
    totals = tuple(int(r["size"]) for r in own)
    numbers = spark.createDataFrame([(r["source"], i) for i, r in enumerate(own)], "source string, queue int")
    # Written first, so that Spark knows its size when it picks the join.
    placed = (tokens.join(materialize(starts.join(numbers, "source"), "starts"), ["source", "part"])
              .select("id", "queue", (F.col("first") + F.col("queued")).alias("position"), "tokens", "ids"))
    if rare := whole - sum(totals):
        due = (F.col("first") + F.col("queued") + F.col("tokens") / 2) / F.col("size")
        documents = tokens.join(starts.join(sizes.where(common), "source"), ["source", "part"]).withColumn("due", due)
        placed = placed.unionByName(running_offsets(documents, ["due", "source", "part", "queued"], "tokens").select(
            "id", F.lit(len(totals)).alias("queue"), F.col("offset").alias("position"), "tokens", "ids"))
        totals += (int(rare),)
    largest = max((shares or {}).values(), default=1)
    parts = [shares.get(r["source"], 0) for r in own] + [0] * (len(totals) - len(own)) if shares else []
    weights = tuple(max(1, round(part / largest * 1_000_000)) for part in parts) or None
    return placed.mapInPandas(_cut(totals, window, weights), f"id {kind}, start long, length long, ids binary, doc_tokens long,"
                                                             " sequence_id long, offset long")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences of 4096 tokens."""
    return packed_pieces(read(spark, base_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` with a checksum in place of their token ids."""
    pieces = pack_mixture(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
