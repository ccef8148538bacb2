"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint is embedded as the number of set bits in each of its 32 segments
of two bits. The Manhattan distance of two embeddings is never larger than the
number of differing bits, so fingerprints within 3 bits lie within distance 3,
and within distance 1 in the first or in the second half of the segments. The
range join therefore looks up each half-embedding in its own grid cell and in
the cells one step above (the partner below finds the rest). The few pairs that
meet are compared bit by bit. Equal fingerprints are one node from the start,
however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.llm.components import connected_components
from myoflow.llm.frames import read, unused
from myoflow.session import materialize

SHINGLE = 3
MAX_BITS = 3
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of ``text`` as a signed 64-bit number.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer than ``shingle`` words is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size]]).tolist()
    digest, total = xxhash.xxh64_intdigest, len(starts)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())),
                         np.uint64, total)
    ones = np.zeros(64, np.int64)
    for i in range(0, total, _BLOCK):
        block = hashes[i:i + _BLOCK].astype("<u8", copy=False)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text, shingle: int = SHINGLE):
    """Column of the fingerprints of a text column."""
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return prints(text)


def _cells(half: int) -> str:
    """SQL for the bit counts of one half's 16 segments, two bits each, above a bit that names the half."""
    bits = f"(shiftrightunsigned(fp, {32 * half}) & 4294967295L)"
    return f"(({bits} & 1431655765L) + (shiftrightunsigned({bits}, 1) & 1431655765L)) + {half << 32}L"


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints ``fp`` that differ in at most
    ``max_bits`` bits, 3 at most."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds fingerprints of at most 3 differing bits")
    cells = prints.select("fp", F.explode(F.array(F.expr(_cells(0)), F.expr(_cells(1)))).alias("cell"))
    # A segment counts 0, 1 or 2 bits; one step up is possible below 2.
    steps = F.expr("transform(filter(sequence(0, 15), s -> (shiftright(cell, 2 * s) & 3) < 2),"
                   " s -> cell + shiftleft(1L, 2 * s))")
    probes = cells.select(F.col("fp").alias("a"), F.explode(F.concat(F.array("cell"), steps)).alias("cell"),
                          F.col("cell").alias("own"))
    return (probes.join(cells.withColumnRenamed("fp", "b"), "cell")
            .where((F.col("cell") != F.col("own")) | (F.col("a") < F.col("b")))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .select("a", "b"))


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over links
    of at most ``max_bits`` differing bits, the document itself included. Texts
    without words have fingerprint 0 and link like any other. Rows without an id
    link documents but are never the smallest.
    """
    prints = materialize(docs.select(F.col(doc_id).alias("id"), fingerprints(F.col(text), shingle).alias("fp")),
                         "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = connected_components(similar_fingerprints(distinct.select("fp"), max_bits))
    named = (distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
             .withColumn("component", F.coalesce("component", "fp")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Fingerprints learn their group's smallest id before documents do: a group is as small as its distinct fingerprints.
    known = materialize(named.join(smallest, "component").select("fp", "component_id"), "groups")
    return prints.join(known, "fp").select("id", F.col("fp").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-copy group: the one of the smallest
    id. Rows that repeat this id stay, and so do documents without an id. Columns
    stay as they are."""
    groups = group_near_copies(docs, doc_id, text, shingle, max_bits)
    extra = unused(docs, "copy_id")
    # Written first, so that Spark knows its size when it picks the join.
    copies = materialize(groups.where("id <> component_id").select(F.col("id").alias(extra)), "copies")
    return docs.join(copies, docs[doc_id] == copies[extra], "left_anti")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near-copy group."""
    groups = group_near_copies(read(spark, base_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
