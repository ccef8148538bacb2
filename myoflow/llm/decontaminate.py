"""Removal of benchmark passages from training documents.

The benchmark's word n-grams go to every task as a set of sorted hashes. A task numbers the
words of its documents by the benchmark's vocabulary, rolls one hash over every
window of n numbers, looks the hashes up and compares the words of each hit.
No row is shuffled.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z in lower case. An item shorter than n words is one shorter window; an
item without words matches nothing. A null text has no words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from myoflow.llm.frames import read, unused

NGRAM = 10
#: Bytes of benchmark text in one set. It holds three times as much memory, and eight times while it is built.
#: A larger benchmark is scanned for in several passes.
SET_BYTES = 32_000_000
HITS = "n_words long, hits array<int>, items array<string>"

_SEPARATORS = bytes(32 if chr(b) < "0" or "9" < chr(b) < "A" or "Z" < chr(b) < "a" or "z" < chr(b) < "\x80" else b
                    for b in range(256)).lower()
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_SEPARATORS).split()


def _rolled(codes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each window of ``length`` word numbers."""
    n = len(codes) - length + 1
    hashes = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        hashes = hashes * _FACTOR + codes[i:i + n]
    return hashes


class _Windows:
    """All windows of one length: the items' word numbers one after the other, and
    the places at which windows begin, sorted by the windows' hashes."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], length: int):
        self.length, self.names = length, [name for name, _ in items]
        self.codes = np.concatenate([codes for _, codes in items])
        sizes = np.array([len(codes) for _, codes in items])
        self.first = np.cumsum(sizes) - sizes
        begins = np.ones(len(self.codes), bool)
        for back in range(1, length):
            begins[self.first + sizes - back] = False
        places = np.flatnonzero(begins)
        hashes = _rolled(self.codes, length)[places]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order].astype(np.uint32)

    def find(self, codes: np.ndarray) -> Iterator[tuple[int, list[str | None]]]:
        """Where a window stands in ``codes`` (0: a word that no item holds), and the items that hold it."""
        unknown = np.concatenate([[0], np.cumsum(codes == 0)])
        whole = np.flatnonzero(unknown[self.length:] == unknown[:-self.length])
        rolled = _rolled(codes, self.length)[whole]
        low, high = (np.searchsorted(self.hashes, rolled, side=side) for side in ("left", "right"))
        for k in np.flatnonzero(low < high).tolist():
            at, places = int(whole[k]), self.places[low[k]:high[k]].astype(np.int64)
            same = (self.codes[places[:, None] + np.arange(self.length)] == codes[at:at + self.length]).all(axis=1)
            if same.any():
                holders = np.unique(np.searchsorted(self.first, places[same], side="right") - 1)
                yield at, [self.names[i] for i in holders.tolist()]


class WindowSet:
    """The n-grams of some benchmark items."""

    def __init__(self, items: Iterator[tuple[str | None, str | None]], n: int):
        self.vocabulary: dict[bytes, int] = {}
        by_length = defaultdict(list)
        for item_id, text in items:
            codes = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)], np.uint32)
            if len(codes):
                by_length[min(n, len(codes))].append((item_id, codes))
        self.windows = [_Windows(held, length) for length, held in by_length.items()]

    def find(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (start, end) that hold a window, and the items they come from."""
        get = self.vocabulary.get
        codes = np.fromiter((get(w, 0) for w in tokens), np.uint32, len(tokens))
        spans, items = [], set()
        for windows in self.windows:
            if len(codes) >= windows.length:
                for at, names in windows.find(codes):
                    spans.append((at, at + windows.length))
                    items.update(name for name in names if name is not None)
        return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping or touching ranges joined, as start, end, start, end ..."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _scan(windows: WindowSet):
    @F.pandas_udf(HITS)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, hits, items in batches:
            rows = []
            for text, old, named in zip(texts, hits, items):
                tokens = words(text)
                spans, found = windows.find(tokens)
                old = [] if old is None else list(old)
                rows.append((len(tokens), _merged(spans + list(zip(old[::2], old[1::2]))),
                             sorted(found.union([] if named is None else named))))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])
    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", n: int = NGRAM, set_bytes: int = SET_BYTES) -> DataFrame:
    """Add column ``into``: a struct of the document's number of words
    (``n_words``), the ranges of its words inside benchmark windows (``hits``:
    start, end, start, end ..., ends excluded) and the benchmark ``items`` found.

    Every other column is kept as it is. With an empty benchmark nothing is hit.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    passes = int(size // set_bytes) + 1
    found = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
                     F.array().cast("array<string>").alias("items"))
    docs = docs.withColumn(into, found)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == k) if passes > 1 else items
        windows = WindowSet(((r["item"], r["words"]) for r in part.toLocalIterator()), n)
        docs = docs.withColumn(into, _scan(windows)(F.col(text), F.col(into)["hits"], F.col(into)["items"]))
    return docs


def _cut(text: str, hits: list[int]) -> str:
    """``text`` without the words in ``hits`` and what stands between them."""
    data = text.encode("utf-8", "replace")
    blank = np.frombuffer(data.translate(_SEPARATORS), np.uint8) == 32
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    kept, at = [], 0
    for start, end in zip(hits[::2], hits[1::2]):
        kept.append(data[at:edges[2 * start]])
        at = edges[2 * end - 1]
    return b"".join([*kept, data[at:]]).decode("utf-8")


@F.pandas_udf(StringType())
def cut_passages(texts: pd.Series, hits: pd.Series) -> pd.Series:
    """Texts without the words in the ranges that ``find_passages`` names."""
    return pd.Series([t if t is None or h is None or not len(h) else _cut(t, list(h)) for t, h in zip(texts, hits)],
                     dtype=object)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text: str = "text",
                  n: int = NGRAM) -> DataFrame:
    """Documents without benchmark passages: ``remove`` whole ``documents`` that
    hold one, or only the ``spans`` of words. Columns stay as they are."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    into = unused(docs, "passages")
    marked = find_passages(docs, benchmark, into, text=text, n=n)
    if remove == "documents":
        return marked.where(F.size(F.col(into)["hits"]) == 0).drop(into)
    return marked.withColumn(text, cut_passages(F.col(text), F.col(into)["hits"])).drop(into)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of the
    benchmark, and in which items: what a decontaminated training run leaves out."""
    docs = find_passages(read(spark, base_dir, "documents").select("doc_id", "text"),
                         read(spark, base_dir, "benchmark"), "found")
    hits, items = F.col("found.hits"), F.col("found.items")
    n_hit = F.aggregate(F.transform(hits, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)).cast("array<long>"),
                        F.lit(0).cast("long"), lambda a, x: a + x)
    return docs.select("doc_id", F.col("found.n_words"), n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
