"""How far the sources of a language differ in the words they use.

One translation of a text's bytes lowers its letters and blanks all separators;
splitting the result gives the terms, and a counter for each document gives both
how often a term occurs and in how many documents. Counts are summed up per source
and term, and only those that are not zero are kept: a source without a term has
the same share of it whatever the term is.

Shares are whole billionths, smoothed so that none is zero, and every step is exact:
the same corpus gives the same figures on any cluster.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from myoflow.llm.frames import read
from myoflow.session import materialize

#: A term counts if so many documents of its language hold it.
LEAST_DOCS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Different terms that a task counts before it passes them on.
HELD = 500_000
#: Terms compared in one task, and sources that it compares with all others.
TERMS, SOURCES = 1_000, 256
#: A-Z in lower case, and a blank for each other ASCII character that is no letter.
TABLE = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
#: Stands for a source itself, so that it is known even without terms.
_SOURCE = ""


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters and of characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(TABLE).split()


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    occurrences: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def rows() -> Iterator[pd.DataFrame]:
        for (lang, source), counts in occurrences.items():
            held = documents[lang, source]
            yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in counts],
                                "n": list(counts.values()), "docs": [held[t] for t in counts]})
        occurrences.clear()
        documents.clear()
    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            counts = Counter(terms_of(text))
            occurrences[lang, source].update(counts)
            occurrences[lang, source][b""] += 0
            documents[lang, source].update(counts.keys())
        if sum(map(len, occurrences.values())) > HELD:
            yield from rows()
    yield from rows()


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(key: tuple, shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sums of the gaps between some sources and all others of a language, over some of its terms."""
    sources = sources.sort_values("source")
    names, own = sources["source"].to_numpy(), np.flatnonzero(sources["stripe"] == key[2])
    term, terms = pd.factorize(shares["term"])
    at = pd.Index(names).get_indexer(shares["source"])
    sums = np.zeros((len(own), len(names)), np.int64)
    order = np.argsort(term, kind="stable")
    step = max(1, 4_000_000 // max(1, len(names)))
    for first in range(0, len(terms), step):
        part = order[slice(*np.searchsorted(term[order], [first, first + step]))]
        dense = np.tile(sources["absent"].to_numpy(np.int64), (min(step, len(terms) - first), 1))
        dense[term[part] - first, at[part]] = shares["p"].to_numpy(np.int64)[part]
        for i, s in enumerate(own):
            sums[i] += _gap(dense, dense[:, [s]]).sum(axis=0)
    a, b = np.nonzero(np.arange(len(names)) != own[:, None])
    return pd.DataFrame({"lang": key[0], "source": names[own[a]], "item": names[b], "value": sums[a, b]})


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed billionths; decimals, as a large corpus has more occurrences than 64 bits can hold billionfold."""
    whole = (count + 2).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", whole, (total + 2 * terms).cast("decimal(19,0)"))


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` compares a source with each ``item``, another source of its
    language: ``value`` sums (p - q)² / (p + q) over the terms that at least
    ``least_docs`` documents of the language hold, where p and q are the two
    sources' shares of the term. Part ``term`` lists the ``top`` terms that the
    source uses more than its language as a whole does, with what each adds.
    Ranks go from the largest value, equal ones by item.

    Null texts, languages and sources are empty; rows that repeat count each time.
    A source without terms is compared all the same, and a language's only source
    has no pairs. No documents give no rows. The result has a row for each pair of
    sources, so there should be thousands of them at most, not millions.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    per_term = Window.partitionBy("lang", "term")
    counts = (named.mapInPandas(_count, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .withColumns({"held": F.sum("docs").over(per_term), "all": F.sum("n").over(per_term),
                            "first": F.row_number().over(per_term.orderBy("source")) == 1}))
    kept = materialize(counts.where((F.col("held") >= least_docs) | (F.col("term") == _SOURCE)).drop("docs", "held"), "terms")
    is_term = F.col("term") != _SOURCE
    per_lang = Window.partitionBy("lang")
    sources = (kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum((is_term & F.col("first")).cast("long")).alias("firsts"))
               .withColumns({"terms": F.sum("firsts").over(per_lang), "lang_total": F.sum("total").over(per_lang),
                             "stripe": F.floor((F.row_number().over(per_lang.orderBy("source")) - 1) / SOURCES)}))
    sources = materialize(sources.withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))), "sources")
    shares = kept.where(is_term & (F.col("n") > 0)).join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q"))

    gap = F.expr("(p - q) * (p - q) div (p + q)")
    listed = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap.alias("value"))

    # Each task gets some of the terms for some of the sources; the languages' sources come along once for each task.
    size = sources.groupBy("lang").agg(F.max("stripe").alias("last"), F.floor(F.max("terms") / TERMS).alias("parts"))
    part = F.pmod(F.xxhash64("term"), F.col("parts") + 1)
    dealt = (shares.join(size, "lang").withColumns({"part": part, "stripe": F.explode(F.sequence(F.lit(0).cast("long"), "last"))})
             .select("lang", "part", "stripe", "term", "source", "p"))
    beside = (sources.join(size, "lang").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), "parts")))
              .select("lang", "part", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("to"), "source", "absent", "stripe"))
    pairs = (dealt.groupBy("lang", "part", "stripe").cogroup(beside.groupBy("lang", "part", "to"))
             .applyInPandas(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(listed.withColumn("rank", rank).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The divergence of all sources of the documents, and the terms that set each apart."""
    return source_divergence(read(spark, base_dir, "documents"))


# Reference SQL (DuckDB): the same shares and gaps, for every term and every pair of sources.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), found AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang
), groups AS (SELECT DISTINCT lang, source FROM docs
), counts AS (
  SELECT g.lang, g.source, k.term, k.n AS lang_n, count(f.doc) AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN found f ON f.lang = g.lang AND f.source = g.source AND f.term = k.term
  GROUP BY ALL
), shares AS (
  SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v) AS p,
         1 + 1000000000::HUGEINT * (lang_n + 2) // (total + 2 * v) AS q
  FROM counts JOIN langs USING (lang)
), sums AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10"""
