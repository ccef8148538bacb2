"""Which URLs to fetch: hand-written rules first, then rules mined from URLs already judged.

FP-growth finds the combinations of URL parts that are frequent among judged URLs,
together with the verdict as one more item. A combination becomes a rule if nearly
all URLs that hold it got the same verdict, and if no part of it says so as surely.
All frequent parts are mined. Two things keep the combinations few and lose no rule:
a part whose URLs all got one verdict is a rule by itself, which no combination
can better, and parts that always come together are mined as one.
An index from each rule's rarest part to the rule finds the few rules that can
match a URL; the surest of those that do decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.llm.frames import read, unused
from myoflow.session import materialize

ALLOW, BLOCK = "allow", "block"
#: Share of the judged URLs that hold a combination and got its verdict, and share of this verdict among those that hold it.
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for the URLs of a host and its subdomains whose path starts as
    that in ``prefix``, such as ``example.org/news/``."""
    verdict: str
    prefix: str


#: The rules in force.
HOST_RULES = (HostRule(ALLOW, "org/"), HostRule(BLOCK, "example.org/es/"), HostRule(BLOCK, "example.org/en/1"),
              HostRule(ALLOW, "com/fr/"), HostRule(BLOCK, "com/de/"))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_rule(host: Column, path: Column, rules: Sequence[HostRule] = HOST_RULES) -> Column:
    """The longest rule that fits, as prefix and verdict; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        name, slash, start = rule.prefix.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def parts_of(url: Column) -> Column:
    """The distinct words of a URL, those of the host marked by a dot and those behind the path by ``?``."""
    def words(text: Column, mark: str) -> Column:
        found = F.filter(F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
        return F.transform(found, lambda w: F.concat(F.lit(mark), w))
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)", 1), F.lit(""))
    return F.array_distinct(F.concat(words(host_of(url), "."), words(path_of(url), "/"), words(rest, "?")))


@dataclass(frozen=True)
class MinedRule:
    """``verdict`` for URLs that hold all ``parts``. In place of a part, any of those that ``alike`` maps to it will do."""
    parts: frozenset[str]
    verdict: str
    confidence: float
    support: float
    alike: Mapping[str, str] = field(default_factory=dict, compare=False)


def _surest(rules: Sequence[MinedRule]) -> list[MinedRule]:
    """``rules`` without those that a rule with fewer parts makes needless."""
    best: dict[tuple[frozenset[str], str], float] = {}
    kept = []
    for rule in sorted(rules, key=lambda r: len(r.parts)):
        known = max((best.get((rule.parts - {p}, rule.verdict), 0.0) for p in rule.parts), default=0.0)
        best[rule.parts, rule.verdict] = max(known, rule.confidence)
        if rule.confidence > known:
            kept.append(rule)
    return kept


def mine_rules(judged: DataFrame, url: str = "url", verdict: str = "verdict", min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> list[MinedRule]:
    """Rules from URLs with a verdict (``allow`` or ``block``). A URL that repeats
    counts once for each verdict; rows with neither verdict are left out."""
    urls = judged.where(F.col(verdict).isin(ALLOW, BLOCK) & F.col(url).isNotNull()).select(F.col(url).alias("url"), F.col(verdict).alias("verdict"))
    parts = materialize(urls.distinct().select("verdict", F.xxhash64("url", "verdict").alias("id"),
                                               F.explode(parts_of(F.col("url"))).alias("part")), "parts")
    rows = parts.select(F.count_distinct("id")).first()[0]
    if not rows:
        return []
    # A part needs the support itself, so these are few: the parts of a URL divided by the support.
    # Parts of the same URLs have the same number of ids, and ids of the same sum and parity.
    wide = F.col("id").cast("decimal(20,0)")
    frequent = (parts.groupBy("part").agg(F.count("*").alias("n"), F.count_if(F.col("verdict") == BLOCK).alias("blocked"),
                                          F.sum(wide).alias("sum"), F.bit_xor("id").alias("parity"))
                .where(F.col("n") >= min_support * rows).collect())
    sure = [MinedRule(frozenset([r["part"]]), BLOCK if r["blocked"] else ALLOW, 1.0, r["n"] / rows) for r in frequent if r["blocked"] in (0, r["n"])]
    first: dict[tuple, str] = {}
    alike = {r["part"]: first.setdefault((r["n"], r["sum"], r["parity"]), r["part"])
             for r in sorted(frequent, key=lambda r: r["part"]) if r["blocked"] not in (0, r["n"])}
    mined = judged.sparkSession.createDataFrame([(p,) for p in first.values()], "item string").withColumn("part", F.col("item"))
    items = (parts.join(F.broadcast(mined), "part", "left").groupBy("id", "verdict").agg(F.collect_set("item").alias("parts"))
             .select(F.concat("parts", F.array("verdict")).alias("items")))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0].isin(ALLOW, BLOCK))
    others = {part: one for part, one in alike.items() if part != one}
    return _surest(sure + [MinedRule(frozenset(r["antecedent"]), r["consequent"][0], r["confidence"], r["support"], others) for r in found.collect()])


def judge_urls(urls: DataFrame, rules: Sequence[MinedRule], into: str, url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add column ``into``: the verdict of the surest rule whose parts are all in the
    URL, the one with more support if two are as sure; ``default`` if none matches
    or the URL is null."""
    alike = {part: one for named in {id(r.alike): r.alike for r in rules}.values() for part, one in named.items()}
    holders: dict[str, int] = defaultdict(int)
    for rule in rules:
        for part in rule.parts:
            holders[part] += 1
    index: dict[str, list[tuple]] = defaultdict(list)
    for rule in rules:
        index[min(rule.parts, key=lambda p: (holders[p], p))].append((rule.confidence, rule.support, sorted(rule.parts), rule.parts, rule.verdict))

    @F.pandas_udf("string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            verdicts = []
            for parts in batch:
                held = set() if parts is None else {alike.get(part, part) for part in parts}
                matches = (rule for part in held for rule in index.get(part, ()) if rule[3] <= held)
                verdicts.append(max(matches, key=lambda r: r[:3], default=(default,))[-1])
            yield pd.Series(verdicts, dtype="object")
    return urls.withColumn(into, judge(parts_of(F.col(url))))


def filter_urls(pages: DataFrame, url: str = "url", rules: Sequence[HostRule] = HOST_RULES) -> DataFrame:
    """``pages`` with their ``host``, ``path``, the ``rule`` that fits (null if none) and the ``verdict``.

    URLs that a hand-written rule fits are the judged ones: what is mined from them
    decides about the others. Every row stays, in any table; columns of these names
    are replaced. Null URLs and those without ``://`` have no host and path.
    """
    names = [unused(pages, n) for n in ("hand_rule", "mined")]
    judged = pages.withColumn(names[0], host_rule(host_of(F.col(url)), path_of(F.col(url)), rules))
    mined = mine_rules(judged.select(F.col(url).alias("url"), F.col(names[0])["verdict"].alias("verdict")))
    return judge_urls(judged, mined, names[1], url).withColumns({
        "host": host_of(F.col(url)), "path": path_of(F.col(url)), "rule": F.col(names[0])["prefix"],
        "verdict": F.coalesce(F.col(names[0])["verdict"], F.col(names[1]))}).drop(*names)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return filter_urls(read(spark, base_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


# Reference SQL (DuckDB): host, path and hand-written rule of each page; its verdict where a rule fits.
PAGE_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id, translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
), rules (verdict, name, start) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, name || start AS rule, verdict
FROM parts LEFT JOIN rules ON (host = name OR ends_with(host, '.' || name)) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(name || start) DESC) = 1"""
