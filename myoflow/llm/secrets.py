"""Secrets in all versions of all texts, each distinct text scanned once.

Texts are addressed by their SHA-256. A ledger records which texts were scanned
under which version of which rule, and what was found. A scan reads only texts
with a rule they were not scanned for yet, applies only those rules, and joins
the findings back to every row that holds the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.llm.frames import exists, read, unused
from myoflow.session import materialize, sub_dir


@dataclass(frozen=True)
class Rule:
    """A secret is a match of ``pattern`` whose ``group`` has at least
    ``min_chars`` characters. Every text with one matches ``clue``, if given. A
    change needs a new ``version``."""
    kind: str
    version: int
    pattern: str
    group: int = 0
    min_chars: int = 1
    clue: str | None = None

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


_KEY_BEGIN = r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
#: A private key: all up to the END line. If another line of dashes or the end of the text comes first, the header fields
#: and base64 that follow. Line breaks can be written as \n, as in JSON. Possessive, so that long keys need no stack.
_KEY = _KEY_BEGIN + (
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*+[A-Z][A-Za-z]*+-[A-Za-z]++:[^\r\n\\]*+)*+"
    r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{20,}+"
    r"|[ \t]*+(?:[\r\n]|\\[nr])(?:\s|\\[nr])*+[A-Za-z0-9+/=]++(?![ \t]*[^\s\\\"']))*+)")

#: In the order in which findings at the same place are listed.
RULES = (
    Rule("assign", 1, r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]+", 0, 24, clue=r"[0-9a-f]{24}"),
    Rule("pem", 2, _KEY, clue=_KEY_BEGIN),
    Rule("github", 1, r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)
_FOUND = "array<struct<start:int,place:int,rule:string,end:int>>"
_LEDGER = f"blob binary, rules array<string>, found {_FOUND}"


def _find(text: Column, rule: Rule, place: int) -> Column:
    """The secrets of one rule. Their positions follow from the lengths of the
    matches and of what lies between."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        one = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.key).alias("rule"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.min_chars, F.concat(done["found"], one))
                        .otherwise(done["found"]).alias("found"))
    none = F.array().cast(_FOUND)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])
    # One search settles most texts: they hold no such secret.
    return F.when(F.rlike(text, F.lit(rule.clue or rule.pattern)), found).otherwise(none)


def scan_new_texts(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan ``texts`` (blob, text) for what ``ledger`` lacks, and append it there.

    The ledger has a row for each scan of a text: blob, the keys of the rules
    applied, and what they found. Rows of a broken run never count, and a text
    that two runs scan at once does no harm.
    """
    spark = texts.sparkSession
    keys = F.array(*[F.lit(r.key) for r in rules])
    if exists(spark, ledger):
        scanned = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("scanned"))
        texts = texts.join(scanned, "blob", "left").withColumn("rules", F.array_except(keys, F.coalesce("scanned", F.array())))
    else:
        texts = texts.withColumn("rules", keys)
    new = texts.where(F.size("rules") > 0).select("blob", "text", "rules").dropDuplicates(["blob"])
    found = [F.when(F.array_contains("rules", r.key), _find(F.col("text"), r, i)).otherwise(F.array().cast(_FOUND))
             for i, r in enumerate(rules)]
    new.select("blob", "rules", F.flatten(F.array(*found)).alias("found")).write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, into: str, ledger: str | None = None, text: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add column ``into``: the secrets in each row's text, ordered by place, as
    an array of start, place, rule and end (characters, end excluded).

    ``ledger`` is a folder shared by all executors; without one, all texts are
    scanned into a new ledger. Null texts are empty. Every row stays, in any
    table, and equal texts get equal findings.
    """
    spark = docs.sparkSession
    ledger = ledger or sub_dir(spark, "ledgers", uuid.uuid4().hex)
    words = F.coalesce(F.col(text), F.lit(""))
    blob = F.unhex(F.sha2(words, 256))
    scan_new_texts(docs.select(blob.alias("blob"), words.alias("text")), ledger, rules)
    current = [r.key for r in rules]
    found = (spark.read.schema(_LEDGER).parquet(ledger).where(F.size("found") > 0).groupBy("blob")
             .agg(F.flatten(F.collect_set("found")).alias("found"))
             .select("blob", F.array_sort(F.array_distinct(F.filter("found", lambda f: f["rule"].isin(current)))).alias(into)))
    # Written first, so that Spark knows its size when it picks the join.
    found = materialize(found, "secrets")
    key = unused(docs, "blob")
    return (docs.withColumn(key, blob).join(found.withColumnRenamed("blob", key), key, "left")
            .withColumn(into, F.coalesce(F.col(into), F.array().cast(_FOUND))).drop(key))


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of each secret; overlapping ones count as one."""
    def step(done: Column, f: Column) -> Column:
        between = F.substr(text, done["at"] + 1, F.greatest(f["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], f["end"]).alias("at"),
                        F.concat(done["text"], between, F.when(f["start"] >= done["at"], mark).otherwise("")).alias("text"))
    cut = F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                      lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    return F.when(F.size(found) > 0, cut).otherwise(text)


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = find_secrets(read(spark, base_dir, "documents").select("doc_id", "text"), "found")
    base = ("assign", "access", "hex")
    kind = lambda f: F.substring_index(f["rule"], "@", 1)
    listed = lambda found: F.array_join(F.transform(found, lambda f: F.concat_ws(":", kind(f), f["start"], f["end"])), ",")
    count = lambda name: F.size(F.filter("found", lambda f: kind(f) == name)).cast("long").alias(f"n_{name}")
    return docs.select("doc_id", *[count(k) for k in base],
                       F.sha2(listed(F.filter("found", lambda f: kind(f).isin(*base))), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))
