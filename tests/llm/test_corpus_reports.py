"""Prefixes of conversations, divergence of sources and URL rules against plain restatements on small rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from myoflow.llm import divergence, urls
from myoflow.llm.prefixes import RangeMinimum, prefix_trie
from tests.compare import duck_tables

TURNS = "conv_id long, turn int, role string, text string, depth string"


def test_range_minimum():
    values = np.random.default_rng(3).integers(0, 6, 40)
    values[[0, -1]] = -1
    table = RangeMinimum(values)
    for row in range(39):
        for floor in range(7):
            start = next(s for s in range(row, -1, -1) if values[s] < floor)
            end = next(e for e in range(row + 1, 40) if values[e] < floor)
            assert [int(x[0]) for x in table.reach(np.array([row]), np.array([floor]))] == [start, end]
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 41)]
    assert table.least(*map(np.array, zip(*pairs))).tolist() == [values[a:b].min() for a, b in pairs]


def trie(conversations):
    nodes = {}
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            nodes.setdefault(said[:d], []).append(c)
    rows = {}
    for node, members in nodes.items():
        under = [n for n in nodes if n[:len(node)] == node]
        rows[min(members), len(node)] = (
            min(nodes[node[:-1]]) if node else None, len(members), sum(len(n) == len(node) + 1 for n in under),
            sum(not any(m[:-1] == n for m in nodes if m) for n in under),
            sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
            hashlib.sha256(",".join(map(str, sorted(c for c in members if conversations[c] == node))).encode()).hexdigest())
    return rows


@pytest.mark.parametrize("block_turns", [7, 250_000])
def test_prefixes_equal_a_plain_trie(spark, block_turns):
    """Made-up turns: many equal and nested conversations, over one block and over many."""
    rng = random.Random(4)
    said = {c: tuple((rng.choice(["user", ""]), rng.choice(["é", "yes", ""])) for _ in range(rng.choice([1, 2, 2, 5]))) for c in range(-5, 60)}
    said |= {c: said[3] for c in range(60, 100)} | {200: ()}
    said[150] = (("a", "b" * 100_000),) * 300
    rows = [(c, i, r or None, t or None, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)] + [(None, 0, "a", "b", "x")]
    rng.shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(200,), (3,), (None,)], "conv_id long"), block_turns=block_turns)
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found.collect()}
    assert got == trie(said) and found.count() == len(got)


def test_turns_without_order(spark):
    """Null turns come first; repeated rows are turns of their own; no rows give none."""
    rows = [(1, 2, "a", "z", None), (1, None, "a", "y", None), (1, 2, "a", "z", None), (2, 0, "a", "y", None)]
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


DOCS = "doc_id long, text string, lang string, source string, term string"
ODD = [None, "", "İst É é É1é", "don't don-t", "A\x85B\xa0c", "日本 語", "x" * 50_000, "the The THE,the"]


def test_divergence_equals_sql(spark, monkeypatch):
    """All rows against SQL, with terms and sources spread over several tasks."""
    monkeypatch.setattr(divergence, "SOURCES", 2)
    monkeypatch.setattr(divergence, "TERMS", 3)
    monkeypatch.setattr(divergence, "HELD", 20)
    rng = random.Random(5)
    words = ["the", "The", "é", "und", "la", "x-y", "日本", "Ω", "b2b"]
    rows = [(i, " ".join(rng.choices(words, range(1, 10), k=rng.randrange(12))), rng.choice(["en", "de", None]), rng.choice(["a", "B", "é", "", None]), "x")
            for i in range(400)]
    rows += [(500 + i, t, "en", "odd", "x") for i, t in enumerate(ODD * 12)] + [(900, "alone", "fr", "a", "x"), (901, None, "fr", "b", "x"), (902, "q", "es", None, "x")]
    rows += rows[:40]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(tuple(r) for r in divergence.source_divergence(docs).collect())
    want = duck_tables(documents=docs.toPandas()).sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert got == sorted(want)
    assert any(r[0] == "fr" and r[2] == "pair" and r[4] == 0 for r in got)
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_terms():
    assert divergence.terms_of("A-b É9z\x7f_Q") == [b"a", b"b", "É".encode(), b"z", b"q"]


PAGES = "page_id long, url string, host string, rule string, hand_rule int"


def test_host_rules_equal_sql(spark):
    urls_ = [None, "", "no scheme", "http://", "http://ORG/", "http://org", "x://a.example.ORG/es/é?u=://com/de/", "http://example.org/en/12#a",
             "http://badexample.org/es/x", "http://a.com/fr/", "http://com/de/\nx", "http://com?x=/de/", "http://com.net/de/", "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, "x", "y", 1) for i, u in enumerate(urls_ * 2)], PAGES)
    found = urls.filter_urls(pages)
    want = {tuple(r) for r in duck_tables(pages=pages.toPandas()).sql(urls.PAGE_RULES_SQL).fetchall()}
    got = {(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"] if r["rule"] else None) for r in found.collect()}
    assert got == want and found.count() == len(urls_) * 2
    assert Counter(found.columns) == Counter([*pages.columns, "path", "verdict"])
    assert urls.filter_urls(pages.where("false")).count() == 0


def test_mined_rules_decide(spark):
    """Only bets on the shop's host are bad; one very frequent, very long URL doesn't matter."""
    rng = random.Random(6)
    judged = []
    for i in range(600):
        host, kind = rng.choice(["shop", "news"]), rng.choice(["bets", "books"])
        judged.append((f"https://{host}.net/{kind}/{i}", "block" if (host, kind) == ("shop", "bets") else "allow"))
    judged += [("https://long.net/" + "/".join(f"w{i}" for i in range(400)), "allow")] * 300 + [(None, "block"), ("http://x.net/", None)]
    rules = urls.mine_rules(spark.createDataFrame(judged, "url string, verdict string"))
    assert [r.parts for r in rules if r.verdict == "block"] == [{".shop", "/bets"}]
    asked = ["http://shop.net/de/bets", "http://news.net/bets", "http://shop.net/books", None, "http://shop.net/" + "a/" * 20_000 + "bets"]
    frame = urls.judge_urls(spark.createDataFrame([(u,) for u in asked], "url string"), rules, "verdict")
    assert [r["verdict"] for r in frame.collect()] == ["block", "allow", "allow", "allow", "block"]
    assert urls.mine_rules(spark.createDataFrame([], "url string, verdict string")) == []


def test_many_hot_parts(spark):
    """URLs that share 40 parts would have a trillion frequent combinations."""
    judged = [("http://a.net/" + "/".join(f"w{j}" for j in range(40)) + f"/{i}", "block") for i in range(200)]
    rules = urls.mine_rules(spark.createDataFrame(judged, "url string, verdict string"))
    assert all(len(r.parts) == 1 for r in rules) and {".a", ".net", *(f"/w{j}" for j in range(40))} <= {p for r in rules for p in r.parts}
    assert urls.judge_urls(spark.createDataFrame(judged[:1], "url string, verdict string"), rules, "v").first()["v"] == "block"


def test_a_pair_of_parts_decides_in_long_urls(spark):
    """Only the first two words of a path decide, and only together; a dozen others each seem to tell more."""
    rng = random.Random(3)
    judged = []
    for i in range(800):
        a, b = i % 2, i // 2 % 2
        noise = [f"n{j}{'xy'[rng.random() < (0.6 if a == b else 0.4)]}" for j in range(12)]
        judged.append((f"http://a.net/a{a}/b{b}/{'/'.join(noise)}/{i}", "block" if a == b else "allow"))
    rules = urls.mine_rules(spark.createDataFrame(judged, "url string, verdict string"), min_support=0.1)
    pairs = {(r.parts, r.verdict) for r in rules if r.confidence == 1}
    assert {(frozenset([f"/a{a}", f"/b{b}"]), "block" if a == b else "allow") for a in (0, 1) for b in (0, 1)} <= pairs


def test_parts_that_come_together_stand_for_each_other(spark):
    """Thirty words come together in URLs of both verdicts, nine in ten of them blocked."""
    words = [f"w{j}" for j in range(30)]
    judged = [(f"http://a.net/{'/'.join(words)}/{i}", "allow" if i % 20 == 0 else "block") for i in range(200)]
    judged += [(f"http://a.net/{i}", "allow") for i in range(200, 400)]
    rules = urls.mine_rules(spark.createDataFrame(judged, "url string, verdict string"))
    asked = spark.createDataFrame([("http://b.org/w7",), ("http://b.org/w29",), ("http://b.org/w30",)], "url string")
    assert [r["v"] for r in urls.judge_urls(asked, rules, "v").collect()] == ["block", "block", "allow"]
