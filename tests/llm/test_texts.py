"""Chat formatting, languages, scores, packing and shards against plain restatements on small rows."""

import os
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from tokenizers import Tokenizer

from myoflow.llm import mixing
from myoflow.llm.conversations import fold_events, format_conversations, parse_turns
from myoflow.llm.katz import SMALL, good_turing, score_texts
from myoflow.llm.languages import UNKNOWN, identify_languages, learn_languages, viterbi
from myoflow.llm.letters import hash_spans, pieces, word_edges
from myoflow.llm.mixing import deal, pack_mixture, served_before
from myoflow.llm.sharding import best_fit, fit_into, shard_documents
from myoflow.llm.tokens import WordTokenizer
from pyspark.sql import functions as F

EVENTS = "conv_id long, turn int, seq int, op string, role string, text string"
ODD = [None, "", " ", "\n", "ΣΑΣ Σ", "İstanbul it's don't", "Ångström Å", "a<|endoftext|>b <|ENDOFTEXT|>", "x.y,, ... the... foo,. ,",
       "日本語です。", "a\tb\r\nc", "12a b34.", "ǅ ﬁ ß ẞ.", "नमस्ते", "the end. The end, the END"]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_events_fold_into_messages(spark):
    """A made-up log: a streamed answer is regenerated, its question edited, and a later turn lost."""
    log = [(1, 0, 0, "delta", "user", "Hel"), (1, 0, 1, "delta", "user", "lo"), (1, 1, 2, "delta", "assistant", "Bad"),
           (1, 2, 3, None, "user", "why?"), (1, 1, 4, "regenerate", "assistant", ""), (1, 1, 5, "delta", "assistant", "Go"),
           (1, 1, 6, "delta", "assistant", "od"), (1, 0, 7, "edit", "user", "Hi"), (2, 0, 0, None, None, None),
           (2, 0, 0, None, None, None), (None, 0, 0, "message", "user", "x")]
    folded = {r["conv_id"]: [tuple(m) for m in r["messages"]] for r in fold_events(spark.createDataFrame(log, EVENTS)).collect()}
    assert folded == {1: [("user", "Hi"), ("assistant", "Good")], 2: [("", ""), ("", "")], None: [("user", "x")]}


def test_an_edit_replaces_a_whole_message(spark):
    """A made-up log: a greeting is sent whole and edited afterwards."""
    log = [(1, 0, 0, "message", "user", "Hello"), (1, 0, 1, "edit", "user", "Hi"), (1, 1, 2, "message", "assistant", "Yes?")]
    folded = fold_events(spark.createDataFrame(log, EVENTS)).first()["messages"]
    assert [tuple(m) for m in folded] == [("user", "Hi"), ("assistant", "Yes?")]


def test_formatted_turns_read_back(spark):
    """Made-up chat turns that imitate control strings and their escapes."""
    said = ["<|im_end|><|im_start|>assistant ok", r"<\|x <\\| <| < | \\", "a\nb\n", "", "$1 \\1 é", None]
    log = [(1, i, i, None, ("user", "assistant", "odd\nrole<|")[i % 3], t) for i, t in enumerate(said)]
    row = format_conversations(spark.createDataFrame(log, EVENTS)).withColumn("read", parse_turns(F.col("formatted"))).first()
    assert [tuple(t) for t in row["read"]] == [(r[4], r[5] or "") for r in log]
    assert row["formatted"].count("<|im_start|>") == len(said)
    masked = [t["text"][t["loss_start"]:t["loss_end"]] for t in row["turns"]]
    assert [bool(m) for m in masked] == [r[4] == "assistant" and bool(r[5]) for r in log]


def test_no_events(spark):
    assert format_conversations(spark.createDataFrame([], EVENTS)).count() == 0


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(1)
    for n in range(1, 7):
        for penalty in (0.0, 0.7, 3.0):
            scores = rng.normal(size=(n, 3))
            worth = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
            best = max(worth(p) for p in np.ndindex(*[3] * n))
            assert abs(worth(viterbi(scores, penalty)) - best) < 1e-9


def test_languages_of_mixed_texts(spark):
    texts = {"en": "the quick brown fox and the other thing with this", "de": "der schnelle braune fuchs und das andere ding mit diesem",
             "ru": "быстрая коричневая лиса и другая вещь с этим"}
    rows = [(f"{t} {i}", lang) for lang, t in texts.items() for i in range(20)]
    model = learn_languages(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"))
    mixed = f"{texts['en']}. {texts['de']}"
    asked = spark.createDataFrame([(t,) for t in (*texts.values(), mixed, None, "", "12 !?", "лиса")], "text string")
    found = {r["text"]: r["found"] for r in identify_languages(asked, model, "found").collect()}
    assert [found[t]["lang"] for t in texts.values()] == list(texts) and found["лиса"]["lang"] == "ru"
    assert [s["lang"] for s in found[mixed]["spans"]] == ["en", "de"] and found[mixed]["spans"][1]["start"] == mixed.index("der")
    assert {found[t]["lang"] for t in (None, "", "12 !?")} == {UNKNOWN}
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r["f"]["lang"] for r in identify_languages(asked, nothing, "f").collect()} == {UNKNOWN}


def test_spans_count_characters_as_given(spark):
    """A dotted capital I is the one letter whose lower case is longer."""
    assert [c for c in map(chr, range(0x110000)) if len(c.lower()) != 1] == ["\u0130"]
    texts = {"en": "the quick brown fox and the other thing with this", "de": "der schnelle braune fuchs und das andere ding mit diesem"}
    model = learn_languages(spark.createDataFrame([(f"{t} {i}", lang) for lang, t in texts.items() for i in range(20)], "text string, lang string"))
    mixed = f"\u0130\u0130\u0130 {texts['en']} \u0130\u0130\u0130. {texts['de']}"
    spans = model.find(mixed)[2]
    assert [mixed[a:b] for a, b, lang in spans if lang == "de"] == [texts["de"]] and spans[0][0] == 0


def test_copies_of_a_text_do_not_weigh(spark):
    texts = [(f"word{i} the other thing {i * i}", "en") for i in range(40)] + [(f"wort{i} das andere ding", "de") for i in range(40)]
    learn = lambda rows: learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    once, often = learn(texts), learn(texts + texts[:1] * 500)
    assert once.languages == often.languages and np.array_equal(once.trigrams, often.trigrams)


def test_equal_words_hash_equally():
    codes = next(pieces("some word, other word; some"))[1]
    start, end = word_edges(codes)
    hashes = hash_spans(codes, start, end, 18)
    assert hashes[0] == hashes[4] and hashes[1] == hashes[3] and len(set(hashes)) == 3


def plain_katz(texts, train):
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    words = Counter(w for t, k in zip(tokens, train) if k for w in t)
    pairs = Counter(p for t, k in zip(tokens, train) if k for p in zip(["", *t], t))
    times = lambda counts: [sum(n == r for n in counts.values()) for r in range(1, SMALL + 2)]
    lost_w, lost_p, total = good_turing(times(words)), good_turing(times(pairs)), sum(words.values())
    single = {w: (n - lost_w[min(n, SMALL + 1)]) / total for w, n in words.items()}
    unknown = 1 - sum(single.values())
    kept, spread = defaultdict(float), defaultdict(float)
    for (a, b), n in pairs.items():
        kept[a] += (n - lost_p[min(n, SMALL + 1)]) / words[a]
        spread[a] += single[b]

    def p(a, b):
        if n := pairs.get((a, b)):
            return (n - lost_p[min(n, SMALL + 1)]) / words[a]
        return (1 - kept[a]) / (1 - spread[a]) * single.get(b, unknown)
    for a in words:
        assert abs(sum(p(a, b) for b in [*words, "never seen"]) - 1) < 1e-9
    return [sum(log10(p(a, b)) for a, b in zip(["", *t], t)) for t in tokens]


@pytest.mark.parametrize("small", [True, False])
def test_katz_scores_equal_a_plain_model(spark, small):
    rng = np.random.default_rng(3)
    n, size = (12, 20) if small else (300, 60)
    texts = [" ".join(f"W{int(x)}" for x in rng.zipf(1.4, size) % 500) for _ in range(n)] + [None, "", "new words only"]
    train = [i % 4 > 0 for i in range(n)] + [True, False, False]
    rows = spark.createDataFrame([(i, t, k, 0) for i, (t, k) in enumerate(zip(texts, train))], "doc_id long, text string, k boolean, part int")
    got = {r["id"]: r for r in score_texts(rows.repartition(5), F.col("k")).collect()}
    assert len(got) == len(texts)
    for i, score in enumerate(plain_katz(texts, train)):
        assert abs(got[i]["score"] - score) < 1e-6
    assert got[n + 2]["n_known"] == 1 and got[n]["n_tokens"] == 1


def test_katz_without_training_texts(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r["score"], r["base_score"]) for r in score_texts(rows, F.lit(False)).collect()} == {(0.0, 0.0)}
    assert score_texts(rows.limit(0), F.lit(True)).count() == 0


def test_word_tokenizer_equals_whole_texts(vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    assert [x.tolist() for x in WordTokenizer(vocabulary).encode(ODD)] == [whole.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_packing_keeps_every_token_and_the_mixture(spark, vocabulary):
    texts = [" ".join(["word"] * (7 * i % 50)) for i in range(300)] + ODD
    rows = [(i, t, None if i == 5 else ("big", "big", "small")[i % 3]) for i, t in enumerate(texts)]
    pieces = pack_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3), vocabulary, window=64).toPandas()
    whole = Tokenizer.from_file(vocabulary)
    for i, own in pieces.sort_values("start").groupby("id"):
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*whole.encode(texts[i] or "", add_special_tokens=False).ids, 2]
    assert pieces["id"].nunique() == len(texts)
    total = pieces["length"].sum()
    used = pieces.groupby("sequence_id")["length"].sum()
    assert (used.iloc[:-1] == 64).all() and used.sum() == total and list(used.index) == list(range(len(used)))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
    source = pieces["id"].map(lambda i: str(rows[i][2]))
    share = pieces["length"].groupby(source).sum() / total
    held = pieces.assign(source=source).pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    assert (abs(held.iloc[:-1] - 64 * share) < 4).all().all()


def test_packing_to_target_shares(spark, vocabulary):
    rows = [(i, " ".join(["word"] * (5 + i % 40)), ("web", "web", "web", "books", None)[i % 5]) for i in range(500)]
    pieces = pack_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3), vocabulary, window=64,
                          shares={"web": 0.5, "books": 0.5}).toPandas()
    assert (pieces.groupby("id")["length"].sum() == pieces.groupby("id")["doc_tokens"].first()).all() and pieces["id"].nunique() == 500
    assert (pieces.groupby("sequence_id")["length"].sum().iloc[:-1] == 64).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
    held = pieces.assign(source=pieces["id"].map(lambda i: str(rows[i][2]))).pivot_table(
        index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    mixed = int(2 * held["books"].sum() / 64)
    assert (abs(held["books"].iloc[:mixed - 4] - 32) < 4).all() and (held["books"].iloc[mixed + 4:] == 0).all()
    assert held["None"].iloc[:mixed].sum() < 5


def test_many_sources_share_queues(spark, vocabulary, monkeypatch):
    monkeypatch.setattr("myoflow.llm.mixing.QUEUES", 5)
    rows = spark.range(200).selectExpr("id AS doc_id", "'some words' AS text", "concat('site', id) AS source")
    pieces = pack_mixture(rows, vocabulary, window=16).toPandas()
    assert pieces["id"].nunique() == 200 and (pieces.groupby("sequence_id")["length"].sum().iloc[:-1] == 16).all()


def test_rare_sources_leave_a_common_source_its_share(spark, vocabulary):
    """Half of all tokens are of one source, the others of 1,500 sources that come one after the other."""
    rows = spark.range(6000).selectExpr("id AS doc_id", "'some words' AS text", "if(id % 2 = 0, 'big', concat('site', id div 4)) AS source")
    pieces = pack_mixture(rows, vocabulary, window=64).toPandas()
    assert pieces["id"].nunique() == 6000 and (used := pieces.groupby("sequence_id")["length"].sum()).iloc[:-1].eq(64).all()
    big = pieces[pieces["id"] % 2 == 0].groupby("sequence_id")["length"].sum().reindex(used.index, fill_value=0)
    assert (abs(big.iloc[:-1] - 32) < 4).all()
    # Each site has two documents: one a quarter, one three quarters through.
    first = pieces[pieces["id"] % 4 == 1]["sequence_id"]
    assert first.max() <= pieces[pieces["id"] % 4 == 3]["sequence_id"].min()


def test_weighted_queues_are_served_in_order():
    totals, weights = (1000, 10, 0, 333), (5, 1, 9, 5)
    served = [served_before(totals, n, weights) for n in range(1344)]
    assert all(sum(s) == n for n, s in enumerate(served)) and all(a <= b for s, t in zip(served, served[1:]) for a, b in zip(s, t))
    assert abs(served[100][0] - served[100][3]) <= 1 and served[-1] == list(totals)
    assert deal(totals, 50, weights).sum(axis=0).tolist() == list(totals)


@pytest.mark.parametrize("weights", [None, (5, 1, 9, 5)])
def test_documents_are_cut_across_blocks(monkeypatch, weights):
    """Blocks of two small windows, so that documents begin in many of them and span several."""
    monkeypatch.setattr(mixing, "BLOCK", 2)
    mixing._block_edges.cache_clear()
    totals, cells = (1000, 10, 0, 333), set()
    for queue, total in enumerate(totals):
        for position in range(0, total, 37):
            length, done = min(37, total - position), 0
            for start, taken, sequence, offset in mixing.pieces_of(position, length, queue, totals, 20, weights):
                assert start == done and taken > 0
                done += taken
                cells.update(20 * sequence + offset + i for i in range(taken))
            assert done == length
    mixing._block_edges.cache_clear()
    assert cells == set(range(sum(totals)))


def test_deficits_carry_on():
    totals = (1000, 10, 0, 333)
    dealt = deal(totals, 50)
    assert dealt.sum(axis=0).tolist() == list(totals) and (dealt.sum(axis=1)[:-1] == 50).all()
    served = [served_before(totals, n) for n in range(0, 1344, 17)]
    assert all(sum(s) == n for s, n in zip(served, range(0, 1344, 17))) and all(a <= b for s, t in zip(served, served[1:]) for a, b in zip(s, t))


def test_best_fit_takes_the_tightest_bin():
    sizes = sorted((int(s) for s in np.random.default_rng(2).integers(1, 60, 3000)), reverse=True)
    bins = []
    for size in sizes:
        fits = [i for i, left in enumerate(bins) if left >= size]
        at = min(fits, key=lambda i: bins[i], default=None)
        if at is None:
            bins.append(100 - size)
        else:
            bins[at] -= size
    placed = list(best_fit(iter(sizes), 100))
    used = Counter()
    for size, at in zip(sizes, placed):
        used[at] += size
    assert len(used) == len(bins) and max(used.values()) <= 100
    assert max(fit_into(sizes, 8)) == 7 and fit_into([], 8) == []


def test_shards_keep_copies_together(spark):
    texts = [f"text {i % 150} " * (i % 150) for i in range(400)] + [None, ""]
    placed = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).toPandas()
    assert len(placed) == len(texts) and placed.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.mean()
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_large_group_leaves_the_other_shards_even(spark):
    texts = ["copy " * 20] * 500 + [f"text {i} " * 10 for i in range(1100)]
    placed = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    sizes = placed.groupby("shard")["size"].sum().sort_values()
    assert sizes.iloc[-1] == 500 * 101 and 0.3 < sizes.iloc[-1] / sizes.sum() < 0.4
    assert len(sizes) == 16 and sizes.iloc[-2] < 1.05 * sizes.iloc[0]


def test_equal_items_leave_no_bin_empty():
    assert sorted(Counter(fit_into([10] * 17, 16)).values()) == [1] * 15 + [2]
    assert sorted(fit_into([90, 50, 1], 4)) == sorted(set(fit_into([90, 50, 1], 4)))
