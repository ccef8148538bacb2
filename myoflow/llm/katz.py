"""Scores of texts under a word-pair language model with Katz backoff.

A pair of words seen in training has its Good-Turing discounted share of the
first word's occurrences. What the discounts leave is shared among the words
never seen after it, in proportion to their own probabilities; those are
discounted counts too, and what they leave is the probability of all unknown
words together. Each backoff weight divides by exactly the probability that it
spreads, so the probabilities after any word sum to one.

The corpus is tokenized once into blocks of texts. A block asks for the counts of
its distinct words and pairs, each from the one partition that counts it, and
gets its answers in the same order. So words and pairs cross the network once
for each block that holds them, however often they occur, and a very frequent
pair weighs no more than a rare one. There are as many counting partitions as the
corpus needs for each to stay small. A block sends a row only to those that count
one of its keys, so rows never outnumber keys. Counts, answers and backoff weights are
tables in the checkpoint folder.

Words are runs without ASCII white space, with A-Z in lower case. Each text ends
with an end mark, which is also what stands before the next text's first word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.llm.frames import id_remainder, pack, read, unpack
from myoflow.llm.tokens import Numbers
from myoflow.session import materialize

#: Characters of text in a block, unless one text is longer.
BLOCK = 8_000_000
#: Tokens of the corpus for each partition that counts.
COUNTED = 2_000_000
#: Counts up to this one are discounted by Good-Turing; larger ones lose as much as this one does.
SMALL = 5
_END = b""
_WORDS, _PAIRS = 1, 2


def _tokenize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of blocks: their texts, distinct words (hashes) and tokens (places among the words)."""
    first = TaskContext.get().partitionId() << 32
    ids, train, tokens, numbers, size = [], [], [], Numbers([_END]), 0

    def block() -> pd.DataFrame:
        words = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64)
        return pd.DataFrame({"block": [first], "ids": [ids], "train": [train], "lengths": [[len(t) for t in tokens]],
                             "words": [words.tobytes()], "tokens": [pack(np.concatenate(tokens))]})
    for frame in frames:
        for doc_id, text, trains in zip(frame["id"], frame["text"], frame["train"]):
            words = (text or "").encode("utf-8", "replace").lower().split()
            if size and size + len(text or "") > BLOCK:
                yield block()
                ids, train, tokens, numbers, size, first = [], [], [], Numbers([_END]), 0, first + 1
            places = np.zeros(len(words) + 1, np.uint32)
            places[:-1] = np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
            ids.append(doc_id)
            train.append(bool(trains))
            tokens.append(places)
            size += len(text or "") + 1
    if tokens:
        yield block()


class _Block:
    """A block's words and distinct pairs, and the order in which it asks for them."""

    def __init__(self, row, bits: int):
        self.row, self.bits = row, bits
        self.words, self.tokens = np.frombuffer(row.words, np.uint64), unpack(row.tokens).astype(np.int64)
        self.lengths = np.array(row.lengths)
        self.train = np.repeat(np.array(row.train), self.lengths)
        before = np.concatenate([[0], self.tokens[:-1]])
        pairs, self.pair = np.unique(before << 32 | self.tokens, return_inverse=True)
        self.before, self.after = pairs >> 32, pairs & 0xFFFFFFFF
        mixed = (self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.after]) * np.uint64(0xD6E8FEB86659FD93)
        self.keys = {_WORDS: self.words, _PAIRS: mixed ^ mixed >> np.uint64(32)}
        self.counts = {_WORDS: np.bincount(self.tokens[self.train], minlength=len(self.words)),
                       _PAIRS: np.bincount(self.pair[self.train], minlength=len(pairs))}

    def parts(self, keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """An order of ``keys`` by partition, and (partition, start, end) in it."""
        part = (keys & np.uint64((1 << self.bits) - 1)).astype(np.uint32)
        order = np.argsort(part, kind="stable")
        first = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1))
        return order, list(zip(part[order[first]].tolist(), first.tolist(), [*first[1:].tolist(), len(order)]))

    def answers(self, replies: pd.DataFrame, kind: int) -> np.ndarray:
        """The answers to all keys of a kind, in the block's own order."""
        order, _ = self.parts(self.keys[kind])
        found = np.zeros(len(order), np.uint64)
        found[order] = np.concatenate([unpack(v) for v in replies[replies["kind"] == kind].sort_values("part")["totals"]])
        return found


def _short(keys: np.ndarray) -> bytes:
    """48 bits of each key. Beside the partition's number they tell its few million keys apart."""
    return pack(keys >> np.uint64(16))


def _ask(bits: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                block = _Block(row, bits)
                for kind, keys in block.keys.items():
                    order, parts = block.parts(keys)
                    yield pd.DataFrame([(kind, p, row.block, _short(keys[order[a:b]]), pack(block.counts[kind][order[a:b]]))
                                        for p, a, b in parts], columns=["kind", "part", "block", "keys", "counts"])
    return run


def _count(asked: pd.DataFrame) -> pd.DataFrame:
    """Total counts for one partition's keys. The lowest bit of an answer is set for
    the one block that stands for the key when contexts are summed up."""
    asked = asked.sort_values("block")
    keys, counts = [unpack(k) for k in asked["keys"]], np.concatenate([unpack(c) for c in asked["counts"]])
    ends = np.cumsum([len(k) for k in keys])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    trained = np.flatnonzero(counts)[::-1]
    first = np.full(len(distinct), -1)
    first[place[trained]] = trained
    answers = totals[place] << np.uint64(1)
    answers[first[first >= 0]] |= np.uint64(1)
    spectrum = np.bincount(np.minimum(totals, SMALL + 2).astype(np.int64), minlength=SMALL + 3)[1:]
    return pd.DataFrame({"kind": asked["kind"], "part": asked["part"], "block": asked["block"],
                         "totals": [pack(a) for a in np.split(answers, ends[:-1])],
                         "spectrum": [[*spectrum.tolist(), int(totals.sum())]] + [None] * (len(asked) - 1)})


def good_turing(times: list[int]) -> np.ndarray:
    """What a count loses, for counts 0 to SMALL + 1 (which stands for all above),
    from the number of words or pairs seen once, twice ... SMALL + 1 times.

    Too few different counts can't be smoothed so; then each loses the same.
    """
    r, n = np.arange(1, SMALL + 1), np.array(times[:SMALL + 1], float)
    if (n > 0).all() and (above := (SMALL + 1) * n[SMALL] / n[0]) < 1:
        kept = ((r + 1) * n[1:] / n[:-1] / r - above) / (1 - above)
        if ((kept > 0) & (kept < 1)).all():
            lost = r * (1 - kept)
            return np.concatenate([[0], lost, lost[-1:]])
    same = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    return np.concatenate([[0], np.full(SMALL + 1, same)])


class _Model:
    """What all blocks need to know of the counts."""

    def __init__(self, spectra: dict[int, list[int]]):
        words, pairs = (spectra.get(k, [0] * (SMALL + 3)) for k in (_WORDS, _PAIRS))
        self.total, self.distinct = words[-1], sum(words[:-1])
        self.lost_words, self.lost_pairs = good_turing(words), good_turing(pairs)
        self.unknown = float(np.dot(self.lost_words[1:], [*words[:SMALL], sum(words[SMALL:-1])])) / self.total if self.total else 1.0

    def word(self, counts: np.ndarray) -> np.ndarray:
        known = (counts - self.lost_words[np.minimum(counts, SMALL + 1)]) / max(1, self.total)
        return np.where(counts > 0, known, self.unknown)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def _score_seen(model: _Model, bits: int):
    """Scores but for backoff weights, and what the block knows and asks about its contexts."""
    def run(blocks: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block = _Block(next(blocks.itertuples()), bits)
        words = (block.answers(replies, _WORDS) >> np.uint64(1)).astype(np.int64)
        answers = block.answers(replies, _PAIRS)
        pairs, own = (answers >> np.uint64(1)).astype(np.int64), (answers & np.uint64(1)).astype(bool)
        seen, p = pairs > 0, model.word(words)
        kept = pairs - model.lost_pairs[np.minimum(pairs, SMALL + 1)]
        scores = np.log10(np.where(seen, kept / np.maximum(1, words[block.before]), p[block.after]))
        n = len(words)
        mass = np.bincount(block.before[own], kept[own], n)
        spread = np.bincount(block.before[own], p[block.after[own]], n)
        starts = np.concatenate([[0], np.cumsum(block.lengths)[:-1]])
        sums = lambda values: np.add.reduceat(values, starts)
        # Pairs never seen after a known word wait for its backoff weight.
        waiting = ~seen & (words[block.before] > 0)
        tokens = np.flatnonzero(waiting[block.pair])
        doc = np.repeat(np.arange(len(starts)), block.lengths)[tokens]
        asked = np.zeros(n, bool)
        asked[block.before[waiting]] = True
        told = np.flatnonzero(asked | (mass > 0))
        order, parts = block.parts(block.words[told])
        told = told[order]
        place = np.cumsum(asked[told]) - 1
        at = np.zeros(n, np.int64)
        at[told] = place
        row = block.row
        docs = pd.DataFrame({"part": [-1], "block": [row.block], "ids": [row.ids], "train": [row.train], "lengths": [row.lengths],
                             "known": [sums((words > 0)[block.tokens].astype(np.int64))],
                             "base": [sums(model.base(words)[block.tokens])], "score": [sums(scores[block.pair])],
                             "waiting": [pack(doc << 32 | at[block.before[block.pair[tokens]]])]})
        contexts = pd.DataFrame([(p, row.block, _short(block.words[told[a:b]]), pack(asked[told[a:b]]), words[told[a:b]].tobytes(),
                                  mass[told[a:b]].tobytes(), spread[told[a:b]].tobytes()) for p, a, b in parts],
                                columns=["part", "block", "keys", "asked", "counts", "mass", "spread"])
        rows = pd.concat([docs, contexts]).astype(object)
        return rows.where(rows.notna(), None)
    return run


def _weigh(told: pd.DataFrame) -> pd.DataFrame:
    """Logarithms of the backoff weights that blocks ask one partition for."""
    read_all = lambda column, kind: np.concatenate([np.frombuffer(v, kind) for v in told[column]])
    keys, asked = [unpack(k) for k in told["keys"]], [unpack(a).astype(bool) for a in told["asked"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    count = np.zeros(len(distinct))
    count[place] = read_all("counts", np.int64)
    mass, spread = (np.bincount(place, read_all(c, float), len(distinct)) for c in ("mass", "spread"))
    weights = np.log10((1 - mass / np.maximum(count, 1)) / (1 - spread))[place]
    parts = np.split(weights, np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame({"part": told["part"], "block": told["block"], "weights": [w[a].tobytes() for w, a in zip(parts, asked)]})


def _score_all(docs: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
    row, waiting = next(docs.itertuples()), unpack(docs["waiting"].iloc[0])
    log = np.concatenate([np.zeros(0), *(np.frombuffer(w, float) for w in weights.sort_values("part")["weights"])])
    backoff = np.bincount((waiting >> np.uint64(32)).astype(np.int64), log[(waiting & np.uint64(0xFFFFFFFF)).astype(np.int64)], len(row.ids))
    return pd.DataFrame({"id": row.ids, "train": row.train, "n_tokens": row.lengths, "n_known": row.known,
                         "base_score": row.base, "score": row.score + backoff})


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, train, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the rows where ``train`` is true. ``score`` is the
    logarithm to base 10 of a text's probability under it; ``base_score`` that
    under single words with half a count added to each and to the unknown.
    ``n_known`` counts tokens that training texts hold. A null text is empty and
    has its end as its only token. Without training texts both scores are 0.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    blocks = materialize(rows.mapInPandas(_tokenize, f"block long, ids array<{kind}>, train array<boolean>, lengths array<int>,"
                                                     " words binary, tokens binary"), "blocks")
    total = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    bits = (total // COUNTED).bit_length()
    replies = materialize(
        blocks.mapInPandas(_ask(bits), "kind int, part int, block long, keys binary, counts binary").groupBy("kind", "part")
        .applyInPandas(_count, "kind int, part int, block long, totals binary, spectrum array<long>"), "counts")
    spectra = replies.where("spectrum is not null").groupBy("kind").agg(
        *[F.sum(F.col("spectrum")[i]).alias(f"n{i}") for i in range(SMALL + 3)]).collect()
    model = _Model({r["kind"]: [int(n) for n in r[1:]] for r in spectra})
    seen = materialize(blocks.groupBy("block").cogroup(replies.select("kind", "part", "block", "totals").groupBy("block")).applyInPandas(
        _score_seen(model, bits), f"part int, block long, ids array<{kind}>, train array<boolean>, lengths array<int>,"
        " known array<long>, base array<double>, score array<double>, waiting binary, keys binary, asked binary, counts binary,"
        " mass binary, spread binary"), "seen")
    weights = seen.where("part >= 0").select("part", "block", "keys", "asked", "counts", "mass", "spread").groupBy("part").applyInPandas(
        _weigh, "part int, block long, weights binary")
    return seen.where("part < 0").select("block", "ids", "train", "lengths", "known", "base", "score", "waiting").groupBy("block").cogroup(
        weights.groupBy("block")).applyInPandas(
        _score_all, f"id {kind}, train boolean, n_tokens long, n_known long, base_score double, score double"
    ).withColumn("train_tokens", F.lit(model.total).cast("long"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language model's score of every document, learnt from four fifths of them."""
    held_out = id_remainder("doc_id", 5) == 1
    return score_texts(read(spark, base_dir, "documents"), ~held_out).select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
