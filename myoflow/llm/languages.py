"""Languages of texts and of the spans of mixed texts.

A word's script leaves the languages that are written in it. Each of them scores
the word by its letter trigrams, and Viterbi finds the sequence of languages with
the highest sum of scores, less a penalty for every switch. A text's language is
the one with the most letters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.llm.frames import id_remainder, read, sample_rows
from myoflow.llm.letters import pieces, word_edges

UNKNOWN = "und"
#: Texts that the trigram scores are learnt from, at most about so many.
TRAINING_ROWS = 20_000
#: In natural logarithms of probability: a switch must be worth a few words.
SWITCH_PENALTY = 12.0
#: Share of a language's words from which a script counts as its own.
SCRIPT_SHARE = 0.01
_BITS = 16
#: First code points of script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai,
#: others, Georgian, Hangul Jamo, others, Latin, Greek, others, Kana, Han, others, Hangul, others.
SCRIPT_STARTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0xE80, 0x10A0, 0x1100, 0x1200, 0x1E00,
                          0x1F00, 0x2000, 0x3040, 0x3400, 0xA000, 0xAC00, 0xD7B0])
#: The script of each range, by the number of the first range that has it.
SCRIPT_OF = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 8, 0, 1, 8, 15, 16, 8, 10, 8])
FOUND = "lang string, score double, spans array<struct<start:int,end:int,lang:string>>"


def _trigrams(codes: np.ndarray) -> np.ndarray:
    """The hash of each three neighbouring characters."""
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - _BITS)


def _scripts(codes: np.ndarray) -> np.ndarray:
    return SCRIPT_OF[np.searchsorted(SCRIPT_STARTS, codes, side="right") - 1]


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word (words x languages) in the best sequence."""
    best = int(scores.sum(axis=0).argmax())
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], axis=0)])
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), best)  # no stretch of words gains enough elsewhere to pay for a switch
    totals, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(totals)
        leader, floor = totals.index(top), top - penalty
        came.append([i if total >= floor else leader for i, total in enumerate(totals)])
        totals = [max(total, floor) + score for total, score in zip(totals, row)]
    path = [totals.index(max(totals))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # trigram hashes x languages: logarithms of probability
    written_in: np.ndarray  # scripts x languages

    def words(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and scores of each word of ``text``."""
        starts, ends, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, len(self.languages)))]
        for at, codes in pieces(text):
            start, end = word_edges(codes)
            if not len(start):
                continue
            sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(self.trigrams[_trigrams(codes)], axis=0)])
            allowed = self.written_in[_scripts(codes[start])]
            allowed |= ~allowed.any(axis=1, keepdims=True)
            scores.append(np.where(allowed, sums[end - 1] - sums[start - 1], -1e6))
            starts.append(start + at - 1)
            ends.append(end + at - 1)
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(scores)

    @staticmethod
    def _as_given(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` for places in its lower case, in which a dotted capital I takes two characters."""
        if "\u0130" not in text:
            return starts, ends
        upto = np.cumsum(1 + (np.frombuffer(text.encode("utf-32-le", "replace"), "<u4") == 0x130))
        return np.searchsorted(upto, starts, side="right"), np.searchsorted(upto, ends - 1, side="right") + 1

    def find(self, text: str | None, penalty: float = SWITCH_PENALTY) -> tuple[str, float, list[tuple[int, int, str]]]:
        """The language of ``text``, its share of the letters, and the spans of all languages."""
        starts, ends, scores = self.words(text)
        if not len(starts) or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, []
        path = viterbi(scores, penalty)
        letters = np.bincount(path, ends - starts)
        starts, ends = self._as_given(text, starts, ends)
        first = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]]))
        last = np.concatenate([first[1:], [len(path)]]) - 1
        spans = [(int(starts[a]), int(ends[b]), self.languages[path[a]]) for a, b in zip(first, last)]
        return self.languages[letters.argmax()], float(letters.max() / letters.sum()), spans


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trigrams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << _BITS, np.int64))
    scripts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(SCRIPT_OF), np.int64))
    for frame in frames:
        for text, lang in zip(frame["text"], frame["lang"]):
            for _, codes in pieces(text):
                trigrams[lang] += np.bincount(_trigrams(codes), minlength=1 << _BITS)
                scripts[lang] += np.bincount(_scripts(codes[word_edges(codes)[0]]), minlength=len(SCRIPT_OF))
    for kind, counts in (("trigram", trigrams), ("script", scripts)):
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"kind": kind, "lang": lang, "number": at, "n": n[at]})


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Trigram scores of each language in ``docs``, from about ``rows`` of its
    distinct texts at most: copies of a text weigh no more than one. Texts
    without a language are left out."""
    known = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("lang is not null")
    distinct = known.agg(F.approx_count_distinct(F.xxhash64("text", "lang"))).first()[0]
    drawn = sample_rows(known, "text", rows, distinct).dropDuplicates().repartition(docs.sparkSession.sparkContext.defaultParallelism)
    counts = (drawn.mapInPandas(_count, "kind string, lang string, number long, n long")
              .groupBy("kind", "lang", "number").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())

    def table(kind: str, size: int) -> np.ndarray:
        part, n = counts[counts["kind"] == kind], np.zeros((size, len(languages)))
        n[part["number"], np.searchsorted(languages, part["lang"])] = part["n"]
        return n
    trigrams, scripts = table("trigram", 1 << _BITS) + 0.5, table("script", len(SCRIPT_OF))
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)), scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, into: str, text: str = "text") -> DataFrame:
    """Add column ``into``: the text's language, its share of the letters (0 to
    1) and the spans of all languages in it (characters, ends excluded).

    The language is ``und``, with score 0, for a null text, a text without
    letters, and if the model knows no language.
    """
    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.find(t) for t in texts], columns=["lang", "score", "spans"])
    return docs.withColumn(into, find(F.col(text)))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    docs = read(spark, base_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)), "found")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score"))
