"""Toxic texts by a factorization machine over hashed terms.

Terms are words and the first letters of words. The machine weighs each term and
each pair of terms that a text holds: the products of the terms' factors learn
what an insult means beside the mention of a group, where sums of single weights
cannot tell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.llm.frames import id_remainder, read, sample_rows, unused
from myoflow.llm.letters import hash_spans, pieces, word_edges

#: Labelled texts that the machine is fitted to, at most about so many.
TRAINING_ROWS = 20_000
#: Letters of a word's beginning; a stem is a term whatever follows it.
STEM = 4
FACTORS = 8
EPOCHS = 12
#: Epochs in which single terms are weighed before their pairs: pairs then learn only what single terms can't tell.
SINGLE_EPOCHS = 6
#: Sum of errors that a term must explain to get a weight of its own. Its factors are free of this.
LEAST_ERROR = 10.0
_BITS = 18
_BATCH = 256


def hashed_terms(text: str | None) -> np.ndarray:
    """The distinct terms of ``text``, as numbers below 2 ** 18."""
    found = [np.zeros(0, np.int64)]
    for _, codes in pieces(text):
        start, end = word_edges(codes)
        found.append(hash_spans(codes, start, end, _BITS))
        long = end - start > STEM
        found.append(hash_spans(codes, start[long], start[long] + STEM, _BITS))
    return np.unique(np.concatenate(found))


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # terms x factors
    places: np.ndarray  # the term's row for each hash, or -1

    def score(self, hashes: np.ndarray) -> float:
        """Probability that a text with these terms is toxic."""
        at = self.places[hashes]
        at = at[at >= 0]
        factors = self.factors[at]
        pairs = 0.5 * (factors.sum(axis=0) ** 2 - (factors ** 2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def fit(terms: Sequence[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit a machine to texts given by their hashed terms, all of which it weighs.

    Weights follow the regularized leader, which leaves those of chance at zero.
    Factors follow stochastic gradients with steps that shrink for each factor,
    and that are smaller for long texts: those have so many pairs that full steps
    would learn them by heart.
    """
    rng = np.random.default_rng(seed)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    sizes = np.array([len(t) for t in terms], np.int64)
    # Terms are looked up batch by batch: all texts' places together would take several times the memory of their terms.
    places = np.full(1 << _BITS, -1, np.int32)
    for held in terms:
        places[held] = 0
    hashes = np.flatnonzero(places == 0)
    places[hashes] = np.arange(len(hashes))
    bias, w, v = float(np.log(rate / (1 - rate))), np.zeros(len(hashes)), rng.normal(0, 0.01, (len(hashes), FACTORS)).astype(np.float32)
    pull, seen_w, seen_v = np.zeros(w.shape), np.zeros(w.shape), np.zeros(v.shape, np.float32)
    for epoch in range(EPOCHS if len(hashes) else 0):
        order = rng.permutation(np.flatnonzero(sizes))
        for i in range(0, len(order), _BATCH):
            batch = order[i:i + _BATCH]
            n = sizes[batch]
            starts, row = np.cumsum(n) - n, np.repeat(np.arange(len(batch)), n)
            held = places[np.concatenate([terms[k] for k in batch])]
            # The same entries by term, to sum up what each term gets from the batch.
            by_term = np.argsort(held, kind="stable")
            used, first = np.unique(held[by_term], return_index=True)
            row = row[by_term]
            raw = bias + np.add.reduceat(w[held], starts)
            if epoch >= SINGLE_EPOCHS:
                factors = v[held]
                sums = np.add.reduceat(factors, starts)
                raw += 0.5 * ((sums ** 2).sum(axis=1) - np.add.reduceat((factors ** 2).sum(axis=1), starts))
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]
            if epoch >= SINGLE_EPOCHS:
                damped = (error / np.sqrt(n)).astype(np.float32)
                grad = np.add.reduceat((damped[:, None] * sums)[row], first) - np.add.reduceat(damped[row], first)[:, None] * v[used]
                seen_v[used] += grad ** 2
                v[used] -= 0.05 * grad / (1 + np.sqrt(seen_v[used]))
            grad = np.add.reduceat(error[row], first)
            before, after = np.sqrt(seen_w[used]), np.sqrt(seen_w[used] + grad ** 2)
            pull[used] += grad - (after - before) * w[used]
            seen_w[used] += grad ** 2
            w[used] = -np.sign(pull[used]) * np.maximum(np.abs(pull[used]) - LEAST_ERROR, 0) / (1 + after)
            bias -= 0.1 * error.mean()
    return FactorizationMachine(bias, w, v, places)


def _featurize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"toxic": frame["toxic"], "terms": [hashed_terms(t).astype("<i4").tobytes() for t in frame["text"]]})


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit a machine to ``docs`` whose id has a label (``doc_id``, ``toxic``: 0 or
    1) in ``labels``, about ``rows`` of them at most.

    An id with several labels is toxic if one of them says so. Of several texts with
    one id the first in order is learnt from. Without labels, no text is toxic.
    """
    marked = (labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id"))
              .agg(F.max(toxic).cast("double").alias("toxic")))
    chosen = F.broadcast(sample_rows(marked, "id", rows))  # a few hundred kilobytes at most
    texts = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id")
             .groupBy("id").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text")).orderBy("id"))
    found = texts.select("toxic", "text").mapInPandas(_featurize, "toxic double, terms binary").toArrow()
    return fit([np.frombuffer(t.as_buffer(), "<i4") for t in found["terms"]], found["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, into: str, text: str = "text") -> DataFrame:
    """Add column ``into``: the probability that the text is toxic. Null and empty texts have the base rate."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(hashed_terms(t)) for t in texts], dtype="float64")
    return docs.withColumn(into, score(F.col(text)))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without those that a machine learnt from ``labels`` scores ``limit`` or more. Columns stay as they are."""
    into = unused(docs, "toxicity")
    return score_toxicity(docs, learn_toxicity(docs, labels), into).where(F.col(into) < limit).drop(into)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of them."""
    docs, held_out = read(spark, base_dir, "documents"), id_remainder("doc_id", 5) == 0
    model = learn_toxicity(docs, read(spark, base_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
