"""Score texts for toxicity with a factorization machine over hashed words.

Every word of a text is hashed to a term. The score adds one weight per term
and, for every pair of terms, the product of their factor vectors. So the model
can learn that two words are harmful together, such as an insult beside the name
of a group, though each is harmless alone. A word that the labels say nothing about
is left out, so long texts gather no noise from ordinary words.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table

LABEL_LIMIT = 10_000
TOXIC_SCORE = 0.3
FACTORS = 4
MIN_SURPRISE = 5.0  # standard deviations; with 100,000 words, chance exceeds it under once
PROBE_SURPRISE = 4.0  # from here on a word is searched for partners, also if it changes the share little
# Letters, digits and bytes of non-ASCII characters, with A-Z in lower case;
# every other byte ends a word.
FOLD = bytes(c | 0x20 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> np.ndarray:
    """The distinct hashed words of one UTF-8 text, in rising order."""
    words = set((text or b"").translate(FOLD).split())
    return np.unique(np.fromiter((zlib.crc32(w) for w in words), np.int64, len(words)))


@dataclass(frozen=True)
class FactorizationMachine:
    """``known`` has the hashes that matter, in rising order; ``weight`` and
    ``factors`` have a row for each."""

    bias: float
    known: np.ndarray
    weight: np.ndarray
    factors: np.ndarray

    def score(self, text: bytes | None) -> float:
        own = self.known[np.isin(self.known, terms(text), assume_unique=True)] if len(self.known) else self.known
        at = np.searchsorted(self.known, own)
        v = self.factors[at]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v ** 2).sum(0)).sum())
        odds = self.bias + float(self.weight[at].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _telling_terms(at: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words to learn from, given the word and the text of each occurrence.

    First those whose texts are toxic at least twice or at most half as often as
    the texts without them, by more than chance explains. Then pairs: each of these
    words, and each whose texts are toxic a little more often than others, is held
    against all words beside it. A word that changes the toxic share of its
    texts tells something, and so does the word that it was found beside."""
    times, share = np.bincount(at), toxic.mean()
    hits = np.bincount(at, toxic[row])
    surprise = (hits - times * share) / np.sqrt(times * share * (1 - share))
    others = (toxic.sum() - hits + share) / (len(toxic) - times + 1)
    lift = (hits + share) / (times + 1) / others
    telling = (np.abs(surprise) > MIN_SURPRISE) & ((lift > 2) | (lift < 0.5))
    probes = np.flatnonzero((telling | (surprise > PROBE_SURPRISE)) & (hits > 0) & (hits < times))
    starts = np.searchsorted(row, np.arange(len(toxic) + 1))
    by_word = np.argsort(at, kind="stable")
    ends = np.cumsum(times)
    # Twice the log likelihood ratio that chance exceeds under once in all pairs.
    least = 2 * np.log(2 * max(len(probes), 1) * len(times))
    for word in probes:
        share = hits[word] / times[word]
        # No partner can exceed the ratio of one that marks all the toxic texts, or all others.
        if 2 * max(-hits[word] * np.log(share), (hits[word] - times[word]) * np.log(1 - share)) > least:
            texts = row[by_word[ends[word] - times[word]:ends[word]]]
            bad, good = (np.bincount(np.concatenate([at[starts[t]:starts[t + 1]] for t in texts[toxic[texts] == label]]),
                                     minlength=len(times)) for label in (1, 0))
            known = np.flatnonzero(bad + good)
            bad, good = bad[known], good[known]
            n = bad + good
            ratio = 2 * (bad * np.log(np.maximum(bad, 1) / (n * share))
                         + good * np.log(np.maximum(good, 1) / (n * (1 - share))))
            partners = known[ratio > least]
            telling[partners] = True
            telling[word] |= len(partners) > 0
    return telling


def fit(texts: list[np.ndarray], toxic: np.ndarray, steps: int = 600, rate: float = 0.05,
        ridge: float = 1e-6, pair_ridge: float = 3e-4, seed: int = 5) -> FactorizationMachine:
    """Learn from texts given as their terms.

    Words that tell nothing about the label, alone or beside a telling word, are
    left out first, so they add no noise to long texts. Weights and factors are
    then fitted together with Adam steps over all rows. Factors are held back
    more than weights, so pairs explain only what single words leave open; but little
    enough that a pair in one of a thousand texts is still learned. A text
    without telling words gets the share of toxic labels. Texts with the same
    words count once.
    """
    once = list({(t.tobytes(), y): k for k, (t, y) in enumerate(zip(texts, toxic))}.values())
    texts, toxic = [texts[k] for k in once], toxic[once].astype(np.float32)
    share = (toxic.sum() + 0.1) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    known, at = np.unique(np.concatenate([*texts, np.empty(0, np.int64)]), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    telling = (_telling_terms(at, row, toxic.astype(float)) if len(known) and len(np.unique(toxic)) > 1
               else np.zeros(len(known), bool))
    kept = telling[at]
    known, at, row = known[telling], (np.cumsum(telling) - 1)[at[kept]], row[kept]
    # Only the words that occur are held: by text, and again by word.
    filled, row_starts = np.unique(row, return_index=True)
    row_of_word = row[np.argsort(at, kind="stable")]
    word_starts = np.searchsorted(np.sort(at), np.arange(len(known)))
    weight = np.zeros(len(known), np.float32)
    factors = np.random.default_rng(seed).normal(0, 0.01, (len(known), FACTORS)).astype(np.float32)
    values = [weight, factors]
    speed, energy = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    sums = np.zeros((len(texts), 1 + FACTORS), np.float32)
    for step in range(1, steps + 1 if len(known) else 1):
        own = np.column_stack([weight - 0.5 * (factors ** 2).sum(1), factors])
        sums[filled] = np.add.reduceat(own[at], row_starts)
        odds = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2).sum(1)
        miss = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) / len(toxic)).astype(np.float32)
        pulls = np.column_stack([miss, miss[:, None] * sums[:, 1:]])
        pulls = np.add.reduceat(pulls[row_of_word], word_starts)
        slopes = [pulls[:, 0] + ridge * weight, pulls[:, 1:] - pulls[:, :1] * factors + pair_ridge * factors]
        for value, slope, v, e in zip(values, slopes, speed, energy):
            v += 0.1 * (slope - v)
            e += 0.01 * (slope ** 2 - e)
            value -= rate * (v / (1 - 0.9 ** step)) / (np.sqrt(e / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(bias, known, weight, factors)


def held_out(doc_id: Column) -> Column:
    """One quarter of all ids, never used for learning. A null id is not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame,
                       limit: int = LABEL_LIMIT) -> FactorizationMachine:
    """Learn from labelled documents that are not held out: those that come
    first by a hash of their id, ``limit`` at most, so that the driver holds a
    bounded set of terms."""
    marked = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    @F.pandas_udf("array<bigint>")
    def text_terms(text: pd.Series) -> pd.Series:
        return text.map(terms)

    rows = (documents.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
            .join(F.broadcast(marked), "doc_id").select("doc_id", "toxic", text_terms("text").alias("terms"))
            .orderBy("doc_id", "terms").limit(2 * limit).collect())
    return fit([np.array(r["terms"], np.int64) for r in rows], np.array([r["toxic"] for r in rows], float))


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``documents`` as a struct ``row``, with ``score`` from 0 to 1. Null and
    empty texts, and all texts if the labels were of one kind, get the share of
    toxic labels."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([model.score(x) for x in text], dtype=float)

    return documents.select(F.struct("*").alias("row"), score(F.col("text").cast("binary")).alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(documents, read_table(spark, tables_dir, "labels"))
    return score_toxicity(documents, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
