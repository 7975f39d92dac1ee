"""Keep or reject documents by simple rules and a learned score over text
statistics.

Two plain rules reject a text outright: fewer than 50 words, or more than half
of its words inside repeated three-word passages. The rest is judged by
boosted trees over ratios such as symbols per word. They learn from labelled
documents; where a statistic can only be a fault (symbols, repeats, shouting),
the score is forced never to rise with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import boosting
from ledgerlake.llm.common import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_SCORE = 0.5
LABEL_LIMIT = 10_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Ratios the trees see, and how the score may react to a higher value:
# -1 never better, 0 either way.
DIRECTIONS = {
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": -1,
    "exclamations_per_word": -1,
    "digit_share": 0,
    "sentence_ends_per_word": 0,
    "words_per_line": 0,
    "distinct_word_share": 0,
}

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pairs = np.unique(code[:-1] * len(ids) + code[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(ids) + code[2:], return_inverse=True,
                                 return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def measure(text: bytes | None) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the ratios of ``DIRECTIONS`` of one UTF-8
    text."""
    text = text or b""
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    # Bytes 0x80 to 0xBF continue a character; every other byte begins one.
    starts = np.frombuffer(joined, np.int8) >= -64
    chars = int(np.count_nonzero(starts))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeats = repeated_words(words)
    counts = [n, chars, symbols, len(lines) - len(set(lines)), repeats]
    per_word, per_char, per_line = max(n, 1), max(chars, 1), max(len(lines), 1)
    ratios = [
        chars / per_word,
        symbols / per_word,
        counts[3] / per_line,
        repeats / per_word,
        (len(joined) - len(joined.translate(None, CAPITALS))) / per_char,
        joined.count(b"!") / per_word,
        (len(joined) - len(joined.translate(None, DIGITS))) / per_char,
        (joined.count(b".") + joined.count(b"?")) / per_word,
        n / per_line,
        len(set(words)) / per_word,
    ]
    return counts, ratios


def fit_quality_trees(documents: DataFrame, labels: DataFrame,
                      limit: int = LABEL_LIMIT) -> boosting.TreeEnsemble:
    """Learn from the labelled documents that come first by a hash of their id,
    ``limit`` at most, so that the driver holds a bounded table of ratios."""
    marked = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    @F.pandas_udf("array<double>")
    def ratios(text: pd.Series) -> pd.Series:
        return text.map(lambda x: measure(x)[1])

    rows = (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .where("text is not null")
            .join(F.broadcast(marked), "doc_id")
            .select("doc_id", "good", ratios("text").alias("ratios"))
            .orderBy("doc_id", "ratios").limit(2 * limit).toPandas())
    directions = np.array(list(DIRECTIONS.values()))
    x = np.array(rows["ratios"].tolist(), float).reshape(-1, len(directions))
    return boosting.fit(x, rows["good"].to_numpy(float), directions)


def judge_quality(documents: DataFrame, model: boosting.TreeEnsemble,
                  min_score: float = MIN_SCORE) -> DataFrame:
    """``documents`` in a column ``row`` (a struct of all their columns), with
    the counts, ``base_failed``, ``score`` (0 to 1, higher is better) and
    ``kept``.

    Every row comes back once. A null or empty text has no words and fails the
    base rules. A model learned from no labels, or from labels of one kind,
    gives every text 0.5, so only the base rules reject.
    """
    names = [*COUNTS, "score"]

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS) + ", score double")
    def verdict(text: pd.Series) -> pd.DataFrame:
        measured = [measure(x) for x in text]
        counts = np.array([m[0] for m in measured], np.int64).reshape(-1, len(COUNTS))
        ratios = np.array([m[1] for m in measured], float).reshape(-1, len(DIRECTIONS))
        return pd.DataFrame(dict(zip(names, [*counts.T, model.probability(ratios)])))

    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (documents.select(F.struct("*").alias("row"),
                             verdict(F.col("text").cast("binary")).alias("found"))
            .select("row", "found.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = judge_quality(documents, fit_quality_trees(documents, labels))
    return judged.where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality_trees(documents, read_table(spark, tables_dir, "labels"))
    return judge_quality(documents, model).select(
        "row.doc_id", *COUNTS, "base_failed", "kept", "score")
