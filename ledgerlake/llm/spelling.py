"""Group spelling variants: words that are one edit from a much more frequent one.

The words form a trie, kept as a table of edges (beginning of a word, next letter).
A frontier of states goes down the trie level by level. A state stands for all words
that begin with ``own`` and, with one letter changed or added, with ``other``; words
with a common beginning so share one state. It is joined with the edges twice, as
both sides must go on with the same letter. New states start wherever the trie
branches. A state whose two sides are whole words is a pair of neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import lower_ascii, new_folder, stored, written

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5  # how many times more frequent the usual form is, at least


def letter_runs(text: Column) -> Column:
    """The runs of letters in a text, A-Z in lower case; none for null."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(LETTERS), F.lit(0))


def trie_edges(words: DataFrame) -> DataFrame:
    """The trie of ``words(word, n)`` with a row for each node but the root: its
    ``depth``, ``parent``, ``letter``, and ``n`` if it is a whole word."""
    cut = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("depth"))
    ends = F.when(F.col("depth") == F.length("word"), F.col("n"))
    nodes = cut.groupBy("depth", F.substring("word", F.lit(1), F.col("depth")).alias("node")).agg(F.max(ends).alias("n"))
    return nodes.select("node", F.substring("node", F.lit(1), F.col("depth") - 1).alias("parent"),
                        F.substring("node", F.col("depth"), F.lit(1)).alias("letter"), "n", "depth")


def _next_states(edges: DataFrame, depth: int, states: DataFrame | None) -> DataFrame:
    """States whose ``other`` side is ``depth`` letters long."""
    def nodes(name: str, *depths: int) -> DataFrame:
        return edges.where(F.col("depth").isin(*depths)).alias(name)

    def found(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a.node").alias("own"), F.col("a.n").alias("own_n"),
                            F.col("b.node").alias("other"), F.col("b.n").alias("other_n"))

    other = nodes("b", depth)
    # Another letter in the same place. A node has as many children as there are letters, at most.
    changed = found(nodes("a", depth).join(other, (F.col("a.parent") == F.col("b.parent"))
                                           & (F.col("a.letter") < F.col("b.letter"))))
    # The letter of x is added. In a run of equal letters it counts as the last one only.
    added = found(nodes("x", depth - 1).join(other, F.col("x.node") == F.col("b.parent")).join(
        nodes("a", depth - 1), (F.col("a.parent") == F.col("x.parent")) & (F.col("a.letter") == F.col("b.letter"))
        & (F.col("a.letter") != F.col("x.letter"))))
    new = changed.unionAll(added)
    if states is None:
        return new
    on = found(states.alias("s").join(nodes("a", depth - 1, depth), F.col("a.parent") == F.col("s.own")).join(
        other, (F.col("b.parent") == F.col("s.other")) & (F.col("b.letter") == F.col("a.letter"))))
    return new.unionAll(on)


def near_words(words: DataFrame) -> DataFrame:
    """(own, own_n, other, other_n) of every two words of ``words(word, n)`` that
    differ by one letter changed, added or left out; each pair once."""
    folder = new_folder(words.sparkSession, "trie")
    edges = written(trie_edges(words), f"{folder}/edges", "depth")
    # Levels at which the trie branches, as many as the longest word has letters at most.
    branching = {r["depth"] for r in edges.groupBy("parent", "depth").count().where("count > 1")
                 .select("depth").distinct().collect()}
    longer = edges.where("n is not null").alias("b").join(
        edges.where("n is not null").alias("a"), F.col("a.node") == F.col("b.parent"))
    pairs = longer.select(F.col("a.node").alias("own"), F.col("a.n").alias("own_n"),
                          F.col("b.node").alias("other"), F.col("b.n").alias("other_n"))
    depth, states = min(branching, default=0), None
    while depth and (states is not None or depth <= max(branching) + 1):
        states = written(_next_states(edges, depth, states), f"{folder}/{depth}")
        if states.isEmpty():
            states = None
        else:
            pairs = pairs.unionAll(states.where("own_n is not null and other_n is not null"))
        depth += 1
    return pairs


def _roots(forms: DataFrame, ratio: float) -> DataFrame:
    """(word, root) for ``forms(word, form)``: where the chain of forms ends. Each
    pass doubles the links behind a row. Counts grow by ``ratio`` with each link,
    so 64 bits leave room for few."""
    links = 63 / math.log2(ratio)
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(links)) if links > 1 else 0):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: float = RATIO) -> DataFrame:
    """Each word of ``runs(word)`` with its count ``n``, the number of near words
    ``n_near``, its usual ``form``, that one's count, and the ``root``.

    Words of fewer than ``min_length`` characters or ``min_count`` occurrences are
    left out, and so are nulls. The usual form is the most frequent near word, the
    first in code-point order of equal ones, if it is at least ``ratio`` (over 1)
    times as frequent; else null. The root is where the forms lead in the end.
    """
    words = stored(runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count))
    pairs = near_words(words)

    def neighbours(word: str, near: str) -> DataFrame:
        return pairs.select(F.col(word).alias("own"), F.struct(
            (-F.col(f"{near}_n")).alias("less"), F.col(near).alias("word")).alias("near"))

    both = neighbours("own", "other").unionAll(neighbours("other", "own"))
    best = both.groupBy(F.col("own").alias("word")).agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    usual = -F.col("near.less") >= ratio * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.less")).alias("form_n")))
    roots = _roots(judged.where("form is not null"), ratio)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
