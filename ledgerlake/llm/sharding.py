"""Shuffle rows into shards of exactly equal size, every order equally likely.

The rows fall into blocks. For each block and shard, the number of rows that
travel between them is drawn from the hypergeometric law, the one that a true
shuffle of all rows would follow, so the shards come out at their exact sizes
before any row moves. Each block then orders its rows at random and deals them
out by those counts, and each shard orders what it received at random again.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import piece_count, read_table, row_hash

SHARDS = 24
BLOCKS = 2048  # at least; longer tables get more, and their counts are all that the driver holds
NUMPY_LIMIT = 10 ** 9  # numpy draws from fewer rows than this


def _draw(rng: np.random.Generator, inside: int, outside: int, taken: int) -> int:
    """How many of ``taken`` rows come from ``inside`` when drawn without
    replacement from both parts, for parts of any size."""
    if inside + outside < NUMPY_LIMIT:
        return int(rng.hypergeometric(inside, outside, taken))
    rows = inside + outside
    share = inside / rows
    spread = math.sqrt(taken * share * (1 - share) * (rows - taken) / (rows - 1))
    middle, reach = round(taken * share), int(12 * spread) + 20  # beyond it: under 1e-30
    low = max(middle - reach, taken - outside, 0)
    k = np.arange(low, min(middle + reach, inside, taken) + 1, dtype=float)
    ratio = (inside - k[:-1]) * (taken - k[:-1]) / (k[1:] * (outside - taken + k[1:]))
    weight = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def _spread(rng: np.random.Generator, counts: np.ndarray, taken: int) -> np.ndarray:
    """``taken`` rows drawn from blocks of ``counts`` rows, by block."""
    if counts.sum() < NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(counts, taken, method="marginals")
    half = len(counts) // 2
    if not half:
        return np.array([taken])
    first = _draw(rng, int(counts[:half].sum()), int(counts[half:].sum()), taken)
    return np.concatenate([_spread(rng, counts[:half], first),
                           _spread(rng, counts[half:], taken - first)])


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block (of ``counts`` rows) sends to each shard. Shard
    totals differ by one at most."""
    rng = np.random.default_rng(seed)
    left = np.array(counts, np.int64)
    matrix = np.zeros((len(left), shards), np.int64)
    total = int(left.sum())
    for shard in range(shards):
        size = total * (shard + 1) // shards - total * shard // shards
        matrix[:, shard] = _spread(rng, left, size)
        left -= matrix[:, shard]
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 7,
                        blocks: int | None = None) -> DataFrame:
    """Every row of ``df`` once, as a struct ``row`` with its ``shard`` (from 0)
    and its ``slot`` there (from 0, without gaps).

    The result depends on the rows and the seed only, not on their order or
    their files. Rows that are equal in all columns are numbered first, so each takes
    a way of its own. With fewer rows than shards, some shards stay empty.
    """
    if blocks is None:
        blocks = piece_count(df, BLOCKS)

    def mix(salt: int) -> Column:
        return F.xxhash64("h", F.lit(salt))

    same = F.row_number().over(Window.partitionBy("same").orderBy("same"))
    rows = df.select(F.struct("*").alias("row"), row_hash(df, seed).alias("same")).select(
        "row", F.xxhash64("same", same).alias("h")).select(
        "row", "h", F.pmod(mix(1), F.lit(blocks)).cast("int").alias("block"))
    counts = [0] * blocks
    for block, n in rows.groupBy("block").count().collect():
        counts[block] = n
    ends = communication_matrix(counts, shards, seed).cumsum(axis=1)
    routes = F.broadcast(df.sparkSession.createDataFrame(
        [(block, [int(n) for n in row]) for block, row in enumerate(ends)], "block int, ends array<bigint>"))

    dealt = (rows.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy(mix(2), "h")))
             .join(routes, "block")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
             .withColumn("part", F.pmod(mix(3), F.lit(blocks)).cast("int")))
    sizes = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(sizes.select("shard", "part",
                                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    order = Window.partitionBy("shard", "part").orderBy(mix(4), "h")
    return (dealt.withColumn("rank", F.row_number().over(order)).join(starts, ["shard", "part"])
            .select("row", "shard", (F.col("start") + F.col("rank") - 1).alias("slot")))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with their own columns, plus ``shard`` and ``slot``, which
    replace columns of those names."""
    placed = shuffle_into_shards(documents, shards)
    own = [F.col("row").getField(c).alias(c) for c in documents.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*own, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; shards differ by one row at most."""
    text = F.col("text")
    slim = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(slim).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
