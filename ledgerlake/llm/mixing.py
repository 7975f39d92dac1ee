"""Mix sources to target weights, counted in words.

Each source's documents are laid end to end in a seeded random order and cut
into blocks of one word, so that a source of a few words keeps its share beside
any other. The mix has as many blocks as all sources together hold. Each goes to
the source with the highest quotient target / (2 * blocks so far + 1), which is
Sainte-Laguë's method, and the awards are dealt to the mix's shards in turn, so
every shard has a run of each source in about the target proportions. A source
gives its blocks from the front of its random order; one that owes more than it
has starts again from the front.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import piece_count, read_table, row_hash, stored, word_count

MAX_REPEATS = 3
MIX_SHARDS = 64
PARTS = 4096  # pieces of a source's random order that are summed on their own, at least


def repeating_weights(sources: Iterable[str | None]) -> dict[str | None, float]:
    """5, 2, 1 and again, by the sources' names; a null source comes last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: (5.0, 2.0, 1.0)[k % 3] for k, source in enumerate(ordered)}


def share_out(sizes: dict, weights: dict, max_repeats: int = MAX_REPEATS) -> dict:
    """Words that each source owes so that all owe as much as there is. No
    source owes over ``max_repeats`` times its size; what it cannot give is
    shared by weight among the others."""
    targets, rest = {}, float(sum(sizes.values()))
    open_sources = {s for s in sizes if weights.get(s, 0) > 0}
    while open_sources:
        per_weight = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if per_weight * weights[s] > max_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s]) if full else per_weight * weights[s]
        rest -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    return {s: targets.get(s, 0.0) for s in sizes}


def _highest_quotients(targets: np.ndarray, blocks: int) -> np.ndarray:
    """How many of the ``blocks`` highest quotients each target has. The quotient
    of the last one is bisected, so the time hardly depends on their number."""
    low, high = targets.sum() / (2 * (blocks + len(targets))), 2 * targets.max()
    while low < (middle := (low + high) / 2) < high:
        if np.floor((targets / middle + 1) / 2).sum() > blocks:
            low = middle
        else:
            high = middle
    # Quotients next to the bound are compared themselves, as rounding may misplace them.
    won = np.maximum(np.floor((targets / high + 1) / 2) - 1, 0).astype(np.int64)
    near = targets[:, None] / (2 * (won[:, None] + np.arange(4)) + 1)
    best = np.argsort(-near, axis=None, kind="stable")[:blocks - won.sum()]
    return won + np.bincount(best // 4, minlength=len(targets))


def award_blocks(targets: dict, blocks: int, shards: int) -> dict:
    """Blocks of each source after each shard, as running totals."""
    names = [s for s in targets if targets[s] > 0]
    open_targets = np.array([targets[s] for s in names], float)
    totals = [_highest_quotients(open_targets, blocks * (k + 1) // shards).tolist() if names else [] for k in range(shards)]
    return {s: [0] * shards for s in targets} | {s: list(won) for s, won in zip(names, zip(*totals))}


def mix_sources(rows: DataFrame, weigh: Callable[[Iterable[str | None]], dict] = repeating_weights,
                seed: int = 11, shards: int = MIX_SHARDS) -> DataFrame:
    """What a mix takes of every row of ``rows``, which needs the columns
    ``source`` and ``size``.

    Returns each row once as a struct ``row``, with ``source_size``, ``target``,
    ``taken`` (of its size, repeats counted) and ``shard``, where its first word
    goes (null if nothing is taken). At most two rows of a source are taken in
    part. The driver holds one total per source, as ``weigh`` must name each.
    The result depends on the rows and the seed only.
    """
    laid = rows.select(F.struct("*").alias("row"), "source", "size", row_hash(rows, seed).alias("h"))
    # A name that is never null lets the window and the join below share one shuffle.
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    laid = laid.withColumns({"name": named, "part": F.pmod("h", F.lit(piece_count(rows, PARTS))).cast("int")})
    parts = stored(laid.groupBy("source", "name", "part").agg(F.sum("size").alias("n")))
    sizes = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    total = sum(sizes.values())
    targets = share_out(sizes, weigh(sizes))
    awarded = award_blocks(targets, total, shards)
    plan = [(s, sizes[s], targets[s], [min(n, MAX_REPEATS * sizes[s]) for n in awarded[s]]) for s in sizes]
    plan = F.broadcast(rows.sparkSession.createDataFrame(
        plan, f"plan_source {rows.schema['source'].dataType.simpleString()}, "
              "source_size bigint, target double, ends array<bigint>"))

    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("name", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("name", "part").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    placed = (laid.withColumn("inside", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(starts, ["name", "part"])
              .join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
              .withColumn("at", F.col("start") + F.col("inside"))
              .withColumn("due", F.element_at("ends", -1)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("due") / F.col("source_size"))).otherwise(0)
    last = F.col("due") - F.col("whole") * F.col("source_size") - F.col("at")
    return (placed.withColumn("whole", whole)
            .withColumn("taken", F.col("whole") * F.col("size") + F.least(F.greatest(last, F.lit(0)), F.col("size")))
            .select("row", "source_size", "target", F.col("taken").cast("long").alias("taken"),
                    F.when(F.col("taken") > 0, F.size(F.filter("ends", lambda e: e <= F.col("at")))).alias("shard")))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents that a mix takes, with their own columns, repeated as often
    as it takes them. Documents taken in part stay if at least half is taken.
    A missing ``source`` column is an error; a null source is one of its own."""
    sized = documents.select(F.struct("*").alias("own"), "source", word_count(F.col("text")).alias("size"))
    copies = F.floor(F.col("taken") / F.greatest("row.size", F.lit(1)) + 0.5).cast("int")
    return (mix_sources(sized).withColumn("copies", copies).where("copies > 0")
            .select("row.own", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("own.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    sized = stored(read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized).select("row.doc_id", "row.size", "source_size", "target", "taken", "shard")
