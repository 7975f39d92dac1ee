"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of a text's word shingles, so texts that share most shingles differ in
few bits. Documents are linked when their fingerprints differ in at most
``max_bits`` bits, and every chain of links makes one group.

To find the links without comparing all pairs, the bits are dealt into
partitions. If two fingerprints differ in at most d bits and each partition i
has a threshold t(i) with the sum of t(i) + 1 equal to d + 1, some partition
differs in at most t(i) bits (the general pigeonhole principle). Bits that vary
together share a partition, so that partitions are as independent as can be,
and the thresholds are chosen by dynamic programming to keep the estimated
number of probes and candidates low.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import content_key, read_table, stored
from ledgerlake.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Relative cost of writing one probe against checking one candidate pair.
PROBE_COST = 4.0


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = zip(*(words[k:] for k in range(shingle_words)))
    shingles = [b" ".join(g) for g in grams] or [b" ".join(words)]
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(shingles), 1 << 16):
        part = shingles[start:start + (1 << 16)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in part), ">u8", len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(shingles)).tobytes(), "big", signed=True)


def add_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` for
    each row."""

    @F.pandas_udf("bigint")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in text], dtype="int64")

    return documents.select("doc_id", content_key(F.col("text")).alias("text_key"),
                            simhash(F.col("text").cast("binary")).alias("fingerprint"))


@dataclass(frozen=True)
class Partition:
    """Bits (0 is the lowest) and the number of them that may differ, or -1 if
    the partition need not be probed."""

    bits: tuple[int, ...]
    threshold: int


def plan_partitions(distinct: DataFrame, max_bits: int) -> list[Partition]:
    """Partitions and thresholds that fit all the fingerprints of ``distinct``."""

    def add_up(batches):
        # together[i, j]: fingerprints in which bits i and j are both set
        together, rows = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
            together += (bits.T @ bits).astype(np.int64)
            rows += len(bits)
        yield pd.DataFrame({"cell": range(BITS * BITS + 1), "n": [*together.ravel(), rows]})

    cells = (distinct.mapInPandas(add_up, "cell int, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BITS * BITS + 1)
    counts[cells["cell"]] = cells["n"]
    return choose_partitions(counts[:-1].reshape(BITS, BITS), counts[-1], max_bits)


def choose_partitions(together: np.ndarray, rows: float, max_bits: int) -> list[Partition]:
    """The cheapest of the plans with one to ``max_bits`` + 2 partitions."""
    rows = max(rows, 1.0)
    both = together / rows
    one = np.diag(both)
    # same[i, j]: the chance that two fingerprints agree in bit i and in bit j
    same = both ** 2 + (one[:, None] - both) ** 2 + (one - both) ** 2 + (1 - one[:, None] - one + both) ** 2
    agree = one ** 2 + (1 - one) ** 2
    spread = np.sqrt(np.outer(one * (1 - one), one * (1 - one)))
    tied = np.abs(both - np.outer(one, one)) / np.maximum(spread, 1e-9)
    best = (math.inf, [])
    for parts in range(1, max_bits + 3):
        groups = _group_bits(tied, parts)
        costs = [_probe_costs(g, same, agree, tied, rows, max_bits) for g in groups]
        best = min(best, _allocate(groups, costs, max_bits), key=lambda plan: plan[0])
    return best[1]


def _group_bits(tied: np.ndarray, parts: int) -> list[list[int]]:
    """``parts`` groups of about equal size, each grown by the free bit that is
    tied most to those it has."""
    free, groups = set(range(BITS)), []
    for part in range(parts):
        group = [min(free)]
        free.remove(group[0])
        while len(group) < (BITS - sum(map(len, groups))) // (parts - part):
            nearest = max(free, key=lambda b: (tied[b, group].sum(), -b))
            group.append(nearest)
            free.remove(nearest)
        groups.append(group)
    return groups


def _probe_costs(group, same, agree, tied, rows, max_bits) -> list[float]:
    """Cost of each threshold from 0 to ``max_bits`` in one group: its probes
    and the pairs expected to share one. Each bit's chance to agree is taken
    given the earlier bit that it is tied to most."""
    differ = np.zeros(max_bits + 1)  # chance of exactly k differing bits so far
    differ[0] = 1.0
    for at, bit in enumerate(group):
        chance = agree[bit]
        if at:
            near = max(group[:at], key=lambda b: tied[bit, b])
            chance = same[bit, near] / agree[near]
        differ = differ * chance + np.concatenate([[0.0], differ[:-1]]) * (1 - chance)
    pairs = rows * (rows - 1) / 2
    return [PROBE_COST * rows * math.comb(len(group), t) + pairs * differ[:t + 1].sum()
            for t in range(max_bits + 1)]


def _allocate(groups, costs, max_bits) -> tuple[float, list[Partition]]:
    """Thresholds with the least total cost, where those of all groups plus one
    each must add up to ``max_bits`` + 1."""
    plans: dict[int, tuple[float, list[Partition]]] = {0: (0.0, [])}
    for group, cost in zip(groups, costs):
        longer: dict[int, tuple[float, list[Partition]]] = {}
        for used, (total, plan) in plans.items():
            for t in range(-1, max_bits + 1 - used):
                step = (total + (cost[t] if t >= 0 else 0.0), [*plan, Partition(tuple(group), t)])
                if step[0] < longer.get(used + t + 1, (math.inf,))[0]:
                    longer[used + t + 1] = step
        plans = longer
    return plans.get(max_bits + 1, (math.inf, []))


def _probe_masks(plan: list[Partition]) -> list[tuple[int, int]]:
    """(partition, mask) of every probe: the partition's bits but for those that
    are allowed to differ. Two fingerprints with the same masked value meet."""
    return [(k, sum(1 << b for b in part.bits if b not in left_out))
            for k, part in enumerate(plan) if part.threshold >= 0
            for left_out in combinations(part.bits, part.threshold)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, crowd: int | None = None) -> DataFrame:
    """Links (a, b) between the fingerprints of ``distinct`` that join exactly
    those that a chain of steps of at most ``max_bits`` bits joins.

    Fingerprints that meet in a probe are compared pair by pair while that is
    the cheaper way, up to ``crowd`` of them. In a fuller meeting each fingerprint instead names itself
    once for every choice of ``max_bits`` bits left out: all that share such a
    name are within ``max_bits`` of each other, so a link to the smallest of
    them is enough, and the work stays in proportion to their number.
    """
    plan = plan_partitions(distinct, max_bits)
    if crowd is None:  # a pair costs each of its two half as much as a name
        crowd = 2 * math.comb(BITS, max_bits)
    masks = F.array(*(F.struct(F.lit(n).alias("probe"), F.lit(_signed(m)).alias("mask"))
                      for n, (_, m) in enumerate(_probe_masks(plan))))
    probes = (distinct.select("fingerprint", F.explode(masks).alias("p"))
              .select(F.col("p.probe").alias("probe"),
                      F.col("fingerprint").bitwiseAND(F.col("p.mask")).alias("value"), "fingerprint"))
    sizes = probes.groupBy("probe", "value").agg(F.count("*").alias("members")).where("members > 1")
    met = stored(probes.join(sizes, ["probe", "value"]))
    small = met.where(F.col("members") <= crowd)
    pairs = (small.select("probe", "value", F.col("fingerprint").alias("a"))
             .join(small.select("probe", "value", F.col("fingerprint").alias("b")), ["probe", "value"])
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))
    crowded = met.where(F.col("members") > crowd).select("fingerprint").distinct()
    return pairs.unionAll(_links_by_shared_name(crowded, max_bits)).distinct()


def _links_by_shared_name(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    left_out = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("out"), F.lit(-1).alias("last"))
    for k in range(max_bits):
        left_out = (left_out.select("*", F.explode(F.sequence(F.col("last") + 1, F.lit(BITS - max_bits + k)))
                                    .alias("bit"))
                    .select("fingerprint", F.col("out").bitwiseOR(_bit(F.col("bit"))).alias("out"),
                            F.col("bit").alias("last")))
    named = left_out.select("fingerprint", "out",
                            F.col("fingerprint").bitwiseAND(F.bitwise_not("out")).alias("name"))
    least = named.groupBy("out", "name").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n"))
    return (named.join(least.where("n > 1"), ["out", "name"])
            .where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")))


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint``, ``root`` and ``component_id``
    for every row of ``documents(doc_id, text)``.

    ``root`` is the smallest fingerprint that a chain of links reaches, and
    ``component_id`` the smallest ``doc_id`` there (null if all are null). Texts
    without words have fingerprint 0 and are linked like any other.
    """
    marked = stored(add_fingerprints(documents, shingle_words))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = stored(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (marked.join(rooted.select("fingerprint", "root").join(least, "root"), "fingerprint")
            .select("doc_id", "text_key", "fingerprint", "root", "component_id"))


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row left of each near-duplicate group: the one
    with the smallest id (null last) and, among rows that share it, the
    smallest text hash. Rows that repeat both are told apart by their other
    columns; only such rows are compared with each other.
    """
    best = (near_duplicate_groups(documents, shingle_words, max_bits)
            .groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("copies"))
            .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "copies"))
                                 .alias("best")))
    best = stored(best.select(F.col("best.doc_id").alias("best_id"),
                              F.col("best.text_key").alias("best_key"), "best.copies"))
    rows = (documents.select(F.struct("*").alias("row"), content_key(F.col("text")).alias("text_key"))
            .join(best, F.col("row.doc_id").eqNullSafe(F.col("best_id"))
                  & (F.col("text_key") == F.col("best_key"))))
    single = rows.where("copies = 1").select("row")
    repeated = (rows.where("copies > 1").groupBy("best_id", "best_key")
                .agg(F.min_by("row", F.to_json("row")).alias("row")).select("row"))
    return single.unionAll(repeated).select("row.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
