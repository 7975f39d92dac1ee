from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import common, mixing, sharding


def test_shards_are_exact_and_without_gaps(spark):
    rows = spark.range(1003).select("id", (F.col("id") % 3).alias("slot"))
    placed = sharding.shuffle_into_shards(rows, 7).select("row.id", "shard", "slot").collect()
    again = sharding.shuffle_into_shards(rows.repartition(5), 7).select("row.id", "shard", "slot").collect()
    assert sorted(placed) == sorted(again) and len({r.id for r in placed}) == 1003
    sizes = Counter(r.shard for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))


def test_copies_are_spread_as_by_chance(spark):
    rows = spark.range(3000).select((F.col("id") % 1000).alias("id"))
    placed = sharding.shuffle_into_shards(rows, 4, blocks=4).select("row.id", "shard", "slot").collect()
    assert Counter(r.id for r in placed) == dict.fromkeys(range(1000), 3)
    order = [r.id for r in sorted(placed, key=lambda r: (r.shard, r.slot))]
    assert sum(a == b for a, b in zip(order, order[1:])) < 12  # 2 are expected
    together = Counter(frozenset(Counter(r.shard for r in placed if r.id == k).values()) for k in range(300))
    assert together[frozenset([3])] < 45  # 19 are expected


def test_long_tables_get_more_pieces(spark, monkeypatch):
    monkeypatch.setattr(common, "PIECE_ROWS", 10)
    monkeypatch.setattr(sharding, "BLOCKS", 2)
    monkeypatch.setattr(mixing, "PARTS", 2)
    rows = spark.range(95).select("id", F.lit("a").alias("source"), F.lit(2).cast("long").alias("size"))
    assert common.piece_count(rows, 2) == 10 and common.piece_count(rows, 64) == 64
    placed = sharding.shuffle_into_shards(rows, 5).select("shard", "slot").collect()
    assert sorted(placed) == [(shard, slot) for shard in range(5) for slot in range(19)]
    assert [r.taken for r in mixing.mix_sources(rows).collect()] == [2] * 95


def test_every_row_reaches_every_shard_alike(spark):
    seen = Counter()
    for seed in range(12):
        for r in sharding.shuffle_into_shards(spark.range(400), 4, seed).select("row.id", "shard").collect():
            seen[r.id < 200, r.shard] += 1
    assert all(abs(n - 600) < 100 for n in seen.values())


def test_draws_follow_the_law_for_any_size(monkeypatch):
    rng = np.random.default_rng(0)
    monkeypatch.setattr(sharding, "NUMPY_LIMIT", 1)
    drawn = [sharding._draw(rng, 300, 700, 200) for _ in range(4000)]
    assert abs(np.mean(drawn) - 60) < 0.6 and abs(np.std(drawn) - 5.80) < 0.3
    matrix = sharding.communication_matrix([10, 0, 5, 1], 3, 1)
    assert matrix.sum(1).tolist() == [10, 0, 5, 1] and sorted(matrix.sum(0)) == [5, 5, 6]


def test_targets_stop_at_the_limit():
    targets = mixing.share_out({"a": 10, "b": 1000, "c": 0}, {"a": 5, "b": 1, "c": 1})
    assert targets == {"a": 30.0, "b": 980.0, "c": 0.0}


def test_blocks_follow_the_highest_quotients():
    awarded = mixing.award_blocks({"a": 53.0, "b": 24.0, "c": 23.0}, 7, 7)
    assert [awarded[s][-1] for s in "abc"] == [3, 2, 2]
    assert all(sum(x) == k + 1 for k, x in enumerate(zip(*awarded.values())))


def test_many_blocks_are_awarded_as_one_by_one():
    targets = {"a": 500.0, "b": 500.0, "c": 31.5, "d": 0.0, "e": 0.4, "f": 968.1}
    won = dict.fromkeys(targets, 0)
    awarded = mixing.award_blocks(targets, 2000, 2000)
    for block in range(2000):
        won[max(won, key=lambda s: targets[s] / (2 * won[s] + 1))] += 1
        assert {s: awarded[s][block] for s in targets} == won


def test_tiny_source_beside_a_huge_one(spark):
    rows = spark.createDataFrame([(1, "huge", 4_000_000_000), (2, "huge", 500_000_000), (3, "tiny", 2), (4, "tiny", 1)],
                                 "id long, source string, size long")
    taken = {r.id: r.taken for r in mixing.mix_sources(rows).select("row.id", "taken").collect()}
    assert taken[3] == 6 and taken[4] == 3
    assert sum(taken.values()) == 4_500_000_003


def test_mix_meets_targets_and_repeats(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "mid")
                                    .alias("source"), (F.col("id") % 50).alias("size"))
    mixed = mixing.mix_sources(rows).select("row.*", "source_size", "target", "taken").collect()
    again = mixing.mix_sources(rows.repartition(3)).select("row.*", "source_size", "target", "taken").collect()
    assert {r.id: r.taken for r in mixed} == {r.id: r.taken for r in again}
    assert len(mixed) == 3000 and all(0 <= r.taken <= 3 * r.size for r in mixed)
    for source in ("big", "mid", None):
        own = [r for r in mixed if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
