import random

import numpy as np

from ledgerlake.llm import simhash
from ledgerlake.llm.components import connected_components


def _components(values, near):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for k, a in enumerate(values):
        for b in values[:k]:
            if near(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def _fingerprints(rng, centres, around):
    found = set()
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(around):
            value ^= 1 << rng.randrange(64)
            found.add(value - (1 << 64) if value >> 63 else value)
    return sorted(found)


def test_links_against_all_pairs(spark):
    values = _fingerprints(random.Random(3), 8, 20)
    expected = _components(values, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")

    for crowd in (None, 1):  # compared in pairs, and all by shared names
        links = simhash.near_links(table, crowd=crowd)
        roots = {r.node: r.root for r in connected_components(links).collect()}
        assert {v: roots.get(v, v) for v in values} == expected


def test_plans_cover_every_close_pair():
    for rows in (10, 1e6, 3e10):
        plan = simhash.choose_partitions(np.where(np.eye(64) > 0, rows / 2, rows / 4), rows, 2)
        assert sorted(b for p in plan for b in p.bits) == list(range(64))
        assert sum(p.threshold + 1 for p in plan) == 3


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    nodes = list(range(60))
    links = [(k, k + 1) for k in range(0, 30)] + [(40, k) for k in range(41, 50)] + [(5, 5)]
    rng.shuffle(links)
    joined = {frozenset(x) for x in links}
    expected = _components(nodes, lambda a, b: frozenset((a, b)) in joined)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(expected[n] == r for n, r in found.items()) and set(found) == {*range(31), *range(40, 50)}
