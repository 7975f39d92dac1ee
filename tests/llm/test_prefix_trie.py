import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlake.llm.prefix_trie import SpillingQueue, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def _plain(turns, silent=()):
    """The same from whole sequences of turns."""
    rows = defaultdict(list)
    for conv_id, turn, role, text in turns:
        rows[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(r[2:] for r in sorted(rows[c])) for c in rows} | {c: () for c in silent}
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[:depth - 1]].add(path[:depth])

    def leaves(node):
        return sum(map(leaves, children[node])) or 1

    def saved(node):
        return (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(map(saved, children[node]))

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves(node), saved(node),
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if paths[c] == node).encode()).hexdigest())
                  for node, m in members.items())


def _found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("cut_shares", [1, 7, 500])
def test_equals_whole_sequences(spark, cut_shares):
    # Made-up turns from a small vocabulary, so that many conversations begin alike.
    rng = random.Random(cut_shares)
    turns = [(c * 7 % 301, t if t else None, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "ho ü", None]))
             for c in range(300) for t in range(rng.randrange(1, 9))]
    table = spark.createDataFrame(turns, TURNS).repartition(5)
    silent = spark.createDataFrame([(900,), (901,), (14,), (None,)], "conv_id long")
    assert _found(prefix_trie(table, silent, cut_shares)) == _plain(turns, (900, 901))


def test_odd_conversations(spark):
    # Made-up turns: repeated numbers and rows, a missing id, one conversation copied.
    turns = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "user", "a"), (3, None, None, None)]
    turns += [(c, t, "user", f"turn {t}") for c in range(10, 60) for t in range(3)]
    table = spark.createDataFrame(turns + [(None, 1, "user", "lost")], TURNS)
    assert _found(prefix_trie(table)) == _plain(turns)
    assert prefix_trie(table.limit(0)).count() == 0


def test_queue_gives_back_in_order_what_it_wrote():
    rng, queue, out, held = random.Random(1), SpillingQueue(10), [], []
    for step in range(500):
        item = (rng.randrange(1000), str(step))
        queue.push(item)
        held.append(item)
        if step % 3 == 0:
            held.remove(min(held))
            out.append(queue.pop())
    rest = [queue.pop() for _ in held]
    assert len(queue.files) > 5 and rest == sorted(held) and queue.first() is None
