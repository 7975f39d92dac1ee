import random

from ledgerlake.llm import decontamination
from tests.llm.texts import words


def _expected(text, items):
    own = text.lower().split()
    found = {}
    for name, item in items:
        theirs = item.lower().split()
        size = min(10, len(theirs))
        windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
        hit = {k + j for k in range(len(own) - size + 1) if tuple(own[k:k + size]) in windows for j in range(size)}
        if hit:
            found[str(name)] = hit
    return found


def test_leaks_against_all_windows(spark):
    rng = random.Random(5)
    items = [(k, words(rng, rng.choice([0, 1, 4, 9, 10, 11, 30]), 30)) for k in range(12)]
    texts = []
    for k in range(60):
        item = rng.choice(items)[1].split()
        start = rng.randrange(len(item) + 1)
        cut = item[start:start + rng.randrange(1, 31)]
        texts.append((k, " ".join([words(rng, rng.randrange(20), 30), *cut, words(rng, rng.randrange(20), 30)]).upper()))
    seen, leaks = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"))
    found = {}
    for r in leaks.collect():
        found.setdefault(r.doc_id, {}).setdefault(r.item_id, set()).update(range(r["first"], r["end"]))
    assert found == {k: e for k, t in texts if (e := _expected(t, items))}
    assert {r.doc_id: r.n_words for r in seen.collect()} == {k: len(t.split()) for k, t in texts}
