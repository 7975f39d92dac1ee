import random
from collections import Counter

from ledgerlake.llm import spelling


def _near(a, b):
    """Whether one letter changed, added or left out makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def _plain(runs, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(w for w in runs if w).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts.get(form[w], 0)) for w in counts)


def _found(spark, runs, *limits):
    table = spark.createDataFrame([(w,) for w in runs], "word string")
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0)
                  for r in spelling.spelling_variants(table, *limits).collect())


def test_equals_comparing_all_words(spark):
    rng = random.Random(3)
    runs = []
    for _ in range(260):
        word = "".join(rng.choice("aabé") for _ in range(rng.randrange(2, 7)))
        runs += [word] * rng.choice([1, 2, 3, 12, 40])
    assert _found(spark, runs, 2, 2, 3) == _plain(runs, 2, 2, 3)


def test_chains_lead_to_the_most_frequent_form(spark):
    runs = ["abcdef"] * 3000 + ["abcdeg"] * 500 + ["abcdhg"] * 90 + ["abcihg"] * 15 + ["abjihg"] * 3 + ["zzzzzz"] * 5 + ["short"] * 99
    found = {w: (form, root) for w, form, root, *_ in _found(spark, runs + [None, ""], 6, 3, 5)}
    assert found == {"abcdef": ("", "abcdef"), "abcdeg": ("abcdef", "abcdef"), "abcdhg": ("abcdeg", "abcdef"),
                     "abcihg": ("abcdhg", "abcdef"), "abjihg": ("abcihg", "abcdef"), "zzzzzz": ("", "zzzzzz")}


def test_no_words(spark):
    assert _found(spark, [], 6, 5, 5) == [] and _found(spark, [None, "abc"], 6, 5, 5) == []
    assert _found(spark, ["lonelyword"] * 9, 6, 5, 5) == [("lonelyword", "", "lonelyword", 9, 0, 0)]


def test_runs_of_letters(spark):
    rows = spark.createDataFrame([("Ünder ÜBER-all x2É",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(spelling.letter_runs(rows.text)).collect()] == [["Ünder", "Über", "all", "x", "É"], [], []]
