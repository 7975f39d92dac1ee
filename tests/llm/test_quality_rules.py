import random
from collections import Counter

import numpy as np

from ledgerlake.llm import boosting, quality_rules
from tests.llm.texts import words


def _repeated(text):
    own = text.split()
    windows = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
    times = Counter(windows)
    return len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)})


def test_counts_against_plain_python():
    rng = random.Random(1)
    for _ in range(200):
        text = words(rng, rng.randrange(30), 4).replace("w1 ", "w1\n")
        counts = dict(zip(quality_rules.COUNTS, quality_rules.measure(text.encode())[0]))
        lines = [x for x in text.split("\n") if x.split()]
        assert counts["n_words"] == len(text.split())
        assert counts["n_repeat_words"] == _repeated(text)
        assert counts["n_dup_lines"] == sum(x in lines[:k] for k, x in enumerate(lines))
    assert quality_rules.measure("é# 😀$\n".encode())[0][:3] == [2, 4, 2]


def test_trees_learn_and_keep_directions():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    y = ((x[:, 0] + 0.5 * x[:, 1] + 0.1 * rng.normal(size=3000)) > 0.8).astype(float)
    model = boosting.fit(x[:2000], y[:2000], np.array([1, 0, -1]))
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    for feature, direction in ((0, 1), (2, -1)):
        grid = np.repeat(x[:50], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        steps = np.diff(model.log_odds(grid).reshape(50, 40), axis=1) * direction
        assert steps.min() >= -1e-9


def test_labels_of_one_kind_reject_nothing():
    model = boosting.fit(np.ones((5, 2)), np.zeros(5), np.zeros(2))
    assert (model.probability(np.ones((3, 2))) == 0.5).all()
