import random

import numpy as np
import pytest

from ledgerlake.llm import licenses, toxicity
from tests.llm.texts import words


def test_pairs_of_harmless_words_are_learned():
    """Made-up texts that are toxic only if two words meet."""
    rng = random.Random(6)
    texts, toxic = [], []
    for _ in range(3000):
        first, second = rng.random() < 0.3, rng.random() < 0.3
        texts.append(toxicity.terms(" ".join([words(rng, 20), "alpha" * first, "beta" * second]).encode()))
        toxic.append(float(first and second))
    model = toxicity.fit(texts, np.array(toxic))
    both, one, other = (model.score(t) for t in (b"w1 alpha beta", b"w1 alpha w2", b"w1 beta w2"))
    assert both > 0.5 > 0.3 > max(one, other)


def test_common_partners_of_a_pair_are_learned():
    """Made-up texts that are toxic only if two words meet, one or both of them common."""
    rng = random.Random(6)
    for often in (0.3, 0.6):
        texts, toxic = [], []
        for _ in range(3000):
            first, second = rng.random() < 0.6, rng.random() < often
            texts.append(toxicity.terms(" ".join([words(rng, 20), "alpha" * first, "beta" * second]).encode()))
            toxic.append(float(first and second))
        model = toxicity.fit(texts, np.array(toxic))
        both, one, other = (model.score(t) for t in (b"w1 alpha beta", b"w1 alpha w2", b"w1 beta w2"))
        assert both > 0.5 > 0.3 > max(one, other)


@pytest.mark.parametrize("often", [0.08, 0.1, 0.15, 0.2])
def test_pairs_are_learned_beside_a_toxic_word(often):
    """Made-up texts: one in ten is toxic through one word, all others only if two
    words meet that look almost harmless alone."""
    rng = random.Random(1)
    texts, toxic = [], []
    for _ in range(10_000):
        first, second, insult = (rng.random() < share for share in (often, often, 0.1))
        texts.append(toxicity.terms(" ".join([words(rng, 20), "alpha" * first, "beta" * second, "insult" * insult]).encode()))
        toxic.append(float(insult or (first and second)))
    model = toxicity.fit(texts, np.array(toxic))
    assert model.score(b"alpha beta") > 0.5 and model.score(b"insult") > 0.5
    assert model.score(b"alpha") < 0.3 and model.score(b"beta") < 0.3


def test_held_out_accuracy_with_noise_words():
    rng = random.Random(7)
    texts = [(words(rng, rng.randrange(5, 200)) + (" Harmful!" if k % 10 == 0 else "")).encode() for k in range(2000)]
    toxic = np.array([float(k % 10 == 0) for k in range(2000)])
    model = toxicity.fit([toxicity.terms(t) for t in texts[:1500]], toxic[:1500])
    right = [(model.score(t) >= 0.3) == bool(y) for t, y in zip(texts[1500:], toxic[1500:])]
    assert np.mean(right) > 0.98 and 0 < model.score(b"") < 0.3
    assert toxicity.fit([], np.array([])).score(b"any") < 0.3


def test_notices_with_changes_are_found():
    finder = licenses.NoticeFinder(licenses.NOTICES, 0.8)
    rng = random.Random(8)
    for name, notice in licenses.NOTICES.items():
        text = f"{words(rng, 300)}\n{notice}\n{words(rng, 50)} {notice}"
        found = finder.search(text.encode())
        assert [(n["license"], n["coverage"]) for n in found] == [(name, 1.0)] * 2
        length = found[0]["end_word"] - 300
        assert [n["first_word"] for n in found] == [300, 350 + length]
    changed = finder.search(b"This work is licensed under the GNU General Public Licence, version 3.")
    assert changed[0]["license"] == "gpl-3.0" and 0.8 <= changed[0]["coverage"] < 1
    assert finder.search(b"the license of the work under version") == [] == finder.search(None)


def test_each_place_has_its_own_license():
    finder = licenses.NoticeFinder(licenses.NOTICES, 0.8)
    names = ["agpl-3.0", "gpl-3.0", "cc-by-sa-4.0", "cc-by-4.0", "gpl-3.0", "gpl-3.0", "agpl-3.0"]
    for gap in (" ", " and some other words between them "):
        found = finder.search(gap.join(licenses.NOTICES[n] for n in names).encode())
        assert [(n["license"], n["coverage"]) for n in found] == [(n, 1.0) for n in names]
    assert len(finder.search(b"All rights reserved. " * 20_000)) == 20_000


def test_license_texts_with_changes_are_found():
    """Names and years are made up for the test."""
    finder = licenses.NoticeFinder(licenses.TEMPLATES, 0.8)
    rng = random.Random(9)
    for name, templates in licenses.TEMPLATES.items():
        for template in templates:
            text = f"{words(rng, 100)}\nCopyright (c) 2031 Ada Example\n{template}\n{words(rng, 50)}"
            assert [(n["license"], n["coverage"]) for n in finder.search(text.encode())] == [(name, 1.0)]
    mit, bsd = licenses.TEMPLATES["mit"][-1], licenses.TEMPLATES["bsd-3-clause"][1]
    changed = [("mit", mit.replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "ADA EXAMPLE")
                .replace("publish, distribute, sublicense,", "publish, teach,")),
               ("bsd-3-clause", bsd.replace("the copyright holder nor", "Example University 2031 nor")
                .replace("retain the above", "keep the above"))]
    for name, text in changed:
        found = finder.search(f"Copyright (c) 2031 Ada Example\n{text}".encode())
        assert [n["license"] for n in found] == [name] and 0.9 < found[0]["coverage"] < 1


def test_alignment_is_in_order():
    text, template = b"x a b c d a e".split(), b"a b z d a e".split()
    assert licenses.align(text, template) == [(1, 0), (2, 1), (4, 3), (5, 4), (6, 5)]
