"""Small tables of made-up texts for the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, shard string"


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, one long text, repeated rows, a null id, and
    columns whose names the operators use themselves."""
    plain = "The quick brown fox jumps over the lazy dog near the old mill. " * 6
    rows = [(1, plain), (1, plain), (2, plain), (3, None), (4, ""), (5, " \t\n"), (None, plain),
            (6, "word " * 40_000), (7, "Überraschung für 😀 alle. " * 20), (8, plain + "Extra end here now.")]
    return [(i, t, None if i == 3 else "en", [None, "a", "b"][(i or 0) % 3], None, "own", "kept")
            for i, t in rows]


def words(rng: random.Random, count: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))
