"""Find license notices in texts and tell how much of each template is there.

A text is aligned with a template as the patience diff does it: words that occur
once in both are anchors, the longest run of anchors in the same order is kept,
and the gaps between them are aligned in the same way, where more words have
become unique. So small changes, such as another year or a missing comma, cost
only the words they touch. The name and the version of a license are different: all of
their words must be there, with none in between, as one word makes another license.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table
from ledgerlake.llm.license_texts import LICENSE_TEXTS
from ledgerlake.llm.toxicity import FOLD

MIN_COVERAGE = 0.8

# Notices by which works commonly state their license.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "mit": "Released under the MIT License.",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "lgpl-2.1": "This library is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3.0": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "mpl-1.1": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "bsd-3-clause": "Use of this source code is governed by a BSD-style license.",
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright to this work.",
    "all-rights-reserved": "All rights reserved.",
} | {f"cc-{terms.lower()}-{version}": f"Licensed under CC {terms} {version}." for version in ("2.0", "2.5", "3.0", "4.0")
     for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")}
# Names and versions, which must stand in a text as they do in a template.
NAMES = [
    *("Apache", "MIT", "Mozilla Public", "BSD"),
    *(f"GNU {kind}General Public" for kind in ("", "Lesser ", "Library ", "Affero ")),
    *(f"{word} {version}" for word in ("version", "v.") for version in ("1", "1.1", "2", "2.0", "2.1", "3")),
    *(f"CC {terms} {version}" for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
      for version in ("2.0", "2.5", "3.0", "4.0")),
    *(f"Creative Commons {terms} 4.0" for terms in ("Attribution", "Attribution-ShareAlike", "Attribution-NonCommercial")),
]
# All templates of each license.
TEMPLATES = {name: [*([NOTICES[name]] if name in NOTICES else []), *LICENSE_TEXTS.get(name, [])]
             for name in NOTICES | LICENSE_TEXTS}


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, sorted by their first place, whose
    second places rise."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before[k] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [place], [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """(place in text, place in template) of the words that correspond."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        mine, theirs = Counter(text[a:b]), Counter(template[c:d])
        where = {w: k for k, w in enumerate(template[c:d], c) if theirs[w] == 1}
        anchors = _longest_rising([(k, where[w]) for k, w in enumerate(text[a:b], a) if mine[w] == 1 and w in where])
        matched += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(matched)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


def _names_in(template: list[bytes]) -> list[range]:
    """Where names and versions stand in a template."""
    names = [_words(name) for name in NAMES]
    return [range(at, at + len(name)) for name in names for at in range(len(template)) if template[at:at + len(name)] == name]


class NoticeFinder:
    """Templates and the words by which a text is searched for them."""

    def __init__(self, notices: dict[str, str | list[str]], min_coverage: float) -> None:
        self.templates = [(name, _words(text)) for name, texts in notices.items()
                          for text in ([texts] if isinstance(texts, str) else texts)]
        self.counts = [Counter(words) for _, words in self.templates]
        self.names = [_names_in(words) for _, words in self.templates]
        self.min_coverage = min_coverage
        self.owners: dict[bytes, list[int]] = defaultdict(list)
        for k, counts in enumerate(self.counts):
            for word in counts:
                self.owners[word].append(k)

    def _is_named(self, pairs: list[tuple[int, int]], k: int) -> bool:
        """Whether every name in template ``k`` stands in the text without a gap."""
        at = {there: here for here, there in pairs}
        return all(at.get(place, -1) == at.get(name[0], -2) + n for name in self.names[k] for n, place in enumerate(name))

    def _windows(self, words: list[bytes], places: list[int], first: int, k: int) -> list[tuple[int, int, int]]:
        """(words that can correspond at most, start, end) of the first stretch of
        text with enough words of template ``k``, from ``places[first]`` on, and of all
        that overlap it. A notice with some words added is up to half longer than its template."""
        length, counts = len(self.templates[k][1]), self.counts[k]
        reach, need = length + length // 2 + 1, self.min_coverage * length
        held, seen, most, found = deque(), Counter(), 0, []
        for n in range(first, len(places)):
            place = places[n]
            held.append(place)
            seen[words[place]] += 1
            most += seen[words[place]] <= counts[words[place]]
            while place - held[0] >= reach:
                gone = words[held.popleft()]
                most -= seen[gone] <= counts[gone]
                seen[gone] -= 1
            if found and held[0] >= found[0][2]:
                break
            if most >= need:
                found.append((most, held[0], place + 1))
        return found

    def _places(self, words: list[bytes], places: list[int], k: int) -> list[dict]:
        """Where template ``k`` is covered enough, without overlaps. ``places``
        are those of its words, in rising order."""
        name, template = self.templates[k]
        found, first = [], 0
        while windows := self._windows(words, places, first, k):
            # Copies that begin after the first window are left for the next turn.
            matched, start, end = 0, 0, windows[0][2]
            for most, a, b in sorted(windows, key=lambda w: (-w[0], w[2])):
                if most <= matched:
                    break
                pairs = align(words[a:b], template)
                enough = len(pairs) > matched and len(pairs) >= self.min_coverage * len(template)
                if enough and self._is_named(pairs, k) and a + pairs[0][0] < windows[0][2]:
                    matched, start, end = len(pairs), a + pairs[0][0], a + pairs[-1][0] + 1
            if matched:
                # A lesser copy may stand right before the best one.
                found += self._places(words, places[first:bisect_left(places, start, first)], k)
                found.append({"license": name, "coverage": matched / len(template), "first_word": start,
                              "end_word": end, "matched": matched})
            first = bisect_left(places, end, first)
        return found

    def search(self, text: bytes | None) -> list[dict]:
        """Every place where a notice covers enough of its template."""
        words = (text or b"").translate(FOLD).split()
        times, shared = Counter(words), Counter()
        for word in times.keys() & self.owners.keys():
            for k in self.owners[word]:
                shared[k] += min(times[word], self.counts[k][word])
        found = []
        for k, most in shared.items():
            if most >= self.min_coverage * len(self.templates[k][1]):
                counts = self.counts[k]
                found += self._places(words, [at for at, word in enumerate(words) if word in counts], k)
        return self._without_lesser(found)

    def _without_lesser(self, found: list[dict]) -> list[dict]:
        """Of places that overlap, the one that explains most words stays."""
        kept: list[dict] = []
        for notice in sorted(found, key=lambda n: (-n["matched"], -n["coverage"], n["license"], n["first_word"])):
            at = bisect_left(kept, notice["end_word"], key=lambda n: n["first_word"])
            if not at or kept[at - 1]["end_word"] <= notice["first_word"]:
                kept.insert(at, notice)
        return [{key: n[key] for key in ("license", "coverage", "first_word", "end_word")} for n in kept]


def scan_licenses(documents: DataFrame, notices: dict[str, str | list[str]] | None = None,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``documents`` as a struct ``row``, with ``notices``: an array of license,
    coverage (of the template's words), ``first_word`` and ``end_word``, in the
    text's order. It is empty for texts without a notice, null texts included.
    ``notices`` names the template or templates of each license to look for.
    """
    finder = NoticeFinder(TEMPLATES if notices is None else notices, min_coverage)

    @F.pandas_udf("array<struct<license:string,coverage:double,first_word:int,end_word:int>>")
    def search(text: pd.Series) -> pd.Series:
        return pd.Series([finder.search(x) for x in text], dtype=object)

    return documents.select(F.struct("*").alias("row"), search(F.col("text").cast("binary")).alias("notices"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its license notices: how many, the licenses in the
    text's order, and the lowest coverage among them (null without any)."""
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join("notices.license", ",").alias("licenses"),
                        F.array_min("notices.coverage").alias("least_coverage"), "notices")
