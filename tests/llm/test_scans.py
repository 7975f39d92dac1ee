import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import licenses, secret_scan, token_counts, url_filters


def _glob(glob, text):
    parts = re.findall(r"\*+|[^*]", glob)
    return bool(re.fullmatch("".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in parts), text, re.S))


def test_automaton_against_regular_expressions():
    rng = random.Random(9)
    for _ in range(50):
        globs = [re.sub(r"\*{3,}", "**", "".join(rng.choice(["a", "b", "/", "*", "**"]) for _ in range(rng.randrange(8))))
                 for _ in range(30)]
        texts = ["".join(rng.choice("ab/") for _ in range(rng.randrange(10))) for _ in range(20)]
        found = url_filters.GlobAutomaton.compile(globs).matches([t.encode() for t in texts])
        assert found.tolist() == [[_glob(g, t) for g in globs] for t in texts]


def test_longest_site_rule_decides(spark):
    urls = {"https://Shop.Example.ORG/es/x?q=1": ("example.org/es/", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://notexample.org/es/": ("org/", "allow"), "http://a.org": (None, "allow"), "example.org/es/": (None, "allow"),
            "http://cheap-pills.example.net/": (None, "block"), None: (None, "allow")}
    rows = url_filters.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r.row.url: (r.rule, r.verdict) for r in rows} == urls


def test_blocked_hosts_need_no_path(spark):
    urls = ["https://casino-win.example.net", "https://casino-win.example.net?x=1", "https://win.example.net", None]
    rows = url_filters.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r.row.url: (r.path, r.verdict) for r in rows} == dict(zip(urls, [("", "block")] * 2 + [("", "allow")] * 2))


def test_documents_that_cross_blocks(spark):
    rng = random.Random(10)
    files, expected = [], set()
    for name in "abcdefgh":
        ids = [rng.choice([0, 2, 513, 5]) for _ in range(rng.randrange(40))]
        files.append((name, np.array(ids, "<u2").tobytes()))
        ends = [k for k, i in enumerate(ids) if i == 2]
        starts = [0, *(k + 1 for k in ends)]
        ends += [len(ids)] if starts[-1] < len(ids) else []
        expected |= {(name, n, s, e - s) for n, (s, e) in enumerate(zip(starts, ends))}
    table = spark.createDataFrame([*files, ("none", None)], "path string, content binary")
    for block in (1, 3, 100):
        found = [tuple(r) for r in token_counts.count_document_tokens(table, 2, 2, block).collect()]
        assert set(found) == expected and len(found) == len(expected)


def test_token_files_are_read_in_blocks(spark, tmp_path):
    ids = [5, 2, 2, 513, 7, 8, 9, 2, 4, 4]
    (tmp_path / "a b.bin").write_bytes(np.array(ids, "<u2").tobytes() + b"x")
    (tmp_path / "empty.bin").write_bytes(b"")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "8")  # no longer file may be read into a row
    try:
        files = token_counts.read_token_files(spark, str(tmp_path))
        for block in (1, 3, 100):
            found = token_counts.count_document_tokens(files, 2, 2, block).select("doc_no", "first_token", "n_tokens")
            assert sorted(map(tuple, found.collect())) == [(0, 0, 1), (1, 2, 0), (2, 3, 4), (3, 8, 2)]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_one_long_file_is_counted_in_many_tasks(spark, tmp_path):
    """A run of made-up ids, 2 after every second one."""
    (tmp_path / "long.bin").write_bytes(np.array([5, 2] * 4000, "<u2").tobytes())
    found = token_counts.count_document_tokens(token_counts.read_token_files(spark, str(tmp_path)), 2, 2, 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join such small parts
    try:
        by_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(by_task) == 4000 > 2 * max(by_task)
    assert found.agg(F.sum("doc_no"), F.min("n_tokens"), F.max("n_tokens")).first() == (4000 * 3999 // 2, 1, 1)


def test_weak_parts_need_company(spark):
    """All credentials here are made up for the test."""
    account, key = "ABCD1234EFGH5678IJ", "aB3" + "xY9z" * 9
    texts = [(1, f"😀 {account} and {key} end"), (2, f"{account} alone"), (3, f"{account} {'far ' * 300} {key}"),
             (4, f"PassWord: hunter2hunter2 https://db.example.com/x"), (5, "https://example.com/x"),
             (6, "secret: token: abcdefghij"), (7, f"{'0123456789abcdef' * 2} AKIAABCDEFGHIJKL12")]
    found = {r.secret_id: [(secret_scan.KINDS[s.kind][0], s.start, s.end) for s in r.spans]
             for r in secret_scan.scan_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {
        1: [("identifier", 2, 20), ("secret", 25, 64)],
        4: [("assign", 0, 24), ("endpoint", 25, 49)],
        7: [("hex", 0, 32), ("access", 33, 51)]}


def test_long_parts_are_reported(spark):
    """All credentials here are made up for the test."""
    account, token = "ABCD1234" * 5, "aB3" + "xY9z5" * 18
    rows = spark.createDataFrame([(1, f"{account} and {token} end")], "doc_id long, text string")
    spans = secret_scan.scan_secrets(rows).first().spans
    assert [(secret_scan.KINDS[s.kind][0], s.start, s.end) for s in spans] == [("identifier", 0, 40), ("secret", 45, 138)]


def test_license_names_and_versions_are_exact():
    finder = licenses.NoticeFinder(licenses.TEMPLATES, licenses.MIN_COVERAGE)
    expected = {
        "Licensed under CC BY-ND 4.0.": ["cc-by-nd-4.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
        "Licensed under CC BY 3.0.": ["cc-by-3.0"],
        "Licensed under CC BY 9.0.": [],
        "This work is licensed under the GNU General Public License, version 2.": ["gpl-2.0"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["agpl-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": ["mpl-1.1"],
        "This work is now licensed under a GNU General Public License, version 3.": ["gpl-3.0"],
    }
    assert {text: [n["license"] for n in finder.search(text.encode())] for text in expected} == expected


def test_license_search_takes_linear_time():
    finder = licenses.NoticeFinder(licenses.TEMPLATES, licenses.MIN_COVERAGE)

    def seconds(notices):
        text = b"Released under the MIT License. " * notices
        start = time.process_time()
        assert len(finder.search(text)) == notices
        return time.process_time() - start

    seconds(100)
    assert seconds(20_000) < 8 * seconds(5_000)
