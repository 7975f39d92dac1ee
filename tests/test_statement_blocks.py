"""Answers to statement requests are numbered across blocks and never shuffled
(requests and entries below are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import statements
from ledgerlake.sources.tables import ACCOUNTS, CATEGORIES, ENTRIES, STATEMENT_REQUESTS

NOW = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _served(spark, request_ids, **options):
    entries = spark.createDataFrame(
        [(i, "u", "tea" if i % 3 else "rent", dt.date(2024, 1 + i % 2, 1 + i % 7), 1, Decimal(i), None, None, NOW)
         for i in range(1, 61)], ENTRIES)
    requests = spark.createDataFrame(
        [(r, "u", "2024-02", term, None, "All", "All", "view", None, NOW) for r, term in request_ids],
        STATEMENT_REQUESTS)
    resolved = statements.resolve_requests(requests, entries)
    ledger = statements.statement_ledger(entries, spark.createDataFrame([], CATEGORIES),
                                         spark.createDataFrame([], ACCOUNTS),
                                         months=statements.requested_months(resolved))
    return statements.serve(resolved, ledger, **options)


def _expected(term):
    ids = [i for i in range(1, 61) if i % 2 and (term is None or (term == "tea") == bool(i % 3))]
    return sorted(ids, key=lambda i: (i % 7, i))


def test_positions_go_on_across_blocks(spark):
    rows = _served(spark, [(1, None), (2, "tea"), (3, "rent")], block_rows=4).collect()
    for request, term in ((1, None), (2, "tea"), (3, "rent")):
        found = sorted((r["position"], r["id"]) for r in rows if r["request_id"] == request)
        assert found == list(enumerate(_expected(term)))


def test_requests_under_one_id_are_numbered_together(spark):
    rows = _served(spark, [(1, "tea"), (1, "rent"), (None, "tea"), (2, "tea")], block_rows=4).collect()
    for request, term in ((1, None), (None, "tea"), (2, "tea")):
        found = sorted((r["position"], r["id"]) for r in rows if r["request_id"] == request)
        assert found == list(enumerate(_expected(term)))


def test_answers_are_neither_sorted_nor_shuffled(spark):
    plan = _served(spark, [(1, None), (2, "tea")])._jdf.queryExecution().optimizedPlan().toString()
    above_answers = plan[:plan.index("Generate posexplode")]
    assert "Window" not in above_answers and "Sort" not in above_answers
    assert plan.count("Generate posexplode") == 1
