"""Reason order of submissions and edits, statement request edge cases and
receipt text (all rows made up for tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators import changes, statements
from ledgerlake.sources.tables import EDITS, NEW_ENTRIES, STATEMENT_REQUESTS
from tests.golden import frames

D = Decimal
T0 = dt.datetime(2024, 2, 1, 23, 30, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def g(spark):
    return frames(spark)


def sub(seq, user, item, cat, direction, amount, method=None, day=None):
    return (seq, user, item, day, cat, direction, D(amount) if amount is not None else None, None,
            method, T0 + dt.timedelta(seconds=seq))


def test_submission_reasons_in_order(spark, g):
    rows = [
        sub(1, None, "", "Shopping", "Expense", "-1"),          # owner first
        sub(2, "a", "", "Shopping", "Expense", "-1"),           # then item
        sub(3, "a", " ", "Shopping", "Expense", "0"),           # blank passes, zero fails
        sub(4, "a", "x", "Shopping", "expense", "1"),           # direction is exact
        sub(5, "a", "x", "Old Hobby", "Expense", "1"),          # archived category
        sub(6, "jpy", "x", "Shopping", "Expense", "1", "card"),  # tracked, odd method
        sub(7, "a", "x", "Shopping", "Expense", "1", "card"),   # untracked: method ignored
        sub(8, "jpy", "Ramen", "Food & Beverages", "Income", "12.34"),
    ]
    reviewed = changes.review_submissions(spark.createDataFrame(rows, NEW_ENTRIES),
                                          g["categories"], g["accounts"])
    accepted = changes.accept_submissions(reviewed, 11)
    out = {r["seq"]: r for r in changes.submission_outcomes(reviewed, accepted).collect()}
    assert [out[i]["reason"] for i in range(1, 7)] == [
        "owner", "item", "amount", "direction", "category", "payment"]
    assert out[7]["status"] == "accepted" and out[7]["payment_method"] is None
    assert (out[7]["id"], out[8]["id"]) == (12, 13)
    eight = out[8]
    assert (eight["amount"], eight["payment_method"], eight["note"]) == (D("12.34"), "Card", "")
    assert eight["entry_date"] == dt.date(2024, 2, 1) and eight["created_at"] is not None
    assert out[1]["id"] is None and out[1]["amount"] is None
    text = {r["seq"]: r for r in changes.receipts(accepted, g["accounts"]).collect()}
    assert text[8]["caption"] == "Food & Beverages · 2024-02-01 · Card"
    assert text[8]["amount_text"] == "+¥ 12"
    assert text[7]["amount_text"] == "-Rp 1,00" and text[7]["caption"] == "Shopping · 2024-02-01"


def edit(i, user, cat, direction, amount, item="x", day=dt.date(2024, 1, 9), method=None):
    return (i, user, item, day, cat, direction, D(amount) if amount is not None else None,
            "n", method, T0)


def test_edit_reasons_in_order(spark, g):
    rows = [
        edit(1, "a", "Shopping", "Expense", "1"), edit(1, "a", "Date", "Expense", "2"),
        edit(99, "a", "Shopping", "Expense", "1"),
        edit(2, "a", "Old Hobby", "Expense", "1"),
        edit(3, "a", "Shopping", "Refund", "1"),
        edit(4, "a", "Shopping", "Expense", None),
        edit(5, "a", "Shopping", "Expense", "-1"),
        edit(10, "jpy", "Shopping", "Expense", "1", method="Debit"),
        edit(6, "a", "Shopping", "Income", "0", item=" "),
    ]
    reviewed = changes.review_edits(spark.createDataFrame(rows, EDITS), g["entries"],
                                    g["categories"], g["accounts"])
    got = sorted((r["id"], r["reason"]) for r in reviewed.collect())
    assert got == [(1, "duplicate"), (1, "duplicate"), (2, "category"), (3, "direction"),
                   (4, "null field"), (5, "amount"), (6, None), (10, "payment"), (99, "no match")]
    after = {r["id"]: r for r in changes.apply_edits(g["entries"], reviewed).collect()}
    assert (after[6]["item"], after[6]["amount"], after[6]["category_id"]) == (" ", D("0"), 4)
    assert after[6]["created_at"].date() == dt.date(2024, 1, 20)
    assert after[1]["item"] == "Salary"


def req(rid, user, month, term=None, names=None, pf="All", tf="All", positions=None, action="view"):
    return (rid, user, month, term, names, pf, tf, action, positions, T0)


def test_statement_requests(spark, g):
    rows = [
        req(1, "a", None),                                 # newest month: 2024-03
        req(2, "a", "2024-1"),                             # malformed month
        req(3, "a", "2024-01", term="("),                  # invalid pattern
        req(4, "a", "2024-01", term="sho", positions=[0, 0, 5, -1], action="delete"),
        req(5, "jpy", "2024-01", pf="Cash", tf="Expense"),
        req(6, "a", "2024-01", names=["Shopping"], tf="Expense", positions=[1], action="edit"),
        req(8, "a", "2024-01", names=["Shopping"], tf="Income"),
        req(7, "a", "2024-01", names=[], positions=[], action="edit"),
    ]
    requests = spark.createDataFrame(rows, STATEMENT_REQUESTS)
    resolved = statements.resolve_requests(requests, g["entries"])
    led = statements.statement_ledger(g["entries"], g["categories"], g["accounts"])
    served = statements.serve(resolved, led)
    by_req = {}
    for r in served.collect():
        by_req.setdefault(r["request_id"], []).append((r["position"], r["id"]))
    assert sorted(by_req[1]) == [(0, 8)]
    assert 2 not in by_req and 3 not in by_req
    assert sorted(by_req[4]) == [(0, 7), (1, 6)]
    assert sorted(by_req[5]) == [(0, 10)]
    assert sorted(by_req[6]) == [(0, 7), (1, 6)] and 8 not in by_req
    assert len(by_req[7]) == 5
    assert [r["request_id"] for r in statements.invalid_patterns(resolved).collect()] == [3]
    picked = sorted((r["request_id"], r["position"], r["id"])
                    for r in statements.picked_rows(resolved, served).collect())
    assert picked == [(4, 0, 7), (6, 1, 6)]
    balances = {r["id"]: r["running_balance"] for r in served.where("request_id = 7").collect()}
    assert balances[3] == D("925")
