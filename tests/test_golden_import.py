"""Dirty workbook rows (made up for tests): padded and re-cased category
names, both credit and debit, and a workbook uploaded twice."""

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import imports
from ledgerlake.sources.tables import SHEET_ROWS
from tests.golden import frames

D = Decimal
DAY = dt.date(2024, 5, 1)


def row(book, n, item, cat, credit=None, debit=None, day=DAY, user="u"):
    return (book, user, 0, "May", n, item, day, cat,
            D(credit) if credit is not None else None, D(debit) if debit is not None else None)


def test_name_matching_and_netting(spark):
    g = frames(spark)
    rows = [
        row("b.xlsx", 4, "Tab", "\tTransport\t", debit="5"),
        row("b.xlsx", 5, "Nbsp", "\u00a0shopping\u00a0", debit="6"),
        row("b.xlsx", 6, "Ideographic", "\u3000LIVING COST\u3000", debit="7"),
        row("b.xlsx", 7, "Inner", "Living  Cost", debit="8"),
        row("b.xlsx", 8, "Archived", "old hobby", debit="9"),
        row("b.xlsx", 9, "Both", "Income", credit="10", debit="4"),
        row("b.xlsx", 10, "Neither", "Income"),
        row("b.xlsx", 11, "No owner", "Income", credit="1", user=None),
    ]
    df = spark.createDataFrame(rows, SHEET_ROWS)
    got = {r["row_no"]: r for r in imports.classify(df, g["categories"]).collect()}
    assert [got[n]["category_id"] for n in (4, 5, 6)] == [5, 4, 3]
    assert got[7]["reason"] == "category"             # inner spaces matter
    assert got[8]["category_id"] == 8                  # archived names match
    assert got[9]["amount"] == D("6") and got[10]["amount"] == D("0")
    assert got[10]["outcome"] == "accepted"           # zero amounts are kept
    assert got[11]["reason"] == "owner"
