"""Ledger versions compared, recurring items and carried balances, on small
hand-made rows."""

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import changes, imports, reports
from ledgerlake.sources.tables import ENTRIES, SHEET_ROWS


def _entry(id, item="rent", day="2024-01-05", amount="-5.00", user="ann", note=None):
    return (id, user, item, dt.date.fromisoformat(day), 1, Decimal(amount), note, None,
            dt.datetime(2024, 1, 1))


def test_versions_differ_by_exact_values(spark):
    old = spark.createDataFrame([_entry(1), _entry(2), _entry(3), _entry(4, user=None)], ENTRIES)
    new = spark.createDataFrame([_entry(1), _entry(2, amount="7.00", note=""), _entry(5)], ENTRIES)
    rows = {r[0]: tuple(r[1:]) for r in changes.ledger_diff(old, new).collect()}
    assert rows == {
        2: ("ann", "edited", "amount,note", Decimal("12.00")),
        3: ("ann", "deleted", None, Decimal("5.00")),
        4: (None, "deleted", None, Decimal("5.00")),
        5: ("ann", "added", None, Decimal("-5.00")),
    }
    assert changes.ledger_diff(old, old).count() == 0


def test_runs_of_months_cross_the_year_and_may_restart(spark):
    days = ["2023-11-30", "2023-12-01", "2023-12-31", "2024-01-01", "2024-03-01", "2024-04-01", "2024-05-01"]
    rows = [_entry(n, item=" Rent\t" if n % 2 else "rENT", day=day) for n, day in enumerate(days)]
    rows += [_entry(20 + n, item="gym", day=f"2024-0{n}-01") for n in (1, 2, 4)]
    rows += [_entry(30 + n, item="  ", day=f"2024-0{n}-01") for n in (1, 2, 3)]
    found = reports.recurring_entries(spark.createDataFrame(rows, ENTRIES)).orderBy("first_month").collect()
    assert [tuple(r) for r in found] == [
        ("ann", "rent", "2023-11", "2024-01", 3, 4, Decimal("-20.00")),
        ("ann", "rent", "2024-03", "2024-05", 3, 3, Decimal("-15.00"))]


def test_carried_balances_meet_the_imported_total(spark):
    def row(sheet, row_no, item, credit, category="Food"):
        return ("a.xlsx", "ann", sheet, f"s{sheet}", row_no, item, dt.date(2024, 1, 1), category,
                Decimal(credit), None)
    sheets = [row(0, 4, "Starting Balance", "10"), row(0, 5, "x", "5"), row(0, 6, "x", "3", "unknown"),
              row(1, 5, "x", "1"), row(3, 4, "Starting Balance", "20"), row(3, 5, "x", "9")]
    categories = spark.createDataFrame([(1, "Food", False)], "id long, name string, is_income boolean")
    checked = imports.balance_check(imports.classify(spark.createDataFrame(sheets, SHEET_ROWS), categories))
    assert [tuple(r) for r in checked.collect()] == [
        ("a.xlsx", 3, Decimal("20.00"), Decimal("16.00"), Decimal("4.00"), 1)]
