"""A small hand-checked ledger and workbook (all rows made up for tests)."""

import datetime as dt
from decimal import Decimal

from ledgerlake.sources.tables import ACCOUNTS, CATEGORIES, ENTRIES, SHEET_ROWS

D = Decimal

CATEGORY_ROWS = [
    (1, "Income", True, "#639922", False, 0),
    (2, "Food & Beverages", False, "#D85A30", False, 1),
    (3, "Living Cost", False, "#378ADD", False, 2),
    (4, "Shopping", False, "#D4537E", False, 3),
    (5, "Transport", False, "#EF9F27", False, 4),
    (6, "Life & Entertainment", False, "#7F77DD", False, 5),
    (7, "Date", False, "#5DCAA5", False, 6),
    (8, "Old Hobby", False, "#FF6600", True, 7),
]


def _entry(i, user, item, day, cat, amount, method=None):
    d = dt.date.fromisoformat(day)
    return (i, user, item, d, cat, D(amount), None, method,
            dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))


ENTRY_ROWS = [
    _entry(1, "a", "Salary", "2023-12-01", 1, "1000.00"),
    _entry(2, "a", "Rent", "2023-12-31", 3, "-1200.00"),
    _entry(3, "a", "Salary", "2024-01-01", 1, "1125.00"),
    _entry(4, "a", "Café latte", "2024-01-05", 2, "-300.00"),
    _entry(5, "a", "Bus pass", "2024-01-05", 5, "-300.00"),
    _entry(6, "a", "Shoes refund", "2024-01-20", 4, "250.50"),
    _entry(7, "a", "Shoes", "2024-01-03", 4, "-50.50"),
    _entry(8, "a", "Paint", "2024-03-02", 8, "-12.99"),
    _entry(9, "jpy", "Salary", "2024-01-01", 1, "200000.00", "Card"),
    _entry(10, "jpy", "Ramen", "2024-01-02", 2, "-1234.50", "Cash"),
    _entry(11, "jpy", "Train", "2024-01-02", 5, "-500.00"),
]

ACCOUNT_ROWS = [
    ("a", None, None, None, None, None, dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)),
    ("jpy", "¥", 0, ",", ".", True, dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)),
    ("empty", None, None, None, None, None, dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)),
]


def _sheet(idx, name, row, item, day, cat, credit, debit):
    return ("a.xlsx", "a", idx, name, row, item,
            dt.date.fromisoformat(day) if day else None, cat,
            D(credit) if credit is not None else None, D(debit) if debit is not None else None)


SHEET_ROW_ROWS = [
    _sheet(0, "Jan", 3, "Item", None, "Category", None, None),
    _sheet(0, "Jan", 4, "Starting Balance", "2024-01-01", "Income", "500", None),
    _sheet(0, "Jan", 5, "Lunch", None, " food & BEVERAGES ", None, "20"),
    _sheet(0, "Jan", 6, None, "2024-01-09", None, None, None),
    _sheet(0, "Jan", 7, "Bus", None, "Transport", None, "5"),
    _sheet(0, "Jan", 8, "Mystery", "2024-01-10", "Unknown", None, "7"),
    _sheet(0, "Jan", 9, "Swap", None, "Old Hobby", "10", "4"),
    _sheet(1, "Feb", 4, "Starting Balance", "2024-02-01", "Income", "474", None),
    _sheet(1, "Feb", 5, "Rent", None, "Living Cost", None, "100"),
    _sheet(2, "Mar", 4, "Snack", None, "Food & Beverages", None, "3"),
]


def frames(spark):
    return {
        "categories": spark.createDataFrame(CATEGORY_ROWS, CATEGORIES),
        "entries": spark.createDataFrame(ENTRY_ROWS, ENTRIES),
        "accounts": spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS),
        "sheet_rows": spark.createDataFrame(SHEET_ROW_ROWS, SHEET_ROWS),
    }
