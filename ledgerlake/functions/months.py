"""Calendar-month keys and labels, computed from dates without any clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(date_col) -> Column:
    """``2024-01`` for any day of January 2024."""
    return F.date_format(date_col, "yyyy-MM")


def month_label(date_col) -> Column:
    """``Jan 2024``: English three-letter month and four-digit year."""
    return F.date_format(date_col, "MMM yyyy")


def prev_month_key(date_col) -> Column:
    """The previous calendar month's key, ``2024-01`` -> ``2023-12``."""
    return F.date_format(F.add_months(F.trunc(date_col, "month"), -1), "yyyy-MM")


def month_start_of_key(key_col) -> Column:
    """First day of a ``yyyy-MM`` key; null for text of any other form."""
    key = F.when(F.regexp_like(key_col, F.lit(r"^\d{4}-(0[1-9]|1[0-2])\z")), key_col)
    return F.try_to_date(F.concat(key, F.lit("-01")), "yyyy-MM-dd")


def parse_month(month: str) -> tuple[dt.date, dt.date]:
    """``'2024-01'`` -> (first day, first day of the next month)."""
    year, mon = (int(part) for part in month.split("-"))
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def previous_month(month: str) -> str:
    start, _ = parse_month(month)
    prev = (start - dt.timedelta(days=1)).replace(day=1)
    return prev.strftime("%Y-%m")


def in_month(date_col, month: str) -> Column:
    """Predicate for one calendar month, written as a range so Parquet row
    groups can be skipped by their date statistics."""
    start, end = parse_month(month)
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return (col >= F.lit(start)) & (col < F.lit(end))


def utc_date(ts_col) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(date_col) -> Column:
    """The instant at which a date starts in UTC, whatever the session zone."""
    return F.timestamp_micros(F.unix_date(date_col).cast("long") * F.lit(86_400_000_000))
