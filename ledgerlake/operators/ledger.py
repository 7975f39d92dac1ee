"""Ledger reads: enrichment, running balances, month keys and the statement
filters, each applied to every account at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.months import month_key, month_label, parse_month, prev_month_key
from ledgerlake.functions.money import DEFAULT_PROFILE
from ledgerlake.functions.text import item_matches
from ledgerlake.operators.common import balances_in_months, bounded_broadcast, ordered_prefix
from ledgerlake.sources.tables import ENTRY_COLUMNS, TOTAL


def owned(entries: DataFrame) -> DataFrame:
    """Entries that belong to an account (a null owner belongs to none)."""
    return entries.where(F.col("user_id").isNotNull())


def scan_in_order(entries: DataFrame) -> DataFrame:
    """Each account's entries with ``position``: 1-based rank by
    ``(entry_date, id)`` within the account."""
    return ordered_prefix(owned(entries), ["user_id"], position="position").select(
        *ENTRY_COLUMNS, "position")


def enrich(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name`` and ``is_income`` by category id, archived
    categories included; both stay null for an unknown category."""
    cats = bounded_broadcast(categories.select(
        F.col("id").alias("_cat_id"), F.col("name").alias("category_name"), "is_income"))
    return entries.join(cats, entries["category_id"] == cats["_cat_id"], "left").drop("_cat_id")


def with_running_balance(entries: DataFrame) -> DataFrame:
    """Cumulative amount per account in ``(entry_date, id)`` order, exact
    ``decimal(22,2)``. Null owners are dropped first."""
    return ordered_prefix(owned(entries), ["user_id"], value="amount", running="running_balance")


def month_balances(entries: DataFrame, month: str) -> DataFrame:
    """One month of every account with whole-history balances and positions. Earlier
    entries are only summed, later ones not read."""
    start, end = parse_month(month)
    return balances_in_months(owned(entries).where(F.col("entry_date") < F.lit(end)),
                              F.col("entry_date") >= F.lit(start), F.lit(None).cast("date"))


def balances_of_months(entries: DataFrame, months: DataFrame, months_probe: DataFrame | None = None) -> DataFrame:
    """The entries of the (``user_id``, ``month``) pairs of ``months`` with balances over
    the whole history. ``months_probe`` bounds the size of ``months`` for the broadcast
    check."""
    rows = owned(entries)
    wanted = bounded_broadcast(months.select(F.col("user_id").alias("_wu"), F.col("month").alias("_wm")).distinct(),
                               probe=months_probe)
    marked = rows.join(wanted, (F.col("user_id") == F.col("_wu")) & (month_key("entry_date") == F.col("_wm")), "left")
    return balances_in_months(marked.select(*rows.columns, F.col("_wm").isNotNull().alias("_wanted")),
                              F.col("_wanted"), F.trunc("entry_date", "month")).drop("_wanted")


def month_buckets(entries: DataFrame) -> DataFrame:
    """Month key, display label and previous month of every entry."""
    return entries.select(
        "id",
        month_key("entry_date").alias("month"),
        month_label("entry_date").alias("month_label"),
        prev_month_key("entry_date").alias("prev_month"),
    )


def filter_date_range(entries: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Inclusive bounds applied before the running balance, so the balance
    restarts at ``start``. Either bound may be omitted."""
    rows = owned(entries)
    if start is not None:
        rows = rows.where(F.col("entry_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("entry_date") <= F.lit(end))
    return with_running_balance(rows)


def filter_entry_type(enriched: DataFrame, type_filter: str) -> DataFrame:
    """``Income`` / ``Expense`` by the category flag, never by the sign;
    ``All`` keeps every row, unknown categories included."""
    if type_filter == "Income":
        return enriched.where(F.col("is_income"))
    if type_filter == "Expense":
        return enriched.where(~F.col("is_income"))
    if type_filter == "All":
        return enriched
    raise ValueError(f"unknown type filter {type_filter!r}")


def filter_item_search(entries: DataFrame, term: str | None) -> DataFrame:
    """Case-insensitive regex search on ``item``; an empty term keeps all.

    The pattern is compiled once on the driver first, so an invalid pattern
    fails here, as an error, rather than as an empty result.
    """
    if not term:
        return entries
    _check_pattern(entries, term)
    return entries.where(item_matches("item", term))


def _check_pattern(df: DataFrame, term: str) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    jvm.java.util.regex.Pattern.compile("(?iU)" + term)


def filter_categories(enriched: DataFrame, names: list[str] | None) -> DataFrame:
    """Category names as exact text; an empty list keeps every row."""
    if not names:
        return enriched
    return enriched.where(F.col("category_name").isin(list(names)))


def with_profiles(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach each entry's display profile with defaults for null fields and
    missing accounts; ``payment_method`` is blanked where it is untracked."""
    prof = accounts.select(
        F.col("user_id").alias("_acct"), "symbol", "decimals", "thousands_sep",
        "decimal_sep", "tracks_payment")
    prof = bounded_broadcast(prof)
    joined = entries.join(prof, entries["user_id"] == prof["_acct"], "left").drop("_acct")
    filled = joined
    for field, default in DEFAULT_PROFILE.items():
        filled = filled.withColumn(field, F.coalesce(F.col(field), F.lit(default)))
    return filled.withColumn(
        "payment_method", F.when(F.col("tracks_payment"), F.col("payment_method")))


def filter_payment_method(entries: DataFrame, accounts: DataFrame, method: str) -> DataFrame:
    """For accounts that track payments keep ``method`` exactly (null is
    neither); other accounts pass unfiltered; ``All`` keeps every row."""
    rows = owned(entries)
    if method == "All":
        return rows
    tracked = bounded_broadcast(
        accounts.where(F.col("tracks_payment")).select(F.col("user_id").alias("_tracked")))
    joined = rows.join(tracked, rows["user_id"] == tracked["_tracked"], "left")
    keep = F.col("_tracked").isNull() | F.coalesce(F.col("payment_method") == F.lit(method), F.lit(False))
    return joined.where(keep).drop("_tracked")


ENTRIES_SCAN_SQL = """
SELECT id, user_id, item, entry_date, category_id, amount, note, payment_method, created_at,
  CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY entry_date, id) AS INTEGER) AS position
FROM entries WHERE user_id IS NOT NULL
"""

ENTRIES_ENRICHED_SQL = """
SELECT e.id, e.user_id, e.category_id, e.amount, c.name AS category_name, c.is_income
FROM entries e LEFT JOIN categories c ON e.category_id = c.id
"""

def balances_since(entries: DataFrame, day_totals: DataFrame, starts: DataFrame) -> DataFrame:
    """Running balances of the accounts in ``starts(user_id, since)``, from that day on.

    What was booked before comes from stored day totals, so no earlier entry is sorted
    and other accounts are left out before any shuffle of the ledger."""
    before = (day_totals.join(starts, "user_id").where("entry_date < since")
              .groupBy("user_id").agg(F.sum("total").alias("opening")))
    later = entries.join(starts, "user_id").where("entry_date >= since").select("id", "user_id", "entry_date", "amount")
    sums = ordered_prefix(later, ["user_id"], value="amount", running="own")
    balance = (F.col("own") + F.coalesce("opening", F.lit(0))).cast(TOTAL)
    return sums.join(before, "user_id", "left").select(
        "id", "user_id", "entry_date", "amount", balance.alias("running_balance"))


RUNNING_BALANCE_SQL = """
SELECT id, user_id, entry_date, amount,
  CAST(SUM(amount) OVER (PARTITION BY user_id ORDER BY entry_date, id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_balance
FROM entries WHERE user_id IS NOT NULL
"""

MONTH_BUCKETS_SQL = """
SELECT id, strftime(entry_date, '%Y-%m') AS month, strftime(entry_date, '%b %Y') AS month_label,
  strftime(date_trunc('month', entry_date) - INTERVAL 1 MONTH, '%Y-%m') AS prev_month
FROM entries
"""

FILTER_DATE_RANGE_SQL = """
SELECT id, user_id, entry_date, amount,
  CAST(SUM(amount) OVER (PARTITION BY user_id ORDER BY entry_date, id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_balance
FROM entries
WHERE user_id IS NOT NULL AND entry_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

FILTER_MONTH_SQL = """
SELECT * FROM (""" + RUNNING_BALANCE_SQL + """) r
WHERE entry_date >= DATE '2026-05-01' AND entry_date < DATE '2026-06-01'
"""

FILTER_ENTRY_TYPE_SQL = """
SELECT e.id, e.user_id, e.amount, c.is_income
FROM entries e JOIN categories c ON e.category_id = c.id
WHERE e.user_id IS NOT NULL AND NOT c.is_income
"""

FILTER_CATEGORIES_SQL = """
SELECT e.id, e.user_id, c.name AS category_name
FROM entries e JOIN categories c ON e.category_id = c.id
WHERE e.user_id IS NOT NULL AND c.name IN ('Groceries', 'Dining Out', 'Old Hobby')
"""

FILTER_PAYMENT_METHOD_SQL = """
SELECT e.id, e.user_id, e.payment_method
FROM entries e LEFT JOIN accounts a ON a.user_id = e.user_id
WHERE e.user_id IS NOT NULL
  AND (a.tracks_payment IS NOT TRUE OR e.payment_method = 'Cash')
"""

ACCOUNT_PROFILES_SQL = """
SELECT e.id, e.user_id, COALESCE(a.symbol, 'Rp') AS symbol, COALESCE(a.decimals, 2) AS decimals,
  COALESCE(a.thousands_sep, '.') AS thousands_sep, COALESCE(a.decimal_sep, ',') AS decimal_sep,
  COALESCE(a.tracks_payment, false) AS tracks_payment,
  CASE WHEN a.tracks_payment THEN e.payment_method END AS payment_method
FROM entries e LEFT JOIN accounts a ON a.user_id = e.user_id
"""

FILTER_ITEM_SEARCH_SQL = """
SELECT id, user_id, item FROM entries
WHERE user_id IS NOT NULL AND regexp_matches(item, 'CAFÉ', 'i')
"""
