"""Report and ledger-read jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import ledger, reports
from ledgerlake.operators.catalog import list_categories, seed_categories
from ledgerlake.session import ensure_checkpoint_dir, source_output_root
from ledgerlake.sources.snapshots import publish_table
from ledgerlake.sources.tables import Tables

# Standard parameters of the scheduled report runs.
REPORT_MONTH = "2026-05"
AS_OF = dt.date(2026, 6, 15)
RANGE_START = dt.date(2024, 1, 1)
RANGE_END = dt.date(2024, 12, 31)


def account_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each account earned, spent and saved in every month with entries."""
    t = Tables(spark, tables_dir)
    return reports.account_month_totals(t.entries, t.categories)


def current_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's balance: the sum of all its amounts."""
    t = Tables(spark, tables_dir)
    return reports.current_balance(t.entries, t.accounts)


def balance_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each account's balance up to a day, and what is dated after it."""
    t = Tables(spark, tables_dir)
    return reports.balance_as_of(t.entries, t.accounts, as_of)


def month_end_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's closing balance of every month with entries."""
    return reports.month_end_balances(Tables(spark, tables_dir).entries)


def month_summary(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """One month's income, spent and saved for every account, zero when empty."""
    t = Tables(spark, tables_dir)
    return reports.month_summary(t.entries, t.categories, t.accounts, month)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income and spent per account and month with entries, with a label."""
    t = Tables(spark, tables_dir)
    return reports.monthly_trend(t.entries, t.categories)


def available_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months with entries per account, newest first; the newest is the default report month."""
    return reports.available_months(Tables(spark, tables_dir).entries)


def month_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted category names used in each account's month."""
    t = Tables(spark, tables_dir)
    return reports.month_categories(t.entries, t.categories)


def late_entry_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and month, entries recorded after the month had ended."""
    return reports.late_entry_restatements(Tables(spark, tables_dir).entries)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spending by card, cash and otherwise for tracking accounts."""
    t = Tables(spark, tables_dir)
    return reports.payment_method_mix(t.entries, t.categories, t.accounts)


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute net amount per expense category, account and month."""
    t = Tables(spark, tables_dir)
    return reports.category_spend(t.entries, t.categories)


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each expense category's share of the account's monthly category spend, to one decimal."""
    t = Tables(spark, tables_dir)
    return reports.category_share(t.entries, t.categories)


def category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly expense categories ordered by spend, smallest first."""
    t = Tables(spark, tables_dir)
    return reports.category_ranking(t.entries, t.categories)


def top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The biggest expense category of each account's month."""
    t = Tables(spark, tables_dir)
    return reports.top_category(t.entries, t.categories)


def category_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's chart colour from the palette, with a muted fallback."""
    t = Tables(spark, tables_dir)
    return reports.category_colors(t.categories, t.palette)


def category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense chart rows: spend, share, rank and palette colour per category and month."""
    t = Tables(spark, tables_dir)
    return reports.category_breakdown(t.entries, t.categories, t.palette)


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income, spent and saved against the previous calendar month."""
    t = Tables(spark, tables_dir)
    return reports.month_over_month(reports.account_month_totals(t.entries, t.categories))


def home_dashboard(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Home page figures per account: balance, month flows with change labels, top category."""
    t = Tables(spark, tables_dir)
    return reports.home_dashboard(t.entries, t.categories, t.accounts, as_of)


def category_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's spending per expense category over all its months."""
    t = Tables(spark, tables_dir)
    return reports.category_month_trend(t.entries, t.categories)


def recurring_entries(spark: SparkSession, tables_dir: str, min_months: int = 3) -> DataFrame:
    """Bills, subscriptions and pay: items booked in several months in a row."""
    return reports.recurring_entries(Tables(spark, tables_dir).entries, min_months)


def home_page_text(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The home page's figures as money text in each account's format. The
    figures of all months and of their categories are published alongside."""
    t = Tables(spark, tables_dir)
    root = source_output_root(spark, tables_dir)
    totals = reports.account_month_totals(t.entries, t.categories)
    spend = reports.category_spend(t.entries, t.categories)
    publish_table(spark, root, "month_text",
                  reports.figures_as_text(totals, t.accounts, "income", "spent", "saved"))
    publish_table(spark, root, "category_text", reports.figures_as_text(spend, t.accounts, "spend"))
    return reports.home_page_text(
        reports.home_dashboard(t.entries, t.categories, t.accounts, as_of), t.accounts)


def month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics page rows; the category breakdown and the month trend are
    published alongside."""
    t = Tables(spark, tables_dir)
    shared = reports.category_months(t.entries, t.categories)
    root = source_output_root(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    shared = shared.checkpoint()
    report, breakdown, trend = reports.month_report_from(shared, t.palette)
    publish_table(spark, root, "month_breakdown", breakdown)
    publish_table(spark, root, "month_trend", trend)
    return report


# ------------------------------------------------------------ ledger reads

def entries_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's ledger in (entry_date, id) order, declared schema."""
    return ledger.scan_in_order(Tables(spark, tables_dir).entries)


def entries_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with its category name and income flag, archived categories included."""
    t = Tables(spark, tables_dir)
    return ledger.enrich(t.entries, t.categories).select(
        "id", "user_id", "category_id", "amount", "category_name", "is_income")


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's running balance in (entry_date, id) order across months."""
    return ledger.with_running_balance(Tables(spark, tables_dir).entries).select(
        "id", "user_id", "entry_date", "amount", "running_balance")


def month_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's month key, display label and previous month."""
    return ledger.month_buckets(Tables(spark, tables_dir).entries)


def filter_date_range(spark: SparkSession, tables_dir: str, start: dt.date = RANGE_START,
                      end: dt.date = RANGE_END) -> DataFrame:
    """Entries within inclusive dates, with a balance that starts at the lower bound."""
    return ledger.filter_date_range(Tables(spark, tables_dir).entries, start, end).select(
        "id", "user_id", "entry_date", "amount", "running_balance")


def filter_month(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """One month of every ledger, keeping balances earned over the whole history."""
    return ledger.month_balances(Tables(spark, tables_dir).entries, month).select(
        "id", "user_id", "entry_date", "amount", "running_balance")


def filter_entry_type(spark: SparkSession, tables_dir: str, type_filter: str = "Expense") -> DataFrame:
    """Income or expense entries by the category flag, never by the sign."""
    t = Tables(spark, tables_dir)
    rows = ledger.enrich(ledger.owned(t.entries), t.categories)
    return ledger.filter_entry_type(rows, type_filter).select("id", "user_id", "amount", "is_income")


def filter_item_search(spark: SparkSession, tables_dir: str, term: str = "CAFÉ") -> DataFrame:
    """Entries whose item matches a case-insensitive regular expression."""
    rows = ledger.owned(Tables(spark, tables_dir).entries)
    return ledger.filter_item_search(rows, term).select("id", "user_id", "item")


def filter_categories(spark: SparkSession, tables_dir: str,
                      names: tuple[str, ...] = ("Groceries", "Dining Out", "Old Hobby")) -> DataFrame:
    """Entries whose category name is in a list; an empty list keeps all."""
    t = Tables(spark, tables_dir)
    rows = ledger.enrich(ledger.owned(t.entries), t.categories)
    return ledger.filter_categories(rows, list(names)).select("id", "user_id", "category_name")


def filter_payment_method(spark: SparkSession, tables_dir: str, method: str = "Cash") -> DataFrame:
    """Card or cash entries for accounts that track methods; others pass."""
    t = Tables(spark, tables_dir)
    return ledger.filter_payment_method(t.entries, t.accounts, method).select(
        "id", "user_id", "payment_method")


def account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's money format and payment tracking, defaults filled, untracked methods blanked."""
    t = Tables(spark, tables_dir)
    return ledger.with_profiles(t.entries, t.accounts).select(
        "id", "user_id", "symbol", "decimals", "thousands_sep", "decimal_sep",
        "tracks_payment", "payment_method")


def categories_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category catalogue with the standard categories added where missing."""
    return seed_categories(Tables(spark, tables_dir).categories)


def categories_list(spark: SparkSession, tables_dir: str, include_archived: bool = False) -> DataFrame:
    """Categories in display order, archived ones hidden unless asked for."""
    return list_categories(Tables(spark, tables_dir).categories, include_archived)


