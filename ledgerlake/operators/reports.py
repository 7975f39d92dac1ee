"""Period reports over all accounts: balances, monthly income / spent /
saved, category breakdowns, rankings, month-over-month change and the
home and analytics page figures.

Reports classify money by the category's ``is_income`` flag, never by the
sign of the amount, and never add amounts of different accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import money_digits_sql, money_text
from ledgerlake.functions.months import (in_month, month_key, month_label, previous_month,
                                         utc_midnight)
from ledgerlake.functions.text import normal_name
from ledgerlake.operators.common import bounded_broadcast
from ledgerlake.operators.ledger import enrich, owned, with_profiles
from ledgerlake.sources.tables import TOTAL

# Chart colour of a category that has none in the palette (muted grey).
MUTED_COLOR = "#8B8D93"


def _total(col: Column) -> Column:
    """Exact sum, 0 over no rows, as decimal(22,2)."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(TOTAL)


def _flows(is_income="is_income", amount="amount", where: Column | None = None) -> list[Column]:
    """income, spent and saved aggregates by the category flag.

    Entries of unknown categories (null flag) count in neither."""
    inc = F.col(is_income)
    amt = F.col(amount)
    cond_in = inc if where is None else (inc & where)
    cond_out = ~inc if where is None else (~inc & where)
    income = _total(F.when(cond_in, amt))
    spent = (-_total(F.when(cond_out, amt))).cast(TOTAL)
    return [income, spent]


def _with_saved(df: DataFrame, prefix: str = "") -> DataFrame:
    return df.withColumn(f"{prefix}saved",
                         (F.col(f"{prefix}income") - F.col(f"{prefix}spent")).cast(TOTAL))


def account_ids(accounts: DataFrame, per_account: DataFrame) -> DataFrame:
    """Outer-join a per-account table with every known account.

    An account is each ``user_id`` of ``accounts`` plus every owner that
    appears in the ledger. Both sides have one row per account, so this is
    a shuffle join on ``user_id`` of two small tables."""
    ids = accounts.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ids.join(per_account, "user_id", "full")


# ---------------------------------------------------------------- balances

def current_balance(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum of every amount per account, later-dated entries included."""
    sums = owned(entries).groupBy("user_id").agg(F.sum("amount").alias("balance"))
    return account_ids(accounts, sums).select(
        "user_id", F.coalesce("balance", F.lit(0)).cast(TOTAL).alias("balance"))


CURRENT_BALANCE_SQL = """
SELECT u.user_id, CAST(COALESCE(s.balance, 0) AS DECIMAL(22,2)) AS balance
FROM (SELECT user_id FROM accounts UNION SELECT user_id FROM entries WHERE user_id IS NOT NULL) u
LEFT JOIN (SELECT user_id, SUM(amount) AS balance FROM entries
           WHERE user_id IS NOT NULL GROUP BY user_id) s ON u.user_id = s.user_id
"""


def balance_as_of(entries: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Balance up to and including ``as_of``, and what is dated after it."""
    later = F.col("entry_date") > F.lit(as_of)
    sums = owned(entries).groupBy("user_id").agg(
        F.sum(F.when(~later, F.col("amount"))).alias("balance"),
        F.sum(F.when(later, F.col("amount"))).alias("later_total"),
        F.count(F.when(later, F.lit(1))).alias("later_count"))
    return account_ids(accounts, sums).select(
        "user_id",
        F.coalesce("balance", F.lit(0)).cast(TOTAL).alias("balance"),
        F.coalesce("later_total", F.lit(0)).cast(TOTAL).alias("later_total"),
        F.coalesce("later_count", F.lit(0)).cast("long").alias("later_count"))


BALANCE_AS_OF_SQL = """
SELECT u.user_id,
  CAST(COALESCE(SUM(CASE WHEN e.entry_date <= DATE '2026-06-15' THEN e.amount END), 0) AS DECIMAL(22,2)) AS balance,
  CAST(COALESCE(SUM(CASE WHEN e.entry_date > DATE '2026-06-15' THEN e.amount END), 0) AS DECIMAL(22,2)) AS later_total,
  CAST(COUNT(CASE WHEN e.entry_date > DATE '2026-06-15' THEN 1 END) AS BIGINT) AS later_count
FROM (SELECT user_id FROM accounts UNION SELECT user_id FROM entries WHERE user_id IS NOT NULL) u
LEFT JOIN entries e ON e.user_id = u.user_id
GROUP BY u.user_id
"""


def month_end_balances(entries: DataFrame) -> DataFrame:
    """Closing balance of every month in which an account has entries.

    Month totals are summed first, so the window runs over at most one row
    per calendar month of each account."""
    months = _keyed(owned(entries).groupBy("user_id", F.trunc("entry_date", "month").alias("month"))
                    .agg(F.sum("amount").alias("_m")))
    upto = Window.partitionBy("user_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return months.select("user_id", "month",
                         F.sum("_m").over(upto).cast(TOTAL).alias("closing_balance"))


MONTH_END_BALANCES_SQL = """
SELECT user_id, month,
  CAST(SUM(m) OVER (PARTITION BY user_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(22,2)) AS closing_balance
FROM (SELECT user_id, strftime(entry_date, '%Y-%m') AS month, SUM(amount) AS m
      FROM entries WHERE user_id IS NOT NULL GROUP BY 1, 2) t
"""


# ------------------------------------------------------------ month totals

def _monthly(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Owned entries with ``month`` as its first day, which groups faster than
    text; :func:`_keyed` writes it as text once the rows are grouped."""
    return enrich(owned(entries), categories).withColumn("month", F.trunc("entry_date", "month"))


def _keyed(grouped: DataFrame) -> DataFrame:
    return grouped.withColumn("month", month_key("month"))


def account_month_totals(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Income, spent and saved of every account and month with entries."""
    rows = _monthly(entries, categories)
    return _with_saved(_keyed(rows.groupBy("user_id", "month").agg(
        *[c.alias(n) for c, n in zip(_flows(), ["income", "spent"])])))


ACCOUNT_MONTH_TOTALS_SQL = """
SELECT e.user_id, strftime(e.entry_date, '%Y-%m') AS month,
  CAST(COALESCE(SUM(CASE WHEN c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS income,
  CAST(-COALESCE(SUM(CASE WHEN NOT c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS spent,
  CAST(COALESCE(SUM(CASE WHEN c.is_income THEN e.amount END), 0)
       + COALESCE(SUM(CASE WHEN NOT c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS saved
FROM entries e LEFT JOIN categories c ON e.category_id = c.id
WHERE e.user_id IS NOT NULL
GROUP BY 1, 2
"""


def months_and_balances(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Entry count, flows and closing balance of every account and month with
    entries, from one pass over the ledger."""
    rows = _monthly(entries, categories)
    months = _with_saved(_keyed(rows.groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("entry_count"), F.sum("amount").alias("_m"),
        *[c.alias(n) for c, n in zip(_flows(), ["income", "spent"])])))
    upto = Window.partitionBy("user_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return months.select("user_id", "month", "entry_count", "income", "spent", "saved",
                         F.sum("_m").over(upto).cast(TOTAL).alias("closing_balance"))


def months_and_balances_sql(entries: str) -> str:
    """DuckDB text of :func:`months_and_balances` over the ledger ``entries``."""
    return f"""
SELECT user_id, month, entry_count, income, spent, CAST(income - spent AS DECIMAL(22,2)) AS saved,
  CAST(SUM(m) OVER (PARTITION BY user_id ORDER BY month) AS DECIMAL(22,2)) AS closing_balance
FROM (SELECT e.user_id, strftime(e.entry_date, '%Y-%m') AS month, COUNT(*) AS entry_count, SUM(e.amount) AS m,
        CAST(COALESCE(SUM(CASE WHEN c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS income,
        CAST(-COALESCE(SUM(CASE WHEN NOT c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS spent
      FROM ({entries}) e LEFT JOIN categories c ON e.category_id = c.id
      WHERE e.user_id IS NOT NULL GROUP BY 1, 2) t
"""


def month_summary(entries: DataFrame, categories: DataFrame, accounts: DataFrame,
                  month: str) -> DataFrame:
    """One month's income, spent and saved for every account, 0 if empty."""
    # One pass over the ledger: every owner appears, the month's rows sum.
    rows = enrich(owned(entries), categories)
    sums = rows.groupBy("user_id").agg(
        *[c.alias(n) for c, n in zip(_flows(where=in_month("entry_date", month)),
                                     ["income", "spent"])])
    out = account_ids(accounts, sums).select(
        "user_id",
        F.coalesce("income", F.lit(0)).cast(TOTAL).alias("income"),
        F.coalesce("spent", F.lit(0)).cast(TOTAL).alias("spent"))
    return _with_saved(out)


MONTH_SUMMARY_SQL = """
SELECT u.user_id,
  CAST(COALESCE(SUM(CASE WHEN c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS income,
  CAST(-COALESCE(SUM(CASE WHEN NOT c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS spent,
  CAST(COALESCE(SUM(CASE WHEN c.is_income THEN e.amount END), 0)
     + COALESCE(SUM(CASE WHEN NOT c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS saved
FROM (SELECT user_id FROM accounts UNION SELECT user_id FROM entries WHERE user_id IS NOT NULL) u
LEFT JOIN entries e ON e.user_id = u.user_id
  AND e.entry_date >= DATE '2026-05-01' AND e.entry_date < DATE '2026-06-01'
LEFT JOIN categories c ON e.category_id = c.id
GROUP BY u.user_id
"""


def monthly_trend(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Income and spent per account and month with entries, with a label."""
    rows = _monthly(entries, categories)
    return rows.groupBy("user_id", "month").agg(
        *[c.alias(n) for c, n in zip(_flows(), ["income", "spent"])]).select(
        "user_id", month_key("month").alias("month"), month_label("month").alias("month_label"),
        "income", "spent")


MONTHLY_TREND_SQL = """
SELECT e.user_id, strftime(e.entry_date, '%Y-%m') AS month,
  strftime(MIN(e.entry_date), '%b %Y') AS month_label,
  CAST(COALESCE(SUM(CASE WHEN c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS income,
  CAST(-COALESCE(SUM(CASE WHEN NOT c.is_income THEN e.amount END), 0) AS DECIMAL(22,2)) AS spent
FROM entries e LEFT JOIN categories c ON e.category_id = c.id
WHERE e.user_id IS NOT NULL
GROUP BY 1, 2
"""


def available_months(entries: DataFrame) -> DataFrame:
    """Months with entries per account, newest first; rank 1 is the default."""
    months = _keyed(owned(entries).select("user_id", F.trunc("entry_date", "month").alias("month"))
                    .distinct())
    newest = Window.partitionBy("user_id").orderBy(F.desc("month"))
    rank = F.row_number().over(newest)
    return months.select("user_id", "month", rank.alias("rank"),
                         (rank == 1).alias("is_default"))


AVAILABLE_MONTHS_SQL = """
SELECT user_id, month, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY month DESC) AS INTEGER) AS rank,
  ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY month DESC) = 1 AS is_default
FROM (SELECT DISTINCT user_id, strftime(entry_date, '%Y-%m') AS month FROM entries WHERE user_id IS NOT NULL) t
"""


def month_categories(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Sorted distinct category names used in each account's month."""
    names = _keyed(_monthly(entries, categories).where(F.col("category_name").isNotNull())
                   .select("user_id", "month", "category_name").distinct())
    order = Window.partitionBy("user_id", "month").orderBy("category_name")
    return names.withColumn("position", F.row_number().over(order))


MONTH_CATEGORIES_SQL = """
SELECT user_id, month, category_name,
  CAST(ROW_NUMBER() OVER (PARTITION BY user_id, month ORDER BY category_name COLLATE "binary") AS INTEGER) AS position
FROM (SELECT DISTINCT e.user_id, strftime(e.entry_date, '%Y-%m') AS month, c.name AS category_name
      FROM entries e JOIN categories c ON e.category_id = c.id WHERE e.user_id IS NOT NULL) t
"""


def late_entry_restatements(entries: DataFrame) -> DataFrame:
    """Entries recorded (UTC) on or after the first day of the month after
    their entry date, counted and summed per account and month."""
    next_month = F.add_months(F.trunc("entry_date", "month"), 1)
    late = owned(entries).where(F.col("created_at") >= utc_midnight(next_month))
    return late.groupBy("user_id", month_key("entry_date").alias("month")).agg(
        F.count(F.lit(1)).alias("late_count"),
        F.sum("amount").cast(TOTAL).alias("late_total"))


LATE_ENTRY_RESTATEMENTS_SQL = """
SELECT user_id, strftime(entry_date, '%Y-%m') AS month, COUNT(*) AS late_count,
  CAST(SUM(amount) AS DECIMAL(22,2)) AS late_total
FROM entries
WHERE user_id IS NOT NULL
  AND created_at >= CAST(date_trunc('month', entry_date) + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY 1, 2
"""


def recurring_entries(entries: DataFrame, min_months: int = 3) -> DataFrame:
    """Items that an account books in at least ``min_months`` calendar months in
    a row, such as bills and pay. Case and outer spaces of the item do not count.

    Entries are summed by month first; a month's number less its rank among the
    item's months is the same throughout an unbroken run."""
    key = normal_name("item")
    months = (owned(entries).where(key != "")
              .groupBy("user_id", key.alias("item_key"), F.trunc("entry_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
              .where(F.col("month").isNotNull()))
    order = Window.partitionBy("user_id", "item_key").orderBy("month")
    number = F.year("month") * 12 + F.month("month")
    runs = months.withColumn("run", number - F.row_number().over(order)).groupBy(
        "user_id", "item_key", "run").agg(
        F.date_format(F.min("month"), "yyyy-MM").alias("first_month"),
        F.date_format(F.max("month"), "yyyy-MM").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("month_count"), F.sum("n").alias("entry_count"),
        F.sum("amount").cast(TOTAL).alias("total"))
    return runs.where(F.col("month_count") >= min_months).drop("run")


RECURRING_ENTRIES_SQL = r"""
WITH keyed AS (
  SELECT user_id, lower(regexp_replace(item, '^[\s\x{0B}\x{85}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS item_key,
    date_trunc('month', entry_date) AS month, amount
  FROM entries WHERE user_id IS NOT NULL AND entry_date IS NOT NULL),
starts AS (
  SELECT DISTINCT user_id, item_key, month FROM keyed k
  WHERE item_key <> '' AND NOT EXISTS (SELECT 1 FROM keyed p WHERE p.user_id = k.user_id
    AND p.item_key = k.item_key AND p.month = k.month - INTERVAL 1 MONTH)),
runs AS (
  SELECT k.user_id, k.item_key, k.month, k.amount, s.month AS first
  FROM keyed k ASOF JOIN starts s ON s.user_id = k.user_id AND s.item_key = k.item_key AND s.month <= k.month)
SELECT user_id, item_key, strftime(first, '%Y-%m') AS first_month, strftime(MAX(month), '%Y-%m') AS last_month,
  CAST(COUNT(DISTINCT month) AS INTEGER) AS month_count, COUNT(*) AS entry_count,
  CAST(SUM(amount) AS DECIMAL(22,2)) AS total
FROM runs GROUP BY user_id, item_key, first HAVING COUNT(DISTINCT month) >= 3
"""


def payment_method_mix(entries: DataFrame, categories: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """Monthly spending by ``Card``, ``Cash`` and anything else (exact text)
    for accounts that track payment methods."""
    # Keep only tracking accounts' rows before aggregating.
    tracked = bounded_broadcast(accounts.where(F.col("tracks_payment")).select("user_id"),
                                probe=accounts)
    rows = _monthly(entries.join(tracked, "user_id", "left_semi"), categories)
    pm = F.col("payment_method")
    card = F.coalesce(pm == "Card", F.lit(False))
    cash = F.coalesce(pm == "Cash", F.lit(False))
    expense = ~F.col("is_income")
    sums = rows.groupBy("user_id", "month").agg(
        (-_total(F.when(expense & card, F.col("amount")))).cast(TOTAL).alias("card_spent"),
        (-_total(F.when(expense & cash, F.col("amount")))).cast(TOTAL).alias("cash_spent"),
        (-_total(F.when(expense & ~card & ~cash, F.col("amount")))).cast(TOTAL).alias("other_spent"))
    return _keyed(sums)


PAYMENT_METHOD_MIX_SQL = """
SELECT e.user_id, strftime(e.entry_date, '%Y-%m') AS month,
  CAST(-COALESCE(SUM(CASE WHEN NOT c.is_income AND e.payment_method = 'Card' THEN e.amount END), 0) AS DECIMAL(22,2)) AS card_spent,
  CAST(-COALESCE(SUM(CASE WHEN NOT c.is_income AND e.payment_method = 'Cash' THEN e.amount END), 0) AS DECIMAL(22,2)) AS cash_spent,
  CAST(-COALESCE(SUM(CASE WHEN NOT c.is_income AND (e.payment_method IS NULL OR e.payment_method NOT IN ('Card', 'Cash'))
                          THEN e.amount END), 0) AS DECIMAL(22,2)) AS other_spent
FROM entries e LEFT JOIN categories c ON e.category_id = c.id
WHERE e.user_id IN (SELECT user_id FROM accounts WHERE tracks_payment)
GROUP BY 1, 2
"""


# ------------------------------------------------------- category reports

def category_spend(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Absolute net amount per expense category, account and month.

    A net refund still shows as positive spending."""
    rows = _monthly(entries, categories).where(~F.col("is_income"))
    return _keyed(rows.groupBy("user_id", "month", "category_name").agg(
        F.abs(F.sum("amount")).cast(TOTAL).alias("spend")))


CATEGORY_SPEND_SQL = """
SELECT e.user_id, strftime(e.entry_date, '%Y-%m') AS month, c.name AS category_name,
  CAST(ABS(SUM(e.amount)) AS DECIMAL(22,2)) AS spend
FROM entries e JOIN categories c ON e.category_id = c.id
WHERE e.user_id IS NOT NULL AND NOT c.is_income
GROUP BY 1, 2, 3
"""


def category_month_trend(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """One line per account and expense category over all the account's months;
    months in which the category has no entries count 0.

    An account has one row per calendar month and one per category, so pairing
    them stays small however many entries it has."""
    spent = _monthly(entries, categories).groupBy("user_id", "month", "category_name", "is_income").agg(
        (-F.sum("amount")).alias("spent"))
    lines = spent.where(~F.col("is_income"))
    grid = spent.select("user_id", "month").distinct().join(
        lines.select("user_id", "category_name").distinct(), "user_id")
    rows = grid.join(lines.drop("is_income"), ["user_id", "month", "category_name"], "left")
    return rows.select("user_id", "category_name", month_key("month").alias("month"),
                       month_label("month").alias("month_label"),
                       F.coalesce("spent", F.lit(0)).cast(TOTAL).alias("spent"))


CATEGORY_MONTH_TREND_SQL = """
WITH e AS (SELECT e.user_id, date_trunc('month', e.entry_date) AS m, e.amount, c.name, c.is_income
           FROM entries e LEFT JOIN categories c ON c.id = e.category_id WHERE e.user_id IS NOT NULL)
SELECT k.user_id, k.name AS category_name, strftime(d.m, '%Y-%m') AS month, strftime(d.m, '%b %Y') AS month_label,
  CAST(-COALESCE(SUM(e.amount), 0) AS DECIMAL(22,2)) AS spent
FROM (SELECT DISTINCT user_id, name FROM e WHERE NOT is_income) k
JOIN (SELECT DISTINCT user_id, m FROM e) d ON d.user_id = k.user_id
LEFT JOIN e ON e.user_id = k.user_id AND e.m = d.m AND e.name = k.name AND NOT e.is_income
GROUP BY k.user_id, k.name, d.m
"""


def _tenths_half_even(x: Column) -> Column:
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def with_share(spend: DataFrame) -> DataFrame:
    """``share``: percentage of the account-month's total category spend,
    to one decimal rounded half to even; null when that total is 0."""
    month = Window.partitionBy("user_id", "month")
    total = F.sum("spend").over(month)
    pct = F.col("spend").cast("double") / total.cast("double") * F.lit(100.0)
    return spend.withColumn("share", F.when(total != 0, _tenths_half_even(pct)))


def with_rank(spend: DataFrame) -> DataFrame:
    """``rank``: 1..n by spend ascending, then name in code-point order."""
    order = Window.partitionBy("user_id", "month").orderBy("spend", "category_name")
    return spend.withColumn("rank", F.row_number().over(order))


def category_share(entries: DataFrame, categories: DataFrame) -> DataFrame:
    return with_share(category_spend(entries, categories)).select(
        "user_id", "month", "category_name", "share")


CATEGORY_SHARE_SQL = """
SELECT user_id, month, category_name,
  CASE WHEN SUM(spend) OVER w <> 0
       THEN round_even(CAST(spend AS DOUBLE) / CAST(SUM(spend) OVER w AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END AS share
FROM (""" + CATEGORY_SPEND_SQL + """) s
WINDOW w AS (PARTITION BY user_id, month)
"""


def category_ranking(entries: DataFrame, categories: DataFrame) -> DataFrame:
    return with_rank(category_spend(entries, categories))


CATEGORY_RANKING_SQL = """
SELECT user_id, month, category_name, spend,
  CAST(ROW_NUMBER() OVER (PARTITION BY user_id, month ORDER BY spend, category_name COLLATE "binary") AS INTEGER) AS rank
FROM (""" + CATEGORY_SPEND_SQL + """) s
"""


def top_of(spend: DataFrame) -> DataFrame:
    """The largest spend per account-month; ties go to the first name."""
    order = Window.partitionBy("user_id", "month").orderBy(F.desc("spend"), "category_name")
    return (spend.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("user_id", "month", F.col("category_name").alias("top_category"),
                    F.col("spend").alias("top_spend")))


def top_category(entries: DataFrame, categories: DataFrame) -> DataFrame:
    return top_of(category_spend(entries, categories))


TOP_CATEGORY_SQL = """
SELECT user_id, month, category_name AS top_category, spend AS top_spend
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, month
                                   ORDER BY spend DESC, category_name COLLATE "binary") AS r
      FROM (""" + CATEGORY_SPEND_SQL + """) s) t
WHERE r = 1
"""


def category_colors(categories: DataFrame, palette: DataFrame) -> DataFrame:
    """Each category's chart colour: the palette colour of its exact name,
    else the muted fallback. The stored category colour is not used."""
    pal = bounded_broadcast(palette.select(F.col("category_name").alias("_pname"),
                                           F.col("color").alias("_pcolor")))
    return categories.join(pal, categories["name"] == pal["_pname"], "left").select(
        "id", "name", F.coalesce("_pcolor", F.lit(MUTED_COLOR)).alias("chart_color"))


CATEGORY_COLORS_SQL = """
SELECT c.id, c.name, COALESCE(p.color, '#8B8D93') AS chart_color
FROM categories c LEFT JOIN palette p ON p.category_name = c.name
"""


def category_breakdown(entries: DataFrame, categories: DataFrame,
                       palette: DataFrame) -> DataFrame:
    """Expense chart rows: spend, share, rank and palette colour."""
    spend = with_rank(with_share(category_spend(entries, categories)))
    pal = bounded_broadcast(palette.select(F.col("category_name").alias("_pname"),
                                           F.col("color").alias("_pcolor")))
    return spend.join(pal, spend["category_name"] == pal["_pname"], "left").select(
        "user_id", "month", "category_name", "spend", "share", "rank",
        F.coalesce("_pcolor", F.lit(MUTED_COLOR)).alias("color"))


CATEGORY_BREAKDOWN_SQL = """
SELECT s.user_id, s.month, s.category_name, s.spend,
  CASE WHEN SUM(s.spend) OVER w <> 0
       THEN round_even(CAST(s.spend AS DOUBLE) / CAST(SUM(s.spend) OVER w AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END AS share,
  CAST(ROW_NUMBER() OVER (PARTITION BY s.user_id, s.month ORDER BY s.spend, s.category_name COLLATE "binary") AS INTEGER) AS rank,
  COALESCE(p.color, '#8B8D93') AS color
FROM (""" + CATEGORY_SPEND_SQL + """) s LEFT JOIN palette p ON p.category_name = s.category_name
WINDOW w AS (PARTITION BY s.user_id, s.month)
"""


# ------------------------------------------------------ month over month

def change_pct(cur: Column, prev: Column) -> Column:
    """(cur - prev) / |prev| * 100 in double; null when prev is 0."""
    return F.when(prev != 0, (cur - prev).cast("double") / F.abs(prev.cast("double")) * F.lit(100.0))


def change_label(change: Column) -> Column:
    """``+12% vs last month``: rounded half to even, signed, ``-0`` kept."""
    return F.when(change.isNotNull(), F.concat(
        F.format_string("%+.0f", F.rint(change)), F.lit("% vs last month")))


def month_over_month(totals: DataFrame) -> DataFrame:
    """Pair each account-month's totals with the previous calendar month
    (zeros when that month has no entries: gaps are not skipped).

    The lag runs over one row per month of an account, so its window is
    bounded by the calendar, not by the number of entries."""
    order = Window.partitionBy("user_id").orderBy("month")
    prev_key = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    x = totals.withColumn("_lag_month", F.lag("month").over(order))
    cols = []
    for field in ("income", "spent", "saved"):
        prev = F.when(F.col("_lag_month") == prev_key, F.lag(field).over(order)).otherwise(F.lit(0))
        cols.append(change_pct(F.col(field), prev).alias(f"{field}_change"))
    x = x.select("user_id", "month", *cols)
    return x.select("user_id", "month", "income_change", "spent_change", "saved_change",
                    *[change_label(F.col(f"{f}_change")).alias(f"{f}_label")
                      for f in ("income", "spent", "saved")])


# --------------------------------------------------------------- pages

def home_dashboard(entries: DataFrame, categories: DataFrame, accounts: DataFrame,
                   as_of: dt.date) -> DataFrame:
    """Home page figures per account for the month holding ``as_of``:
    balance, this and last month's flows with change labels, and the
    month's biggest expense category.

    Balance and both months' flows come from one aggregation pass."""
    month = as_of.strftime("%Y-%m")
    prev = previous_month(month)
    rows = enrich(owned(entries), categories)
    in_m, in_p = in_month("entry_date", month), in_month("entry_date", prev)
    inc, spent = _flows(where=in_m)
    p_inc, p_spent = _flows(where=in_p)
    sums = rows.groupBy("user_id").agg(
        F.sum("amount").alias("balance"), inc.alias("income"), spent.alias("spent"),
        p_inc.alias("p_income"), p_spent.alias("p_spent"))
    top = top_of(category_spend(entries.where(in_m), categories)).drop("month")
    base = account_ids(accounts, sums)
    zero = F.lit(0).cast(TOTAL)
    base = base.select(
        "user_id", F.coalesce("balance", zero).cast(TOTAL).alias("balance"),
        *[F.coalesce(c, zero).cast(TOTAL).alias(c) for c in ("income", "spent", "p_income", "p_spent")])
    base = _with_saved(_with_saved(base), "p_")
    changes = [change_pct(F.col(f), F.col(f"p_{f}")).alias(f"{f}_change")
               for f in ("income", "spent", "saved")]
    base = base.select("user_id", "balance", "income", "spent", "saved", *changes)
    base = base.select("*", *[change_label(F.col(f"{f}_change")).alias(f"{f}_label")
                              for f in ("income", "spent", "saved")])
    return base.join(top, "user_id", "left")


def home_page_text(dashboard: DataFrame, accounts: DataFrame) -> DataFrame:
    """The dashboard's figures as money text in each account's format."""
    rows = with_profiles(dashboard.withColumn("payment_method", F.lit(None).cast("string")), accounts)
    line = F.concat(F.lit("Biggest category this month: "), "top_category", F.lit(" \u00b7 "),
                    money_text("top_spend"))
    return rows.select("user_id", *money_columns("balance", "income", "spent", "saved"),
                       F.when(F.col("top_category").isNotNull(), line).alias("top_category_text"))


def money_columns(*names: str) -> list[Column]:
    return [money_text(n).alias(f"{n}_text") for n in names]


def figures_as_text(rows: DataFrame, accounts: DataFrame, *figures: str) -> DataFrame:
    """``rows`` with money text beside their key columns in place of figures."""
    keys = [c for c in ("user_id", "month", "category_name") if c in rows.columns]
    named = with_profiles(rows.withColumn("payment_method", F.lit(None).cast("string")), accounts)
    return named.select(*keys, *money_columns(*figures))


def category_months(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Net amount per account, month and category (unknown ones as null):
    the small aggregate every analytics-page output is derived from."""
    rows = _monthly(entries, categories)
    return _keyed(rows.groupBy("user_id", "month", "category_name", "is_income").agg(
        F.sum("amount").alias("net"), F.min("entry_date").alias("first_date")))


def month_report(entries: DataFrame, categories: DataFrame,
                 palette: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Analytics page per account and month: (report, breakdown, trend).

    All three come from :func:`category_months`, so the ledger is read and
    shuffled once; the caller may checkpoint that aggregate to share it."""
    return month_report_from(category_months(entries, categories), palette)


def month_report_from(cat_months: DataFrame, palette: DataFrame
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report, breakdown, trend) from a :func:`category_months` table."""
    totals = _with_saved(cat_months.groupBy("user_id", "month").agg(
        F.min("first_date").alias("_d"),
        *[c.alias(n) for c, n in zip(_flows(amount="net"), ["income", "spent"])]))
    newest = Window.partitionBy("user_id")
    report = totals.select(
        "user_id", "month", month_label("_d").alias("month_label"), "income", "spent", "saved",
        (F.col("month") == F.max("month").over(newest)).alias("is_newest"))
    trend = totals.select("user_id", "month", month_label("_d").alias("month_label"),
                          "income", "spent")
    spend = cat_months.where(~F.col("is_income")).select(
        "user_id", "month", "category_name", F.abs("net").cast(TOTAL).alias("spend"))
    spend = with_rank(with_share(spend))
    pal = bounded_broadcast(palette.select(F.col("category_name").alias("_pname"),
                                           F.col("color").alias("_pcolor")))
    breakdown = spend.join(pal, spend["category_name"] == pal["_pname"], "left").select(
        "user_id", "month", "category_name", "spend", "share", "rank",
        F.coalesce("_pcolor", F.lit(MUTED_COLOR)).alias("color"))
    return report, breakdown, trend


MONTH_REPORT_SQL = """
SELECT t.user_id, t.month, t.month_label, t.income, t.spent,
  CAST(t.income - t.spent AS DECIMAL(22,2)) AS saved,
  t.month = MAX(t.month) OVER (PARTITION BY t.user_id) AS is_newest
FROM (""" + MONTHLY_TREND_SQL + """) t
"""


HOME_DASHBOARD_SQL = """
WITH u AS (SELECT user_id FROM accounts UNION SELECT user_id FROM entries WHERE user_id IS NOT NULL),
e AS (SELECT e.*, c.name AS category_name, c.is_income FROM entries e LEFT JOIN categories c ON c.id = e.category_id
      WHERE e.user_id IS NOT NULL),
s AS (SELECT u.user_id,
  CAST(COALESCE(SUM(e.amount), 0) AS DECIMAL(22,2)) AS balance,
  CAST(COALESCE(SUM(CASE WHEN e.is_income AND strftime(e.entry_date, '%Y-%m') = '2026-06' THEN e.amount END), 0) AS DECIMAL(22,2)) AS income,
  CAST(-COALESCE(SUM(CASE WHEN NOT e.is_income AND strftime(e.entry_date, '%Y-%m') = '2026-06' THEN e.amount END), 0) AS DECIMAL(22,2)) AS spent,
  CAST(COALESCE(SUM(CASE WHEN e.is_income AND strftime(e.entry_date, '%Y-%m') = '2026-05' THEN e.amount END), 0) AS DECIMAL(22,2)) AS pi,
  CAST(-COALESCE(SUM(CASE WHEN NOT e.is_income AND strftime(e.entry_date, '%Y-%m') = '2026-05' THEN e.amount END), 0) AS DECIMAL(22,2)) AS ps
  FROM u LEFT JOIN e ON e.user_id = u.user_id GROUP BY u.user_id),
v AS (SELECT *, CAST(income - spent AS DECIMAL(22,2)) AS saved, CAST(pi - ps AS DECIMAL(22,2)) AS pv FROM s),
c AS (SELECT user_id, balance, income, spent, saved,
  CASE WHEN pi <> 0 THEN CAST(income - pi AS DOUBLE) / ABS(CAST(pi AS DOUBLE)) * 100.0 END AS income_change,
  CASE WHEN ps <> 0 THEN CAST(spent - ps AS DOUBLE) / ABS(CAST(ps AS DOUBLE)) * 100.0 END AS spent_change,
  CASE WHEN pv <> 0 THEN CAST(saved - pv AS DOUBLE) / ABS(CAST(pv AS DOUBLE)) * 100.0 END AS saved_change FROM v),
top AS (SELECT user_id, category_name, spend FROM (
  SELECT user_id, category_name, CAST(ABS(SUM(amount)) AS DECIMAL(22,2)) AS spend,
    ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ABS(SUM(amount)) DESC, category_name COLLATE "binary") AS r
  FROM e WHERE NOT is_income AND strftime(entry_date, '%Y-%m') = '2026-06' GROUP BY user_id, category_name) x WHERE r = 1)
SELECT c.user_id, balance, income, spent, saved, income_change, spent_change, saved_change,
  printf('%+.0f', round_even(income_change, 0)) || '% vs last month' AS income_label,
  printf('%+.0f', round_even(spent_change, 0)) || '% vs last month' AS spent_label,
  printf('%+.0f', round_even(saved_change, 0)) || '% vs last month' AS saved_label,
  top.category_name AS top_category, top.spend AS top_spend
FROM c LEFT JOIN top ON top.user_id = c.user_id
"""





MONTH_OVER_MONTH_SQL = """
WITH t AS (""" + ACCOUNT_MONTH_TOTALS_SQL + """),
p AS (SELECT t.*, q.income AS pi, q.spent AS ps, q.saved AS pv
      FROM t LEFT JOIN t q ON q.user_id = t.user_id
       AND q.month = strftime(CAST(t.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')),
c AS (SELECT user_id, month,
  CASE WHEN COALESCE(pi, 0) <> 0 THEN CAST(income - COALESCE(pi, 0) AS DOUBLE) / ABS(CAST(pi AS DOUBLE)) * 100.0 END AS income_change,
  CASE WHEN COALESCE(ps, 0) <> 0 THEN CAST(spent - COALESCE(ps, 0) AS DOUBLE) / ABS(CAST(ps AS DOUBLE)) * 100.0 END AS spent_change,
  CASE WHEN COALESCE(pv, 0) <> 0 THEN CAST(saved - COALESCE(pv, 0) AS DOUBLE) / ABS(CAST(pv AS DOUBLE)) * 100.0 END AS saved_change
  FROM p)
SELECT user_id, month, income_change, spent_change, saved_change,
  printf('%+.0f', round_even(income_change, 0)) || '% vs last month' AS income_label,
  printf('%+.0f', round_even(spent_change, 0)) || '% vs last month' AS spent_label,
  printf('%+.0f', round_even(saved_change, 0)) || '% vs last month' AS saved_label
FROM c
"""

_DASHBOARD_MONEY = {name: "sym || ' ' || CASE WHEN {0} < 0 THEN '-' ELSE '' END || ".format(name)
                    + money_digits_sql(name, "dec", "ts", "ds")
                    for name in ("balance", "income", "spent", "saved", "top_spend")}

HOME_PAGE_TEXT_SQL = f"""
SELECT user_id, {_DASHBOARD_MONEY["balance"]} AS balance_text, {_DASHBOARD_MONEY["income"]} AS income_text,
  {_DASHBOARD_MONEY["spent"]} AS spent_text, {_DASHBOARD_MONEY["saved"]} AS saved_text,
  'Biggest category this month: ' || top_category || ' · ' || {_DASHBOARD_MONEY["top_spend"]} AS top_category_text
FROM (SELECT h.*, COALESCE(a.symbol, 'Rp') AS sym, COALESCE(a.decimals, 2) AS dec,
        COALESCE(a.thousands_sep, '.') AS ts, COALESCE(a.decimal_sep, ',') AS ds
      FROM ({HOME_DASHBOARD_SQL}) h LEFT JOIN accounts a ON a.user_id = h.user_id) t
"""
