"""Workbook import: turn spreadsheet ledger rows into ledger entries.

Steps, in the order that decides which rows pass on their dates:

1. keep data rows: below the three header rows and with an item;
2. carry the last written date down each sheet (only data rows pass on
   their date, including carried balances and unknown-category rows);
3. drop the ``Starting Balance`` row that every sheet but the first repeats;
4. match category names ignoring case and outer Unicode whitespace;
5. reject rows without category, owner or date, or with an amount beyond
   the money range; shape the rest as entries noted with their sheet.

Every sheet row ends up accepted, rejected or dropped exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.catalog import match_import_names
from ledgerlake.operators.changes import AMOUNT_LIMIT
from ledgerlake.operators.common import assign_rising_ids
from ledgerlake.sources.tables import ENTRY_COLUMNS, MONEY

KEY = ["workbook", "sheet_index", "row_no"]
HEADER_ROWS = 3
# The balance row each monthly sheet re-injects from the previous sheet.
CARRIED_BALANCE = "Starting Balance"
NET = "decimal(13,2)"
SHEET_TOTAL = "decimal(23,2)"


def is_data_row() -> F.Column:
    return (F.col("row_no") > HEADER_ROWS) & F.col("item").isNotNull()


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.where(is_data_row())


def is_carried_balance() -> F.Column:
    return (F.col("item") == F.lit(CARRIED_BALANCE)) & (F.col("sheet_index") != 0)


def net_amount() -> F.Column:
    """credit - debit with blanks as 0, exact; zeros are kept."""
    return (F.coalesce("credit", F.lit(0)) - F.coalesce("debit", F.lit(0))).cast(NET)


# Rows per block when carrying dates down a sheet.
FILL_BLOCK_ROWS = 65_536


def fill_dates(rows: DataFrame, block_rows: int = FILL_BLOCK_ROWS,
               source: F.Column | None = None) -> DataFrame:
    """``filled_date``: the last date written at or above each data row in
    its sheet. ``source`` is the date each row passes on (default
    ``raw_date``); rows that pass none give null there.

    Two levels, so no task holds a whole sheet: within blocks of
    ``block_rows`` rows a window carries the last date down; each
    block's last date comes from an aggregation, and a window over one row
    per block hands the nearest earlier one to rows still without a date."""
    sheet = ["workbook", "sheet_index"]
    block = F.floor(F.col("row_no") / F.lit(block_rows)).cast("long")
    x = rows.withColumn("_block", block).withColumn(
        "_passed", F.col("raw_date") if source is None else source)
    within = (Window.partitionBy(*sheet, "_block").orderBy("row_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("_local", F.last("_passed", ignorenulls=True).over(within))
    ends = (x.where(F.col("_passed").isNotNull()).groupBy(*sheet, "_block")
            .agg(F.max_by("_passed", "row_no").alias("_block_last")))
    earlier = (Window.partitionBy(*sheet).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = x.select(*sheet, "_block").distinct().join(ends, [*sheet, "_block"], "left")
    blocks = blocks.select(*sheet, "_block", F.last("_block_last", ignorenulls=True).over(
        earlier).alias("_from_above"))
    out = x.join(blocks, [*sheet, "_block"], "left")
    return out.withColumn("filled_date", F.coalesce("_local", "_from_above")).drop(
        "_block", "_passed", "_local", "_from_above")


def classify(sheet_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per sheet row with ``outcome`` and ``reason`` and, for
    accepted rows, the entry values."""
    # Carry dates over all rows, taking them only from data rows, so no
    # join back by key is needed; other rows are dropped below anyway.
    rows = fill_dates(sheet_rows, source=F.when(is_data_row(), F.col("raw_date")))
    rows = match_import_names(rows, categories, "category_name", "_cat")
    amount = net_amount()
    too_big = F.abs(amount) > F.lit(AMOUNT_LIMIT).cast(NET)
    reason = (F.when(F.col("row_no") <= HEADER_ROWS, F.lit("header"))
               .when(F.col("item").isNull(), F.lit("blank"))
               .when(is_carried_balance(), F.lit("balance"))
               .when(F.col("_cat").isNull(), F.lit("category"))
               .when(F.col("user_id").isNull(), F.lit("owner"))
               .when(F.col("filled_date").isNull(), F.lit("date"))
               .when(too_big, F.lit("amount")))
    outcome = (F.when(reason.isin("header", "blank", "balance"), F.lit("dropped"))
                .when(reason.isNotNull(), F.lit("rejected"))
                .otherwise(F.lit("accepted")))
    ok = reason.isNull()
    return rows.select(
        *KEY, "user_id", "item", outcome.alias("outcome"), reason.alias("reason"),
        F.when(ok, F.col("filled_date")).alias("entry_date"),
        F.when(ok, F.col("_cat")).alias("category_id"),
        F.when(ok, amount).alias("amount"),
        F.when(ok, F.concat(F.lit("migrated from "), F.col("sheet_name"))).alias("note"),
        "category_name", "sheet_name", amount.alias("net"))


WORKBOOK_IMPORT_COLUMNS = ["workbook", "sheet_index", "row_no", "user_id", "item", "outcome",
                           "reason", "entry_date", "category_id", "amount", "note"]


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "accepted")


def rejects(classified: DataFrame) -> DataFrame:
    """Rows skipped for a missing or unknown category, as written."""
    return classified.where(F.col("reason") == "category").select(
        *KEY, "category_name", "item", "sheet_name")


def summary(classified: DataFrame) -> DataFrame:
    """Per workbook: accepted, rejected and dropped row counts."""
    out = F.col("outcome")
    return classified.groupBy("workbook").agg(
        F.count(F.when(out == "accepted", 1)).alias("accepted"),
        F.count(F.when(out == "rejected", 1)).alias("rejected"),
        F.count(F.when(out == "dropped", 1)).alias("dropped"))


def preview(classified: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` accepted rows of each workbook in sheet and row
    order (a per-workbook top-k, limited before the shuffle)."""
    order = Window.partitionBy("workbook").orderBy("sheet_index", "row_no")
    top = accepted(classified).withColumn("position", F.row_number().over(order))
    return top.where(F.col("position") <= rows).select(
        "workbook", "position", "sheet_index", "row_no", "item", "entry_date", "category_id",
        "amount")


def balance_check(classified: DataFrame) -> DataFrame:
    """For every sheet that carries a balance over: that balance, what the rows
    accepted from the workbook's earlier sheets add up to, the difference, and
    how many rows of those sheets were rejected.

    Sheets are summed before anything is ordered, so the running totals go over
    one row per sheet."""
    carried, out = F.coalesce(F.col("reason") == "balance", F.lit(False)), F.col("outcome")
    sheets = classified.groupBy("workbook", "sheet_index").agg(
        F.sum(F.when(carried, F.col("net"))).alias("carried"),
        F.sum(F.when(out == "accepted", F.col("amount"))).alias("taken"),
        F.count_if(out == "rejected").alias("rejected"))
    earlier = (Window.partitionBy("workbook").orderBy("sheet_index")
               .rowsBetween(Window.unboundedPreceding, -1))
    return sheets.select(
        "workbook", "sheet_index", F.col("carried").cast(SHEET_TOTAL).alias("carried_balance"),
        F.coalesce(F.sum("taken").over(earlier), F.lit(0)).cast(SHEET_TOTAL).alias("imported_balance"),
        F.coalesce(F.sum("rejected").over(earlier), F.lit(0)).alias("rejected_count"),
    ).where(F.col("carried_balance").isNotNull()).select(
        "workbook", "sheet_index", "carried_balance", "imported_balance",
        (F.col("carried_balance") - F.col("imported_balance")).cast(SHEET_TOTAL).alias("difference"),
        "rejected_count")


def ledger_rows(classified: DataFrame, base_id: int, created_at) -> DataFrame:
    """Accepted rows as ledger entries with ids ``base_id + 1, ...`` in
    (workbook, sheet_index, row_no) order."""
    rows = accepted(classified).select(
        *KEY, "user_id", "item", "entry_date", "category_id",
        F.col("amount").cast(MONEY).alias("amount"), "note",
        F.lit(None).cast("string").alias("payment_method"),
        F.lit(created_at).cast("timestamp").alias("created_at"))
    return assign_rising_ids(rows, KEY, base_id).select(*ENTRY_COLUMNS)


def category_matches(sheet_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Every distinct category text written in the workbooks, resolved."""
    names = sheet_rows.select("category_name").where(F.col("category_name").isNotNull()).distinct()
    return match_import_names(names, categories)


_CLASSIFY_SQL = r"""
WITH cat AS (
  SELECT lower(regexp_replace(name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g')) AS norm,
    MAX(id) AS id FROM categories GROUP BY 1),
dated AS (
  SELECT workbook, sheet_index, row_no,
    last_value(raw_date IGNORE NULLS) OVER (PARTITION BY workbook, sheet_index ORDER BY row_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_date
  FROM sheet_rows WHERE row_no >= 4 AND item IS NOT NULL),
r AS (
  SELECT s.*, d.filled_date, c.id AS cat,
    CAST(COALESCE(s.credit, 0) - COALESCE(s.debit, 0) AS DECIMAL(13,2)) AS net
  FROM sheet_rows s
  LEFT JOIN dated d USING (workbook, sheet_index, row_no)
  LEFT JOIN cat c ON c.norm = lower(regexp_replace(s.category_name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g'))),
x AS (
  SELECT r.*, CASE WHEN row_no < 4 THEN 'header' WHEN item IS NULL THEN 'blank'
    WHEN item = 'Starting Balance' AND sheet_index <> 0 THEN 'balance'
    WHEN cat IS NULL THEN 'category' WHEN user_id IS NULL THEN 'owner'
    WHEN filled_date IS NULL THEN 'date' WHEN ABS(net) > 9999999999.99 THEN 'amount' END AS reason
  FROM r)
SELECT workbook, sheet_index, row_no, user_id, item,
  CASE WHEN reason IN ('header', 'blank', 'balance') THEN 'dropped' WHEN reason IS NOT NULL THEN 'rejected'
       ELSE 'accepted' END AS outcome, reason,
  CASE WHEN reason IS NULL THEN filled_date END AS entry_date,
  CASE WHEN reason IS NULL THEN cat END AS category_id,
  CASE WHEN reason IS NULL THEN net END AS amount,
  CASE WHEN reason IS NULL THEN 'migrated from ' || sheet_name END AS note,
  category_name, sheet_name, net
FROM x
"""

IMPORT_BALANCE_CHECK_SQL = "WITH w AS (" + _CLASSIFY_SQL + """),
carried AS (
  SELECT workbook, sheet_index, CAST(SUM(net) AS DECIMAL(23,2)) AS balance
  FROM w WHERE reason = 'balance' GROUP BY workbook, sheet_index),
reached AS (
  SELECT c.workbook, c.sheet_index, c.balance,
    CAST(COALESCE(SUM(CASE WHEN w.outcome = 'accepted' THEN w.amount END), 0) AS DECIMAL(23,2)) AS imported,
    COUNT(CASE WHEN w.outcome = 'rejected' THEN 1 END) AS rejected_count
  FROM carried c LEFT JOIN w ON w.workbook = c.workbook AND w.sheet_index < c.sheet_index
  GROUP BY c.workbook, c.sheet_index, c.balance)
SELECT workbook, sheet_index, balance AS carried_balance, imported AS imported_balance,
  CAST(balance - imported AS DECIMAL(23,2)) AS difference, rejected_count
FROM reached
"""

WORKBOOK_IMPORT_SQL = ("SELECT workbook, sheet_index, row_no, user_id, item, outcome, reason, "
                       "entry_date, category_id, amount, note FROM (" + _CLASSIFY_SQL + ") w")

IMPORT_DATA_ROWS_SQL = """
SELECT workbook, sheet_index, row_no, item, raw_date FROM sheet_rows WHERE row_no >= 4 AND item IS NOT NULL
"""

IMPORT_DROP_CARRYOVER_SQL = """
SELECT workbook, sheet_index, row_no, item FROM sheet_rows
WHERE row_no >= 4 AND item IS NOT NULL AND NOT (item = 'Starting Balance' AND sheet_index <> 0)
"""

IMPORT_FILL_DATES_SQL = """
SELECT workbook, sheet_index, row_no,
  last_value(raw_date IGNORE NULLS) OVER (PARTITION BY workbook, sheet_index ORDER BY row_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_date
FROM sheet_rows WHERE row_no >= 4 AND item IS NOT NULL
"""

IMPORT_NET_AMOUNTS_SQL = """
SELECT workbook, sheet_index, row_no, CAST(COALESCE(credit, 0) - COALESCE(debit, 0) AS DECIMAL(13,2)) AS amount
FROM sheet_rows
"""

IMPORT_ENTRIES_SQL = """
SELECT workbook, sheet_index, row_no, user_id, item, entry_date, category_id, amount, note
FROM (""" + _CLASSIFY_SQL + """) w WHERE outcome = 'accepted'
"""

IMPORT_REJECTS_SQL = """
SELECT workbook, sheet_index, row_no, category_name, item, sheet_name
FROM (""" + _CLASSIFY_SQL + """) w WHERE reason = 'category'
"""

IMPORT_SUMMARY_SQL = """
SELECT workbook, COUNT(CASE WHEN outcome = 'accepted' THEN 1 END) AS accepted,
  COUNT(CASE WHEN outcome = 'rejected' THEN 1 END) AS rejected,
  COUNT(CASE WHEN outcome = 'dropped' THEN 1 END) AS dropped
FROM (""" + _CLASSIFY_SQL + """) w GROUP BY workbook
"""

IMPORT_PREVIEW_SQL = """
SELECT workbook, CAST(position AS INTEGER) AS position, sheet_index, row_no, item, entry_date, category_id, amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY workbook ORDER BY sheet_index, row_no) AS position
  FROM (""" + _CLASSIFY_SQL + """) w WHERE outcome = 'accepted') t
WHERE position <= 5
"""

IMPORT_MATCH_CATEGORIES_SQL = r"""
WITH cat AS (
  SELECT lower(regexp_replace(name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g')) AS norm,
    MAX(id) AS id FROM categories GROUP BY 1)
SELECT n.category_name, c.id AS category_id
FROM (SELECT DISTINCT category_name FROM sheet_rows WHERE category_name IS NOT NULL) n
LEFT JOIN cat c ON c.norm = lower(regexp_replace(n.category_name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g'))
"""

IMPORT_COMMIT_SQL = """
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM entries)
            + ROW_NUMBER() OVER (ORDER BY workbook, sheet_index, row_no) AS BIGINT) AS id,
  user_id, item, entry_date, category_id, CAST(amount AS DECIMAL(12,2)) AS amount, note,
  CAST(NULL AS VARCHAR) AS payment_method, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM (""" + _CLASSIFY_SQL + """) w WHERE outcome = 'accepted'
"""
