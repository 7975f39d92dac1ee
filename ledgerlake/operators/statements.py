"""Statements: an account's month of entries with running balances, as
display text or as the rows behind a statement request, and the entries
picked on a statement for editing or deletion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import money_digits_sql, money_text
from ledgerlake.functions.months import month_key, month_start_of_key
from ledgerlake.functions.text import item_matches, pattern_is_valid
from ledgerlake.operators.changes import EDIT_DRAFTS_SQL, drafts
from ledgerlake.operators.common import bounded_broadcast, ordered_prefix
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.operators.ledger import (balances_of_months, enrich, month_balances, owned, with_profiles,
                                         with_running_balance)
from ledgerlake.sources.tables import TOTAL

# Entries of an account's month that are filtered together for a request.
BLOCK_ROWS = 16_384


def formatted_amounts(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Amount and running balance as money text in each account's style."""
    rows = with_profiles(with_running_balance(entries), accounts)
    return rows.select("id", money_text("amount").alias("amount_text"),
                       money_text("running_balance").alias("balance_text"))


def monthly_statement(entries: DataFrame, categories: DataFrame, accounts: DataFrame,
                      month: str) -> DataFrame:
    """Every account's statement of ``month`` as display text, unfiltered.

    Balances count the whole history; positions only the month's rows, 0-based in
    (entry_date, id) order."""
    rows = with_profiles(enrich(month_balances(entries, month), categories), accounts)
    return rows.select(
        "user_id", (F.col("position") - 1).alias("position"), "id",
        F.date_format("entry_date", "yyyy-MM-dd").alias("date_text"), "item", "category_name",
        "payment_method", money_text("amount").alias("amount_text"),
        money_text("running_balance").alias("balance_text"))


def statement_ledger(entries: DataFrame, categories: DataFrame, accounts: DataFrame,
                     months: DataFrame | None = None, months_probe: DataFrame | None = None) -> DataFrame:
    """The entries of the (user_id, month) pairs of ``months``, or all, with running
    balance, category, month key, and the payment method blanked for accounts that do
    not track it. ``place`` counts an account's rows here in (entry_date, id) order."""
    if months is None:
        rows = ordered_prefix(owned(entries), ["user_id"], value="amount", running="running_balance",
                              position="position")
    else:
        rows = balances_of_months(entries, months, months_probe)
    return _described(rows, categories, accounts).select(
        "user_id", "id", "entry_date", "item", "category_name", "is_income", "payment_method",
        "tracks_payment", "amount", "running_balance", "month", F.col("position").alias("place"))


def _described(rows: DataFrame, categories: DataFrame, accounts: DataFrame) -> DataFrame:
    """Everything that a request's filters look at."""
    return with_profiles(enrich(rows, categories), accounts).withColumn("month", month_key("entry_date"))


def resolve_requests(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``report_month`` (a null month means the account's newest month
    with entries; malformed text matches nothing) and ``pattern_ok``."""
    # Only accounts whose requests leave the month empty need their newest
    # month; the ledger is filtered to them before aggregating.
    asking = bounded_broadcast(
        requests.where(F.col("month").isNull()).select("user_id").distinct(), probe=requests)
    newest = owned(entries).join(asking, "user_id", "left_semi").groupBy("user_id").agg(
        month_key(F.max("entry_date")).alias("_newest"))
    rows = requests.join(newest, "user_id", "left")
    valid = F.date_format(month_start_of_key(F.col("month")), "yyyy-MM")
    report_month = F.when(F.col("month").isNull(), F.col("_newest")).otherwise(valid)
    term = F.col("search_term")
    searching = term.isNotNull() & (term != F.lit(""))
    return rows.select(
        "*", report_month.alias("report_month"), searching.alias("searching"),
        F.when(searching, pattern_is_valid(term)).otherwise(F.lit(True)).alias("pattern_ok")
    ).drop("_newest")


def requested_months(resolved: DataFrame) -> DataFrame:
    """(user_id, month) pairs that valid requests ask for."""
    return resolved.where(F.col("report_month").isNotNull() & F.col("pattern_ok")).select(
        "user_id", F.col("report_month").alias("month"))


def matching_rows(requests: DataFrame, ledger_rows: DataFrame,
                  requests_probe: DataFrame | None = None) -> DataFrame:
    """Each request with the rows that its month and filters keep.

    The request table is broadcast when it is small, so the ledger streams
    through the join without a shuffle; the hot account's month is split
    by adaptive skew handling otherwise."""
    reqs = bounded_broadcast(_asked(requests), probe=requests_probe)
    rows = ledger_rows.join(reqs, (ledger_rows["user_id"] == reqs["_req_user"])
                            & (ledger_rows["month"] == reqs["_req_month"]), "inner")
    return rows.where(_keeps(F.col))


def _asked(requests: DataFrame) -> DataFrame:
    """The month and filters of every request that can have rows."""
    return requests.where(F.col("report_month").isNotNull() & F.col("pattern_ok")).select(
        "request_id", F.col("user_id").alias("_req_user"), F.col("report_month").alias("_req_month"),
        "search_term", "searching", "category_names", "payment_filter", "type_filter")


def _keeps(entry: Callable[[str], Column]) -> Column:
    """Whether a request's filters keep an entry, whose fields ``entry`` gives by name."""
    names = F.col("category_names")
    pf, tf = F.col("payment_filter"), F.col("type_filter")
    return (
        (names.isNull() | (F.size(names) == 0)
         | F.coalesce(F.array_contains(names, entry("category_name")), F.lit(False)))
        & (~(entry("tracks_payment") & F.coalesce(pf.isin("Card", "Cash"), F.lit(False)))
           | F.coalesce(entry("payment_method") == pf, F.lit(False)))
        & F.when(tf == "Income", F.coalesce(entry("is_income"), F.lit(False)))
           .when(tf == "Expense", F.coalesce(~entry("is_income"), F.lit(False)))
           .otherwise(F.lit(True))
        & (~F.col("searching") | item_matches(entry("item"), F.col("search_term"))))


SERVED = ["id", "entry_date", "item", "category_name", "payment_method", "amount", "running_balance"]


def serve(requests: DataFrame, ledger_rows: DataFrame, requests_probe: DataFrame | None = None,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The statement rows of every request, 0-based ``position`` in
    (entry_date, id) order after the request's filters.

    A busy account has many requests for months of many entries, so the answers far
    outgrow both tables. They are never shuffled, sorted or stored: each month's entries
    are put in order once, in blocks of ``block_rows``, and a request filters whole
    blocks. Positions in a later block continue after what the earlier ones keep."""
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    same_id = F.count(F.lit(1)).over(Window.partitionBy("request_id"))
    requests = requests.withColumn("_single", F.col("request_id").isNotNull() & (same_id == 1))
    key = ["user_id", "month", "block"]
    blocks = (ledger_rows.withColumn("block", F.expr(f"place div {int(block_rows)}"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *key).groupBy(*key)
              .agg(F.sort_array(F.collect_list(F.struct("place", *SERVED, "is_income", "tracks_payment")))
                   .alias("entries")).checkpoint())
    asked = _asked(requests.where("_single"))
    # A month goes on in another block once in ``block_rows`` entries at most.
    going_on = blocks.groupBy("user_id", "month").agg(F.max("block").alias("_last"), F.min("block").alias("_first"))
    going_on = F.broadcast(going_on.where("_first < _last").drop("_first"))
    earlier = blocks.join(going_on, ["user_id", "month"]).where("block < _last")
    upto = Window.partitionBy("request_id").orderBy("block")
    before = _filtered(earlier, asked, requests_probe).select(
        "request_id", "block", F.size("kept").alias("_n")).select(
        "request_id", F.struct(F.col("block") + 1, F.sum("_n").over(upto)).alias("_before"))
    before = before.groupBy("request_id").agg(F.map_from_entries(F.collect_list("_before")).alias("before"))
    answers = _filtered(blocks, asked.join(before, "request_id", "left"), requests_probe).select(
        "request_id", "user_id", F.coalesce(F.col("before")[F.col("block")], F.lit(0)).alias("_start"),
        F.posexplode("kept").alias("_at", "_entry"))
    answers = answers.select("request_id", (F.col("_start") + F.col("_at")).cast("int").alias("position"),
                             "user_id", *[F.col("_entry")[c].alias(c) for c in SERVED])
    shared = requests.where(~F.col("_single"))
    if not shared.isEmpty():  # requests under one id are numbered together
        rows = blocks.select("user_id", "month", F.inline("entries"))
        kept = matching_rows(shared, rows, requests_probe).select("request_id", "user_id", *SERVED)
        kept = ordered_prefix(kept.checkpoint(), ["request_id"], position="_pos")
        answers = answers.unionByName(kept.withColumn("position", F.col("_pos") - 1).drop("_pos"))
    return answers.select("request_id", "position", "id", "user_id", *SERVED[1:])


def _filtered(blocks: DataFrame, asked: DataFrame, requests_probe: DataFrame | None) -> DataFrame:
    """Every request with the blocks of its month, of which ``kept`` are the entries that
    its filters keep."""
    asked = bounded_broadcast(asked, probe=requests_probe)
    return blocks.join(asked, (F.col("user_id") == F.col("_req_user")) & (F.col("month") == F.col("_req_month"))
                       ).withColumn("kept", F.filter("entries", lambda e: _keeps(lambda name: e[name])))


def statement_totals(requests: DataFrame, entries: DataFrame, categories: DataFrame,
                     accounts: DataFrame, requests_probe: DataFrame | None = None) -> DataFrame:
    """Number of entries, income, spent and net under every resolved request's
    statement; all 0 when the statement is empty.

    Totals need no running balances, so history outside the requested months
    is filtered away before anything else."""
    asked = bounded_broadcast(requested_months(requests).select(
        F.col("user_id").alias("_wu"), F.col("month").alias("_wm")).distinct(), probe=requests_probe)
    rows = owned(entries).join(asked, (F.col("user_id") == F.col("_wu"))
                               & (month_key("entry_date") == F.col("_wm")), "left_semi")
    kept = matching_rows(requests, _described(rows, categories, accounts), requests_probe)
    sums = kept.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sum(F.when(F.col("is_income"), F.col("amount"))).alias("income"),
        (-F.sum(F.when(~F.col("is_income"), F.col("amount")))).alias("spent"),
        F.sum("amount").alias("net"))
    return requests.select("request_id").join(sums, "request_id", "left").select(
        "request_id", F.coalesce("entry_count", F.lit(0)).cast("long").alias("entry_count"),
        *[F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("income", "spent", "net")])


def invalid_patterns(requests: DataFrame) -> DataFrame:
    """Requests whose search term does not compile: reported, not served."""
    return requests.where(~F.col("pattern_ok")).select(
        "request_id", "user_id", "search_term", F.lit("invalid search pattern").alias("reason"))


def picked_rows(requests: DataFrame, served: DataFrame) -> DataFrame:
    """(request_id, position) pairs listed by requests that exist in their
    statements; repeats, negatives and positions past the end add nothing."""
    picks = requests.select("request_id", F.explode(F.array_distinct("positions")).alias("position"))
    return served.join(picks, ["request_id", "position"], "inner")


def selected_drafts(requests: DataFrame, served: DataFrame, entries: DataFrame,
                    categories: DataFrame, accounts: DataFrame) -> DataFrame:
    """Edit drafts for edit requests that pick exactly one row."""
    single = requests.where(F.size("positions") == 1)
    picked = picked_rows(single, served).select("request_id", "id")
    # At most one picked entry per request: the request table bounds it.
    ids = bounded_broadcast(picked.select("id").distinct(), probe=requests)
    stored = entries.join(ids, "id", "left_semi")
    prefilled = drafts(stored, categories, accounts)
    return picked.join(prefilled, "id").select(
        "request_id", "id", "item", "entry_date", "category_name", "direction", "raw_amount",
        "payment_method", "note")


def _money_sql(x: str) -> str:
    """DuckDB text of the money rule, for the reference SQL below."""
    return (f"sym || ' ' || CASE WHEN COALESCE({x}, 0) < 0 THEN '-' ELSE '' END || "
            + money_digits_sql(x, "dec", "ts", "ds"))


_MATCHING_ROWS_SQL = r"""
WITH led AS (
  SELECT e.user_id, e.id, e.entry_date, e.item, c.name AS category_name, c.is_income,
    CASE WHEN a.tracks_payment THEN e.payment_method END AS payment_method,
    COALESCE(a.tracks_payment, false) AS tracks, e.amount,
    CAST(SUM(e.amount) OVER (PARTITION BY e.user_id ORDER BY e.entry_date, e.id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_balance,
    strftime(e.entry_date, '%Y-%m') AS month
  FROM entries e LEFT JOIN categories c ON c.id = e.category_id
  LEFT JOIN accounts a ON a.user_id = e.user_id
  WHERE e.user_id IS NOT NULL),
newest AS (SELECT user_id, MAX(month) AS m FROM led GROUP BY user_id),
req AS (
  SELECT r.*, CASE WHEN r.month IS NULL THEN n.m
                   WHEN regexp_full_match(r.month, '\d{4}-(0[1-9]|1[0-2])') THEN r.month END AS rm
  FROM statement_requests r LEFT JOIN newest n ON n.user_id = r.user_id),
kept AS (
  SELECT q.request_id, l.*
  FROM req q JOIN led l ON l.user_id = q.user_id AND l.month = q.rm
  WHERE (q.search_term IS NULL OR q.search_term = '' OR COALESCE(try(regexp_matches(l.item, q.search_term, 'i')), false))
    AND (q.category_names IS NULL OR len(q.category_names) = 0 OR list_contains(q.category_names, l.category_name))
    AND (NOT (l.tracks AND q.payment_filter IN ('Card', 'Cash')) OR l.payment_method = q.payment_filter)
    AND (CASE WHEN q.type_filter = 'Income' THEN COALESCE(l.is_income, false)
              WHEN q.type_filter = 'Expense' THEN COALESCE(NOT l.is_income, false) ELSE true END))
"""

STATEMENT_TOTALS_SQL = _MATCHING_ROWS_SQL + """
SELECT r.request_id, COUNT(k.request_id) AS entry_count,
  CAST(COALESCE(SUM(CASE WHEN k.is_income THEN k.amount END), 0) AS DECIMAL(22,2)) AS income,
  CAST(-COALESCE(SUM(CASE WHEN NOT k.is_income THEN k.amount END), 0) AS DECIMAL(22,2)) AS spent,
  CAST(COALESCE(SUM(k.amount), 0) AS DECIMAL(22,2)) AS net
FROM statement_requests r LEFT JOIN kept k ON k.request_id = r.request_id
GROUP BY r.request_id
"""

SERVE_STATEMENTS_SQL = _MATCHING_ROWS_SQL + """
SELECT request_id, CAST(ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY entry_date, id) - 1 AS INTEGER) AS position,
  id, entry_date, item, category_name, payment_method, amount, running_balance
FROM kept
"""

MONTHLY_STATEMENT_SQL = """
WITH led AS (
  SELECT e.*, CAST(SUM(e.amount) OVER (PARTITION BY e.user_id ORDER BY e.entry_date, e.id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS rb
  FROM entries e WHERE e.user_id IS NOT NULL),
m AS (
  SELECT l.*, c.name AS category_name, COALESCE(a.symbol, 'Rp') AS sym, COALESCE(a.decimals, 2) AS dec,
    COALESCE(a.thousands_sep, '.') AS ts, COALESCE(a.decimal_sep, ',') AS ds, a.tracks_payment AS tracks
  FROM led l LEFT JOIN categories c ON c.id = l.category_id LEFT JOIN accounts a ON a.user_id = l.user_id
  WHERE l.entry_date >= DATE '2026-05-01' AND l.entry_date < DATE '2026-06-01')
SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY entry_date, id) - 1 AS INTEGER) AS position,
  id, strftime(entry_date, '%Y-%m-%d') AS date_text, item, category_name,
  CASE WHEN tracks THEN payment_method END AS payment_method,
  """ + _money_sql("amount") + " AS amount_text, " + _money_sql("rb") + """ AS balance_text
FROM m
"""


FORMATTED_AMOUNTS_SQL = """
WITH led AS (
  SELECT e.*, CAST(SUM(e.amount) OVER (PARTITION BY e.user_id ORDER BY e.entry_date, e.id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS rb
  FROM entries e WHERE e.user_id IS NOT NULL),
m AS (
  SELECT l.*, COALESCE(a.symbol, 'Rp') AS sym, COALESCE(a.decimals, 2) AS dec,
    COALESCE(a.thousands_sep, '.') AS ts, COALESCE(a.decimal_sep, ',') AS ds
  FROM led l LEFT JOIN accounts a ON a.user_id = l.user_id)
SELECT id, """ + _money_sql("amount") + " AS amount_text, " + _money_sql("rb") + """ AS balance_text
FROM m
"""

SELECT_STATEMENT_ROWS_SQL = """
SELECT s.request_id, s.position, s.id, s.item
FROM (""" + SERVE_STATEMENTS_SQL + """) s JOIN statement_requests r ON r.request_id = s.request_id
WHERE r.action IN ('edit', 'delete') AND list_contains(r.positions, s.position)
"""

DELETE_SELECTED_ENTRIES_SQL = """
SELECT DISTINCT r.user_id, s.id, s.item
FROM (""" + SERVE_STATEMENTS_SQL + """) s JOIN statement_requests r ON r.request_id = s.request_id
WHERE r.action = 'delete' AND list_contains(r.positions, s.position)
"""

SELECTED_EDIT_DRAFTS_SQL = """
SELECT r.request_id, d.id, d.item, d.entry_date, d.category_name, d.direction, d.raw_amount,
  d.payment_method, d.note
FROM (""" + SERVE_STATEMENTS_SQL + """) s JOIN statement_requests r ON r.request_id = s.request_id
JOIN (""" + EDIT_DRAFTS_SQL + """) d ON d.id = s.id
WHERE r.action = 'edit' AND len(r.positions) = 1 AND r.positions[1] = s.position
"""
