"""Statement jobs: display statements and answers to statement requests,
including the rows picked on them for editing and deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import statements
from ledgerlake.session import ensure_checkpoint_dir, source_output_root
from ledgerlake.plans.reporting import REPORT_MONTH
from ledgerlake.plans.changes import delete
from ledgerlake.sources.snapshots import publish_table
from ledgerlake.sources.tables import Tables


def formatted_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts and running balances as money text in each account's convention."""
    t = Tables(spark, tables_dir)
    return statements.formatted_amounts(t.entries, t.accounts)


def monthly_statement(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """Every account's statement of a month as display text."""
    t = Tables(spark, tables_dir)
    return statements.monthly_statement(t.entries, t.categories, t.accounts, month)


def _resolved(t: Tables, requests: DataFrame) -> DataFrame:
    # Several steps read the requests; finding newest months scans the ledger.
    ensure_checkpoint_dir(t.spark)
    return statements.resolve_requests(requests, t.entries).checkpoint()


def _served(t: Tables, actions: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    requests = t.statement_requests
    if actions is not None:
        requests = requests.where(F.col("action").isin(list(actions)))
    resolved = _resolved(t, requests)
    ledger_rows = statements.statement_ledger(
        t.entries, t.categories, t.accounts, months=statements.requested_months(resolved),
        months_probe=requests)
    return resolved, statements.serve(resolved, ledger_rows, requests_probe=requests)


def serve_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every statement request; requests with an invalid search
    pattern are published as rejects and get no rows."""
    t = Tables(spark, tables_dir)
    resolved, served = _served(t)
    root = source_output_root(spark, tables_dir)
    publish_table(spark, root, "statement_rejects", statements.invalid_patterns(resolved))
    return served.drop("user_id")


def statement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry count, income, spent and net of every requested statement."""
    t = Tables(spark, tables_dir)
    requests = t.statement_requests
    return statements.statement_totals(_resolved(t, requests), t.entries, t.categories, t.accounts,
                                       requests_probe=requests)


def select_statement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row positions picked on statements turned into entry ids and items."""
    resolved, served = _served(Tables(spark, tables_dir), ("edit", "delete"))
    return statements.picked_rows(resolved, served).select("request_id", "position", "id", "item")


def delete_selected_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries picked by delete requests; the ledger without them is
    published as the next version."""
    t = Tables(spark, tables_dir)
    resolved, served = _served(t, ("delete",))
    picked = statements.picked_rows(resolved, served).select("user_id", "id", "item").distinct().checkpoint()
    t.change_ledger(lambda history, base: delete(picked, history, base))
    return picked


def selected_edit_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit drafts of the single entries picked on statements."""
    t = Tables(spark, tables_dir)
    resolved, served = _served(t, ("edit",))
    return statements.selected_drafts(resolved, served, t.entries, t.categories, t.accounts)
