"""Workbook import jobs: classify every sheet row, report, and commit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import imports
from ledgerlake.session import source_output_root
from ledgerlake.sources.snapshots import publish_table
from ledgerlake.sources.tables import Tables
from ledgerlake.sources.versions import Change, Version

# Creation time stamped on imported rows by the standard import run.
COMMIT_TIME = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _classified(t: Tables) -> DataFrame:
    return imports.classify(t.sheet_rows, t.categories)


def workbook_import(spark: SparkSession, tables_dir: str, commit: bool = False,
                    run_id: str = "") -> DataFrame:
    """Outcome of every sheet row. A dry run by default; with ``commit`` the
    accepted rows are appended to the ledger once (see :func:`import_commit`)."""
    if commit:
        import_commit(spark, tables_dir, commit=True, run_id=run_id)
    return _classified(Tables(spark, tables_dir)).select(*imports.WORKBOOK_IMPORT_COLUMNS)


def import_data_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows that hold data: below the header rows and with an item."""
    return imports.data_rows(Tables(spark, tables_dir).sheet_rows).select(
        "workbook", "sheet_index", "row_no", "item", "raw_date")


def import_drop_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows without the starting balances repeated on later sheets."""
    rows = imports.data_rows(Tables(spark, tables_dir).sheet_rows)
    return rows.where(~imports.is_carried_balance()).select(
        "workbook", "sheet_index", "row_no", "item")


def import_fill_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last written date carried down each sheet to the rows below it."""
    rows = imports.data_rows(Tables(spark, tables_dir).sheet_rows)
    return imports.fill_dates(rows).select("workbook", "sheet_index", "row_no", "filled_date")


def import_net_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit minus debit of every sheet row, blanks as zero."""
    return Tables(spark, tables_dir).sheet_rows.select(
        "workbook", "sheet_index", "row_no", imports.net_amount().alias("amount"))


def import_match_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each written category name resolved to an id, ignoring case and outer spaces."""
    t = Tables(spark, tables_dir)
    return imports.category_matches(t.sheet_rows, t.categories)


def import_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted workbook rows shaped as ledger entries noted with their sheet."""
    return imports.accepted(_classified(Tables(spark, tables_dir))).select(
        "workbook", "sheet_index", "row_no", "user_id", "item", "entry_date", "category_id",
        "amount", "note")


def import_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows skipped for a missing or unknown category."""
    return imports.rejects(_classified(Tables(spark, tables_dir)))


def import_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, rejected and dropped row counts per workbook."""
    return imports.summary(_classified(Tables(spark, tables_dir)))


def import_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows each workbook import would write."""
    return imports.preview(_classified(Tables(spark, tables_dir)))


def import_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance each sheet carries over against what the import reaches by then."""
    return imports.balance_check(_classified(Tables(spark, tables_dir)))


def import_commit(spark: SparkSession, tables_dir: str, commit: bool = False,
                  commit_time: dt.datetime = COMMIT_TIME, run_id: str = "") -> DataFrame:
    """The ledger rows the import writes; with ``commit`` they are appended to
    the newest published ledger (or the stored one if there is none).

    A dry run numbers its rows from the same ledger, so it shows the ids that a
    commit would give. The ledger is published last and in one step: a stop
    before leaves it unchanged. A restart under the same ``run_id`` after that
    step appends nothing more; without a ``run_id`` every commit is a new one."""
    t = Tables(spark, tables_dir)
    history = t.history()

    def rows_on(base: Version) -> DataFrame:
        return imports.ledger_rows(_classified(t), history.top_id(base), commit_time)

    if not commit:
        return rows_on(history.before_run(run_id or None))
    publish_table(spark, source_output_root(spark, tables_dir), "import_rejects", imports.rejects(_classified(t)))
    version = history.publish(lambda base: Change(rows_on(base), new_ids=True), run_id or None)
    return rows_on(history.version(version.parent))
