"""Declared schemas of the ledger tables and readers that enforce them.

Tables are read with these schemas, never inferred ones, so an empty folder
or an empty result still has the declared columns and types.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.session import current_run, ledger_name, reads_newest, source_output_root
from ledgerlake.sources.versions import Change, LedgerVersions, Version

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(22, 2)  # the type Spark gives a sum of MONEY

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_income", T.BooleanType()),
    T.StructField("color", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("sort_order", T.IntegerType()),
])

PALETTE = T.StructType([
    T.StructField("category_name", T.StringType()),
    T.StructField("color", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("thousands_sep", T.StringType()),
    T.StructField("decimal_sep", T.StringType()),
    T.StructField("tracks_payment", T.BooleanType()),
    T.StructField("opened_at", T.TimestampType()),
])

ENTRIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("entry_date", T.DateType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("note", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ENTRY_COLUMNS = [f.name for f in ENTRIES.fields]

SHEET_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("raw_date", T.DateType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("credit", MONEY),
    T.StructField("debit", MONEY),
])

_SUBMISSION_FIELDS = [
    T.StructField("user_id", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("entry_date", T.DateType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("raw_amount", MONEY),
    T.StructField("note", T.StringType()),
    T.StructField("payment_method", T.StringType()),
]

NEW_ENTRIES = T.StructType(
    [T.StructField("seq", T.LongType())] + _SUBMISSION_FIELDS
    + [T.StructField("submitted_at", T.TimestampType())])

EDITS = T.StructType(
    [T.StructField("id", T.LongType())] + _SUBMISSION_FIELDS
    + [T.StructField("edited_at", T.TimestampType())])

DELETE_KEYS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("id", T.LongType()),
])

STATEMENT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("category_names", T.ArrayType(T.StringType())),
    T.StructField("payment_filter", T.StringType()),
    T.StructField("type_filter", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "categories": CATEGORIES,
    "palette": PALETTE,
    "accounts": ACCOUNTS,
    "entries": ENTRIES,
    "sheet_rows": SHEET_ROWS,
    "new_entries": NEW_ENTRIES,
    "edits": EDITS,
    "delete_keys": DELETE_KEYS,
    "statement_requests": STATEMENT_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The ledger tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def entries(self) -> DataFrame:
        """The stored ledger, or the newest published one if the session asks
        for it (see :func:`ledgerlake.session.reads_newest`)."""
        if reads_newest(self.spark):
            history = self.history()
            return history.read(history.before_run(current_run(self.spark)))
        return self.read("entries")

    def history(self, name: str = "ledger") -> LedgerVersions:
        """Published versions of the ledger, by the name of their history."""
        root = source_output_root(self.spark, self.tables_dir)
        return LedgerVersions(self.spark, f"{root}/{name}", table_path(self.tables_dir, "entries"), ENTRIES)

    def change_ledger(self, change: Callable[[LedgerVersions, Version], Change]) -> DataFrame:
        """Publish a change and return the ledger after it: on top of the newest
        version if the session builds on that, else as a draft on the stored ledger."""
        history = self.history(ledger_name(self.spark))
        on = None if reads_newest(self.spark) else history.start
        version = history.publish(lambda base: change(history, base), current_run(self.spark), on)
        return history.read(version)

    @property
    def categories(self) -> DataFrame:
        return self.read("categories")

    @property
    def palette(self) -> DataFrame:
        return self.read("palette")

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.read("sheet_rows")

    @property
    def new_entries(self) -> DataFrame:
        return self.read("new_entries")

    @property
    def edits(self) -> DataFrame:
        return self.read("edits")

    @property
    def delete_keys(self) -> DataFrame:
        return self.read("delete_keys")

    @property
    def statement_requests(self) -> DataFrame:
        return self.read("statement_requests")
