"""Steps that several text operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

# A word is whatever stands between space, tab, line feed, vertical tab, form feed
# and carriage return. ``bytes.split()`` without arguments splits at exactly these.
WORD = r"[^\x20\x09-\x0D]+"

PIECE_ROWS = 250_000  # about a gigabyte of texts


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps
    read it instead of computing it again, also after an executor is lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder of this run inside the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """``df`` written to ``path`` as Parquet and read again, so that later steps
    take only the columns and partitions they need."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def content_key(*columns: Column) -> Column:
    """A 64-bit hash that stands for the contents of the columns. Nulls count
    as values of their own."""
    marked = [part for c in columns for part in (c, c.isNull())]
    return F.xxhash64(*marked)


def row_hash(df: DataFrame, seed: int) -> Column:
    """A seeded hash of the whole row; columns that cannot be hashed go as JSON."""
    parts = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        kind = field.dataType.simpleString()
        value = F.to_json(F.struct(column)) if "map<" in kind or "variant" in kind else column
        parts += [value, column.isNull()]
    return F.xxhash64(F.lit(seed), *parts)


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used,
    also inside the functions of higher-order expressions."""
    return F.get(F.transform(F.array(value), use), 0)


def piece_count(rows: DataFrame, least: int) -> int:
    """Into how many pieces to deal ``rows`` so that a task sorts about
    ``PIECE_ROWS`` of them at a time, however long the table is."""
    return max(least, -(-rows.count() // PIECE_ROWS))


def broadcast_if_small(stored_rows: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a stored table of fixed-width rows for broadcast when it has at most
    ``max_rows``; a larger one is left to a shuffle join."""
    return F.broadcast(stored_rows) if stored_rows.count() <= max_rows else stored_rows
