"""The category catalogue: display order and name resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.common import bounded_broadcast
from ledgerlake.functions.text import normal_name


# The seven standard categories a new ledger starts with, in display
# order: (name, is_income, color, sort_order).
STANDARD_CATEGORIES = [
    ("Income", True, "#639922", 0),
    ("Food & Beverages", False, "#D85A30", 1),
    ("Living Cost", False, "#378ADD", 2),
    ("Shopping", False, "#D4537E", 3),
    ("Transport", False, "#EF9F27", 4),
    ("Life & Entertainment", False, "#7F77DD", 5),
    ("Date", False, "#5DCAA5", 6),
]

# Declared defaults of the category columns.
CATEGORY_DEFAULTS = {"is_income": False, "color": "#FF6600", "archived": False, "sort_order": 0}


def seed_categories(categories: DataFrame, seed=STANDARD_CATEGORIES) -> DataFrame:
    """The catalogue with column defaults filled in, plus every standard
    category whose exact name is missing, given ids after the largest
    existing id in seed order."""
    spark = categories.sparkSession
    filled = categories.select(
        "id", "name", *[F.coalesce(c, F.lit(v)).alias(c) for c, v in CATEGORY_DEFAULTS.items()])
    seeds = spark.createDataFrame(
        [(i, n, inc, col, srt) for i, (n, inc, col, srt) in enumerate(seed)],
        "_seed_pos int, name string, is_income boolean, color string, sort_order int")
    missing = seeds.join(categories.select("name"), "name", "left_anti")
    top = categories.agg(F.max("id")).first()[0] or 0
    order = Window.orderBy("_seed_pos")  # at most seven rows
    added = missing.select(
        (F.lit(top).cast("long") + F.row_number().over(order)).alias("id"), "name", "is_income",
        "color", F.lit(CATEGORY_DEFAULTS["archived"]).alias("archived"), "sort_order")
    return filled.unionByName(added)


CATEGORIES_SEED_SQL = """
WITH seed(pos, name, is_income, color, sort_order) AS (VALUES
  (0, 'Income', true, '#639922', 0), (1, 'Food & Beverages', false, '#D85A30', 1),
  (2, 'Living Cost', false, '#378ADD', 2), (3, 'Shopping', false, '#D4537E', 3),
  (4, 'Transport', false, '#EF9F27', 4), (5, 'Life & Entertainment', false, '#7F77DD', 5),
  (6, 'Date', false, '#5DCAA5', 6))
SELECT id, name, COALESCE(is_income, false) AS is_income, COALESCE(color, '#FF6600') AS color,
  COALESCE(archived, false) AS archived, COALESCE(sort_order, 0) AS sort_order FROM categories
UNION ALL
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM categories) + ROW_NUMBER() OVER (ORDER BY pos) AS BIGINT),
  name, is_income, color, false, CAST(sort_order AS INTEGER)
FROM seed WHERE name NOT IN (SELECT name FROM categories WHERE name IS NOT NULL)
"""


def list_categories(categories: DataFrame, include_archived: bool = False) -> DataFrame:
    """Categories in display order (``sort_order``, then ``id``), archived
    ones hidden unless asked for; ``position`` is the 1-based order."""
    rows = categories if include_archived else categories.where(~F.col("archived"))
    order = Window.orderBy("sort_order", "id")  # a catalogue of a few dozen rows
    return rows.withColumn("position", F.row_number().over(order))


CATEGORIES_LIST_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY sort_order, id) AS INTEGER) AS position
FROM categories WHERE NOT archived
"""


def active_name_ids(categories: DataFrame) -> DataFrame:
    """Exact name -> id among non-archived categories (names are unique)."""
    return categories.where(~F.col("archived")).select(
        F.col("name").alias("_active_name"), F.col("id").alias("_active_id"))


def resolve_active(df: DataFrame, categories: DataFrame, name_col: str = "category_name",
                   id_col: str = "category_id") -> DataFrame:
    """Add ``id_col``: id of the active category named exactly ``name_col``."""
    names = bounded_broadcast(active_name_ids(categories))
    return df.join(names, df[name_col] == names["_active_name"], "left").withColumnRenamed(
        "_active_id", id_col).drop("_active_name")


def resolve_category(names: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct chosen names with their active category id, if any."""
    distinct = names.select("category_name").where(F.col("category_name").isNotNull()).distinct()
    return resolve_active(distinct, categories).select(
        "category_name", "category_id", F.col("category_id").isNotNull().alias("active"))


def import_name_ids(categories: DataFrame) -> DataFrame:
    """Normalised name -> id over all categories, archived included; when
    several names normalise alike the highest id wins."""
    return categories.groupBy(normal_name("name").alias("_norm")).agg(
        F.max("id").alias("_import_id"))


def match_import_names(df: DataFrame, categories: DataFrame, name_col: str = "category_name",
                       id_col: str = "category_id") -> DataFrame:
    """Add ``id_col`` for workbook category names: outer Unicode whitespace
    stripped and lower-cased on both sides."""
    names = bounded_broadcast(import_name_ids(categories))
    return df.join(names, normal_name(name_col) == names["_norm"], "left").withColumnRenamed(
        "_import_id", id_col).drop("_norm")
