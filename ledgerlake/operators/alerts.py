"""What an account's owner should look at: times in the red, and amounts that were
probably mistyped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import owned
from ledgerlake.sources.tables import MONEY, TOTAL


def overdraft_periods(entries: DataFrame) -> DataFrame:
    """Each longest stretch of days on which an account's balance is below 0, and the
    lowest balance in it. ``last_day`` is null if the account is still in the red.

    Entries are summed by day first, so that a window has one row for each day of an
    account, however many entries it has."""
    days = Window.partitionBy("user_id").orderBy("entry_date")
    balance = F.sum("amount").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(TOTAL)
    daily = owned(entries).groupBy("user_id", "entry_date").agg(F.sum("amount").alias("amount")).select(
        "user_id", "entry_date", balance.alias("balance"), F.lead("entry_date").over(days).alias("next_day"))
    # Days that are not in the red part the stretches.
    parted = daily.withColumn("stretch", F.count(F.when(F.col("balance") >= 0, 1)).over(days))
    return parted.where("balance < 0").groupBy("user_id", "stretch").agg(
        F.min("entry_date").alias("first_day"), F.date_sub(F.max_by("next_day", "entry_date"), 1).alias("last_day"),
        F.min("balance").alias("lowest_balance")).drop("stretch")


OVERDRAFT_PERIODS_SQL = """
WITH d AS (
  SELECT user_id, entry_date, SUM(SUM(amount)) OVER (PARTITION BY user_id ORDER BY entry_date) AS balance
  FROM entries WHERE user_id IS NOT NULL GROUP BY user_id, entry_date),
s AS (SELECT *, LAG(balance) OVER (PARTITION BY user_id ORDER BY entry_date) AS before FROM d)
SELECT user_id, entry_date AS first_day,
  CAST((SELECT MIN(e.entry_date) FROM d e WHERE e.user_id = s.user_id AND e.entry_date > s.entry_date AND e.balance >= 0)
       - INTERVAL 1 DAY AS DATE) AS last_day,
  CAST((SELECT MIN(i.balance) FROM d i WHERE i.user_id = s.user_id AND i.entry_date >= s.entry_date AND i.entry_date < COALESCE(
    (SELECT MIN(e.entry_date) FROM d e WHERE e.user_id = s.user_id AND e.entry_date > s.entry_date AND e.balance >= 0),
    DATE '9999-12-31')) AS DECIMAL(22,2)) AS lowest_balance
FROM s WHERE balance < 0 AND COALESCE(before, 0) >= 0
"""


def suspect_amounts(entries: DataFrame, factor: int = 10, min_count: int = 20) -> DataFrame:
    """Entries at least ``factor`` times larger or smaller than is typical of the account
    in that category, as when a zero is missing. Typical is the lower median of the
    amounts without their sign, among at least ``min_count`` entries that are not 0."""
    rows = owned(entries).where("amount <> 0").withColumn("size", F.abs("amount"))
    # The median counts equal amounts, so a large group needs memory for its distinct ones only.
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY size)").cast(MONEY)
    usual = rows.groupBy("user_id", "category_id").agg(median.alias("typical"), F.count("*").alias("n")).where(
        F.col("n") >= min_count)
    paired = rows.join(usual.withColumnsRenamed({"user_id": "owner", "category_id": "category"}),
                       (F.col("user_id") == F.col("owner")) & F.col("category_id").eqNullSafe(F.col("category")))
    far = (F.col("size") >= F.col("typical") * factor) | (F.col("size") * factor <= F.col("typical"))
    return paired.where(far).select("id", "user_id", "category_id", "amount", "typical")


SUSPECT_AMOUNTS_SQL = """
SELECT id, user_id, category_id, amount, typical FROM (
  SELECT *, QUANTILE_DISC(ABS(amount), 0.5) OVER g AS typical, COUNT(*) OVER g AS n
  FROM entries WHERE user_id IS NOT NULL AND amount <> 0
  WINDOW g AS (PARTITION BY user_id, category_id)) e
WHERE n >= 20 AND (ABS(amount) >= 10 * typical OR ABS(amount) * 10 <= typical)
"""
