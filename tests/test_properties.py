"""Invariants on the sf0.01 tables: balances agree, results do not depend
on how the input is split, every sheet row has exactly one outcome."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import changes, imports, ledger, reports
from ledgerlake.operators.common import assign_rising_ids
from ledgerlake.sources.tables import Tables
from tests.compare import data_dir


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_last_running_balance_is_current_balance(t):
    rb = ledger.with_running_balance(t.entries)
    last = rb.groupBy("user_id").agg(F.max_by("running_balance", F.struct("entry_date", "id")).alias("last"))
    cur = reports.current_balance(t.entries, t.accounts)
    bad = last.join(cur, "user_id").where(F.col("last") != F.col("balance"))
    assert bad.count() == 0


def test_month_end_balance_is_last_running_balance_of_month(t):
    rb = ledger.with_running_balance(t.entries).withColumn("month", F.date_format("entry_date", "yyyy-MM"))
    last = rb.groupBy("user_id", "month").agg(
        F.max_by("running_balance", F.struct("entry_date", "id")).alias("last"))
    ends = reports.month_end_balances(t.entries)
    bad = last.join(ends, ["user_id", "month"]).where(F.col("last") != F.col("closing_balance"))
    assert bad.count() == 0 and ends.count() == last.count()


def test_running_balance_ignores_input_partitioning(t):
    a = ledger.with_running_balance(t.entries.repartition(3)).select("id", "running_balance")
    b = ledger.with_running_balance(t.entries.repartition(17, "item")).select("id", "running_balance")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_assigned_ids_ignore_partitioning(spark, t):
    base = t.new_entries.select("seq")
    one = assign_rising_ids(base.repartition(1), ["seq"], 100).collect()
    many = assign_rising_ids(base.repartition(13), ["seq"], 100, single_task_rows=10).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    ordered = sorted(one, key=lambda r: r["seq"])
    assert [r["id"] for r in ordered] == list(range(101, 101 + len(ordered)))


def test_every_sheet_row_has_one_outcome(t):
    classified = imports.classify(t.sheet_rows, t.categories)
    assert classified.count() == t.sheet_rows.count()
    totals = imports.summary(classified).agg(
        F.sum(F.col("accepted") + F.col("rejected") + F.col("dropped"))).first()[0]
    assert totals == t.sheet_rows.count()


def test_changes_never_touch_other_accounts(t):
    reviewed = changes.review_edits(t.edits, t.entries, t.categories, t.accounts)
    after = changes.apply_edits(t.entries, reviewed)
    applied = reviewed.where("status = 'applied'").select("id", F.col("user_id").alias("editor"))
    changed = after.select("id", "user_id").join(applied, "id")
    assert changed.where(F.col("user_id") != F.col("editor")).count() == 0
    assert after.count() == t.entries.count()


@pytest.mark.parametrize("block_rows", [1, 2, 7])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fill_dates_blocks_match_one_window(spark, scale, block_rows):
    from pyspark.sql import Window
    rows = imports.data_rows(Tables(spark, data_dir(scale)).sheet_rows)
    sheet = (Window.partitionBy("workbook", "sheet_index").orderBy("row_no")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    brute = rows.select("workbook", "sheet_index", "row_no",
                        F.last("raw_date", ignorenulls=True).over(sheet).alias("filled_date"))
    got = imports.fill_dates(rows, block_rows).select("workbook", "sheet_index", "row_no", "filled_date")
    assert got.count() == brute.count()
    assert got.exceptAll(brute).count() == 0


@pytest.mark.parametrize("heavy_rows,block_rows", [(0, 1), (0, 3), (0, 1000), (50, 7),
                                                   (10 ** 9, 10)])
def test_prefix_blocks_match_one_window(spark, t, heavy_rows, block_rows):
    from pyspark.sql import Window

    from ledgerlake.operators.common import ordered_prefix
    rows = ledger.owned(t.entries)
    order = Window.partitionBy("user_id").orderBy("entry_date", "id")
    brute = rows.select("id", F.row_number().over(order).alias("position"),
                        F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0))
                        .cast("decimal(22,2)").alias("running_balance"))
    got = ordered_prefix(rows, ["user_id"], value="amount", running="running_balance",
                         position="position", heavy_rows=heavy_rows,
                         block_rows=block_rows).select(
        "id", "position", "running_balance")
    assert got.count() == brute.count() and got.exceptAll(brute).count() == 0


def test_month_balances_keep_history(spark, t):
    from pyspark.sql import Window

    from ledgerlake.functions.months import month_key
    rows = ledger.owned(t.entries)
    order = Window.partitionBy("user_id").orderBy("entry_date", "id")
    full = rows.withColumn("running_balance", F.sum("amount").over(
        order.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(22,2)"))
    march = full.where(month_key("entry_date") == "2025-03").withColumn(
        "position", F.row_number().over(order)).select("id", "running_balance", "position")
    found = ledger.month_balances(t.entries, "2025-03").select(march.columns)
    assert found.count() == march.count() > 0 and found.exceptAll(march).count() == 0
    asked = rows.where("pmod(hash(id), 40) = 0").select("user_id", month_key("entry_date").alias("month"))
    some = full.withColumn("month", month_key("entry_date")).join(asked.distinct(), ["user_id", "month"], "left_semi")
    found = ledger.balances_of_months(t.entries, asked).select("id", "running_balance")
    assert found.count() == some.count() > 0 and found.exceptAll(some.select(found.columns)).count() == 0
