"""Streaming jobs resume from saved progress and count every row once
(ledger rows below are made up for the tests)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.common import max_id
from ledgerlake.sources.tables import ENTRIES
from ledgerlake.streaming import ledger_streams
from tests.golden import frames


def _rows(i0, n, user):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [(i, user if i % 4 else None, f"item {i}", dt.date(2023, 1 + i % 12, 1), 1 + i % 3,
             Decimal(i) / 4, None, None, ts + dt.timedelta(minutes=i)) for i in range(i0, i0 + n)]


def test_restart_counts_each_row_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src, out, state = (os.path.join(work, p) for p in ("in", "out", "state"))
    spark.createDataFrame(_rows(1, 40, "u"), ENTRIES).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame(_rows(41, 40, "v"), ENTRIES).coalesce(1).write.mode("append").parquet(
        os.path.join(src, "a"))
    first = ledger_streams.stream_balances(spark, os.path.join(src, "a"), out, state)
    assert first.count() >= 1
    spark.createDataFrame(_rows(81, 40, "u"), ENTRIES).write.mode("append").parquet(
        os.path.join(src, "a"))
    final = {r["user_id"]: r["balance"] for r in
             ledger_streams.stream_balances(spark, os.path.join(src, "a"), out, state).collect()}
    expected = {}
    for r in _rows(1, 40, "u") + _rows(41, 40, "v") + _rows(81, 40, "u"):
        if r[1] is not None:
            expected[r[1]] = expected.get(r[1], Decimal(0)) + r[5]
    assert final == expected


def test_month_summary_stream_updates_old_months(spark):
    g = frames(spark)
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    g["entries"].where(F.col("id") <= 5).write.parquet(src)
    ledger_streams.stream_month_summaries(spark, src, g["categories"], f"{work}/out", f"{work}/st")
    g["entries"].where(F.col("id") > 5).write.mode("append").parquet(src)
    rows = ledger_streams.stream_month_summaries(spark, src, g["categories"], f"{work}/out",
                                                 f"{work}/st").collect()
    got = {(r["user_id"], r["month"]): (r["income"], r["spent"]) for r in rows}
    assert got[("a", "2024-01")] == (Decimal("1125"), Decimal("400"))
    assert got[("a", "2023-12")] == (Decimal("1000"), Decimal("1200"))


def test_submission_stream_restart_matches_batch(spark):
    from ledgerlake.operators import changes
    from ledgerlake.sources.tables import Tables
    from tests.compare import data_dir
    t = Tables(spark, data_dir("sf0.01"))
    work = tempfile.mkdtemp(prefix="stream-")
    src, out, state = (os.path.join(work, p) for p in ("in", "out", "state"))
    cut = t.new_entries.approxQuantile("seq", [0.5], 0.0)[0]
    t.new_entries.where(F.col("seq") <= cut).coalesce(1).write.parquet(src)
    ledger_streams.stream_submissions(spark, src, t.entries, t.categories, t.accounts, out, state)
    t.new_entries.where(F.col("seq") > cut).coalesce(1).write.mode("append").parquet(src)
    streamed = ledger_streams.stream_submissions(spark, src, t.entries, t.categories, t.accounts,
                                                 out, state)
    reviewed = changes.review_submissions(t.new_entries, t.categories, t.accounts)
    batch = changes.submission_outcomes(reviewed, changes.accept_submissions(
        reviewed, max_id(t.entries)))
    assert streamed.count() == batch.count() == t.new_entries.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    ledger = ledger_streams.streamed_ledger(spark, t.entries, out)
    accepted = batch.where("status = 'accepted'")
    assert ledger.count() == t.entries.count() + accepted.count()
    assert accepted.select("id").exceptAll(ledger.select("id")).count() == 0


def test_a_backlog_is_read_by_every_core(spark):
    from ledgerlake.streaming.sinks import BatchSink
    work = tempfile.mkdtemp(prefix="stream-")
    spark.createDataFrame(_rows(1, 60, "u"), ENTRIES).repartition(6).write.parquet(f"{work}/in")
    files = len(spark.read.parquet(f"{work}/in").inputFiles())
    rows = ledger_streams.stream_balances(spark, f"{work}/in", f"{work}/out", f"{work}/state")
    assert rows.first()["balance"] == sum(r[5] for r in _rows(1, 60, "u") if r[1])
    assert len(BatchSink(spark, f"{work}/out").committed()) == -(-files // spark.sparkContext.defaultParallelism)


def test_batches_save_only_changed_state(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    spark.createDataFrame(_rows(1, 60, "u"), ENTRIES).write.parquet(f"{work}/in")
    ledger_streams.stream_balances(spark, f"{work}/in", f"{work}/out", f"{work}/state")
    saved = [name for _, _, names in os.walk(f"{work}/state/state") for name in names]
    assert any(name.endswith(".changelog") for name in saved)
    assert not any(name.endswith(".zip") for name in saved)
