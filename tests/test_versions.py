"""Ledger versions share files: a change writes only what it adds or makes void."""

import threading

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.changes import APPLY_CHANGE_BATCH_SQL
from ledgerlake.plans import changes
from ledgerlake.sources import versions
from ledgerlake.sources.tables import ENTRIES, ENTRY_COLUMNS
from ledgerlake.sources.versions import Change, LedgerVersions
from tests.compare import data_dir, duckdb_rows, normalise


@pytest.fixture
def history(spark, tmp_path):
    """Two files with the entries 0 to 99."""
    _entries(spark, 0, 100).repartition(2).write.parquet(str(tmp_path / "stored"))
    return LedgerVersions(spark, str(tmp_path / "history"), str(tmp_path / "stored"), ENTRIES)


def _entries(spark, start, end):
    known = {"id": F.col("id"), "user_id": F.lit("a"), "amount": F.lit(1), "item": F.lit("x")}
    return spark.range(start, end).select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ENTRIES.fields])


def _ids(df):
    return sorted(r.id for r in df.select("id").collect())


def _delete(history, *ids):
    return lambda base: Change(void=history.places(base, "id").where(F.col("id").isin(*ids)))


def test_changes_write_only_their_rows(spark, history):
    added = history.publish(lambda base: Change(_entries(spark, 100, 150), new_ids=True))
    deleted = history.publish(_delete(history, 3, 120))
    assert added.rows[0] == history.start.rows[0] and deleted.rows == added.rows
    assert spark.read.parquet(added.rows[1]).count() == 50
    assert spark.read.parquet(*deleted.void).count() == 2 and deleted.void_count == 2
    assert _ids(history.read(deleted)) == [k for k in range(150) if k not in (3, 120)]
    assert _ids(history.read(added)) == list(range(150)) and _ids(history.read(history.version(0))) == list(range(100))
    assert history.top_id(deleted) == 149 and history.top_id(history.start) == 99


def test_many_void_places_are_joined_by_shuffle(history, monkeypatch):
    version = history.publish(_delete(history, *range(50)))
    monkeypatch.setattr(versions, "BROADCAST_PLACES", 10)
    assert _ids(history.read(version)) == list(range(50, 100))


def test_no_change_is_lost_when_all_start_together(spark, history):
    together, tries = threading.Barrier(4), []

    def append(base):
        tries.append(base.number)
        if base.number == 0:
            together.wait()
        top = history.top_id(base)
        return Change(_entries(spark, top + 1, top + 11), new_ids=True)

    jobs = [threading.Thread(target=history.publish, args=(append,)) for _ in range(4)]
    for job in jobs:
        job.start()
    for job in jobs:
        job.join()
    assert history.numbers() == [1, 2, 3, 4] and len(tries) > 4
    assert _ids(history.read(history.newest())) == list(range(140))


def test_named_run_is_applied_once(spark, history):
    first = history.publish(_delete(history, 1), "monday")
    history.publish(_delete(history, 2))
    assert history.publish(_delete(history, 5), "monday") == first
    assert history.before_run("monday").number == 0 and history.before_run("tuesday").number == 2


def test_deletions_are_taken_back(spark, history):
    gone = history.publish(_delete(history, 1, 2))
    history.publish(_delete(history, 3))
    added = history.publish(lambda base: Change(_entries(spark, 100, 101), new_ids=True))
    assert _ids(history.read(history.undo_deletions(gone.number))) == [k for k in range(101) if k != 3]
    with pytest.raises(ValueError):
        history.undo_deletions(added.number)
    with pytest.raises(ValueError):
        history.undo_deletions(gone.number)


def test_compacted_ledger_is_the_same(history):
    before = history.publish(_delete(history, *range(0, 100, 2)))
    after = history.compact(["id"])
    assert len(after.rows) == 1 and not after.void
    assert _ids(history.read(after)) == _ids(history.read(before)) == list(range(1, 100, 2))
    assert history.top_id(after) == 99


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_four_jobs_at_once_equal_one_batch(spark, scale):
    tables = data_dir(scale)
    rows = [r.asDict() for r in changes.concurrent_changes(spark, tables).collect()]
    new = sorted((r for r in rows if r["source"] == "new"), key=lambda r: r["source_id"])
    for income in (True, False):
        ids = [r["id"] for r in new if (r["amount"] > 0) == income]
        assert ids == sorted(set(ids))
    names, expected = duckdb_rows(APPLY_CHANGE_BATCH_SQL, tables)
    stored_top = duckdb_rows("SELECT max(id) FROM entries", tables)[1][0][0]
    assert len({r["id"] for r in new}) == len(new) and all(r["id"] > stored_top for r in new)
    # One batch numbers the additions in order of seq; otherwise the rows are the same.
    renumbered = {r["id"]: stored_top + k for k, r in enumerate(new, 1)}
    found = [tuple(renumbered.get(r["id"], r["id"]) if c == "id" else r[c] for c in ENTRY_COLUMNS) for r in rows]
    assert names == ENTRY_COLUMNS and normalise(found) == normalise(expected)


def test_day_totals_follow_every_change(spark, history):
    """Totals kept by each version equal those of its entries, also after an undo."""
    def same(version):
        kept = history.day_totals(version).groupBy("user_id", "entry_date").agg(F.sum("total").alias("t")).where("t <> 0")
        full = history.read(version).groupBy("user_id", "entry_date").agg(F.sum("amount").alias("t")).where("t <> 0")
        assert sorted(map(str, kept.collect())) == sorted(map(str, full.collect()))

    first = history.keep_day_totals("start")
    same(first)
    added = history.publish(lambda base: Change(_entries(spark, 100, 150), new_ids=True))
    same(added)
    deleted = history.publish(_delete(history, 3, 120))
    same(deleted)
    changed = {r.id: r.n for r in history.changed_entries(first, deleted).collect()}
    assert changed == {3: -1} | {k: 1 for k in range(100, 150) if k != 120}
    undone = history.undo_deletions(deleted.number)
    same(undone)
    assert [r.n for r in history.changed_entries(deleted, undone).collect()] == [1, 1]
    same(history.compact(["id"]))
    assert history.keep_day_totals("start") == first
    with pytest.raises(ValueError):
        history.changed_entries(first, history.newest())
