"""Changes that build on each other, and runs that are stopped and repeated."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import changes, imports, reporting
from ledgerlake.sources.tables import Tables
from ledgerlake.sources.versions import LedgerVersions
from tests.compare import data_dir


@pytest.fixture
def settings(spark):
    """Session settings that end with the test."""
    before = {}

    def put(key, value):
        before.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    put("spark.ledgerlake.outputDir", tempfile.mkdtemp(prefix="published-"))
    yield put
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _ids(df):
    return {r.id for r in df.select("id").collect()}


def test_reports_show_append_edit_and_delete_in_turn(spark, settings):
    tables = data_dir("sf0.001")
    stored = Tables(spark, tables).entries
    settings("spark.ledgerlake.base", "newest")
    added = _ids(changes.entries_append(spark, tables)) - _ids(stored)
    edited = changes.apply_entry_edits(spark, tables).where("status = 'applied'")
    assert edited.count() > 0
    final = changes.entries_delete(spark, tables)
    assert added <= _ids(final) and len(_ids(final)) < stored.count() + len(added)
    sums = {r.user_id: r.s for r in final.where("user_id is not null").groupBy("user_id").agg(
        F.sum("amount").alias("s")).collect()}
    shown = {r.user_id: r.balance for r in reporting.current_balance(spark, tables).collect()}
    assert all(shown[user] == total for user, total in sums.items())


def test_drafts_leave_the_shared_ledger_alone(spark, settings):
    tables = data_dir("sf0.001")
    changes.entries_delete(spark, tables)
    assert Tables(spark, tables).history().numbers() == []


def test_named_run_is_applied_once(spark, settings):
    tables = data_dir("sf0.001")
    settings("spark.ledgerlake.base", "newest")
    settings("spark.ledgerlake.runId", "monday")
    first = _ids(changes.entries_append(spark, tables))
    assert _ids(changes.entries_append(spark, tables)) == first
    assert Tables(spark, tables).history().numbers() == [1]


@pytest.mark.parametrize("stop_at", ["rejects", "version", None])
def test_import_stopped_around_each_write(spark, settings, monkeypatch, stop_at):
    tables = data_dir("sf0.001")
    dry = _ids(imports.import_commit(spark, tables))
    if stop_at:
        def stop(*_):
            raise RuntimeError("stopped")

        # Before the rejects, or between the new rows and the version that names them.
        monkeypatch.setattr(*((imports, "publish_table") if stop_at == "rejects" else (LedgerVersions, "_claim")), stop)
        with pytest.raises(RuntimeError):
            imports.import_commit(spark, tables, commit=True, run_id="june")
    else:
        imports.import_commit(spark, tables, commit=True, run_id="june")
    monkeypatch.undo()
    again = imports.import_commit(spark, tables, commit=True, run_id="june")
    ledger = Tables(spark, tables).read("entries")
    history = Tables(spark, tables).history()
    newest = history.read(history.newest())
    assert _ids(again) == dry
    assert newest.count() == ledger.count() + len(dry) and dry <= _ids(newest)


def test_dry_run_and_commit_agree_after_another_job(spark, settings):
    tables = data_dir("sf0.001")
    settings("spark.ledgerlake.base", "newest")
    changes.entries_append(spark, tables)
    dry = _ids(imports.import_commit(spark, tables))
    assert _ids(imports.import_commit(spark, tables, commit=True)) == dry


def test_reports_after_changes_resume(spark, settings):
    tables = data_dir("sf0.001")
    first = changes.reports_after_changes(spark, tables, run_id="batch").collect()
    again = changes.reports_after_changes(spark, tables, run_id="batch").collect()
    assert sorted(first) == sorted(again) and first
