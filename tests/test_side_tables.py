"""Published side tables equal the jobs they stand for."""

import tempfile

from ledgerlake.plans import reporting
from ledgerlake.session import source_output_root
from ledgerlake.sources.snapshots import SnapshotStore
from ledgerlake.sources.tables import Tables
from tests.compare import data_dir


def _draft(spark, tables):
    history = Tables(spark, tables).history("ledger_draft")
    return history.read(history.newest())


def test_month_report_side_tables(spark):
    tables = data_dir("sf0.01")
    previous = spark.conf.get("spark.ledgerlake.outputDir", None)
    spark.conf.set("spark.ledgerlake.outputDir", tempfile.mkdtemp(prefix="side-"))
    try:
        report = reporting.month_report(spark, tables)
        root = source_output_root(spark, tables)
        breakdown = SnapshotStore(spark, f"{root}/month_breakdown").read_latest()
        trend = SnapshotStore(spark, f"{root}/month_trend").read_latest()
        expected_breakdown = reporting.category_breakdown(spark, tables)
        expected_trend = reporting.monthly_trend(spark, tables)
        assert breakdown.count() == expected_breakdown.count()
        assert breakdown.exceptAll(expected_breakdown.select(*breakdown.columns)).count() == 0
        assert trend.count() == expected_trend.count() == report.count()
        assert trend.exceptAll(expected_trend.select(*trend.columns)).count() == 0
    finally:
        if previous:
            spark.conf.set("spark.ledgerlake.outputDir", previous)
        else:
            spark.conf.unset("spark.ledgerlake.outputDir")


def test_change_batch_rejects_are_published(spark):
    from pyspark.sql import functions as F

    from ledgerlake.plans import changes as change_jobs
    tables = data_dir("sf0.01")
    previous = spark.conf.get("spark.ledgerlake.outputDir", None)
    spark.conf.set("spark.ledgerlake.outputDir", tempfile.mkdtemp(prefix="side-"))
    try:
        ledger = change_jobs.apply_change_batch(spark, tables)
        root = source_output_root(spark, tables)
        rejects = SnapshotStore(spark, f"{root}/change_rejects").read_latest()
        published = _draft(spark, tables)
        edits = change_jobs.apply_entry_edits(spark, tables).where(F.col("status") == "rejected")
        subs = change_jobs.submit_new_entries(spark, tables).where(F.col("status") == "rejected")
        assert rejects.where(F.col("reason").isNull()).count() == 0
        assert rejects.where(F.col("change") == "edit").count() == edits.count()
        assert rejects.where(F.col("change") == "submission").count() == subs.count()
        assert published.count() == ledger.count()
        assert published.select("id").distinct().count() == published.count()
    finally:
        if previous:
            spark.conf.set("spark.ledgerlake.outputDir", previous)
        else:
            spark.conf.unset("spark.ledgerlake.outputDir")


def test_statement_and_form_side_tables(spark):
    from pyspark.sql import functions as F

    from ledgerlake.plans import changes as change_jobs
    from ledgerlake.plans import statements as statement_jobs
    from ledgerlake.sources.tables import Tables
    tables = data_dir("sf0.01")
    previous = spark.conf.get("spark.ledgerlake.outputDir", None)
    spark.conf.set("spark.ledgerlake.outputDir", tempfile.mkdtemp(prefix="side-"))
    try:
        served = statement_jobs.serve_statements(spark, tables)
        checked = change_jobs.validate_new_entries(spark, tables)
        root = source_output_root(spark, tables)
        rejects = SnapshotStore(spark, f"{root}/statement_rejects").read_latest()
        bad_ids = {r.request_id for r in rejects.collect()}
        requests = Tables(spark, tables).statement_requests
        broken = {r.request_id for r in requests.where(F.col("search_term").isin("(", "[a-")).collect()}
        assert broken and broken <= bad_ids
        assert served.where(F.col("request_id").isin(list(bad_ids))).count() == 0
        accepted = SnapshotStore(spark, f"{root}/form_accepted").read_latest()
        rejected = SnapshotStore(spark, f"{root}/form_rejected").read_latest()
        assert accepted.count() == checked.where("accepted").count()
        assert rejected.count() == checked.where("NOT accepted").count()
    finally:
        if previous:
            spark.conf.set("spark.ledgerlake.outputDir", previous)
        else:
            spark.conf.unset("spark.ledgerlake.outputDir")


def test_selected_deletions_leave_the_published_ledger(spark):
    from ledgerlake.plans import statements as statement_jobs
    from ledgerlake.sources.tables import Tables
    tables = data_dir("sf0.01")
    previous = spark.conf.get("spark.ledgerlake.outputDir", None)
    spark.conf.set("spark.ledgerlake.outputDir", tempfile.mkdtemp(prefix="side-"))
    try:
        picked = statement_jobs.delete_selected_entries(spark, tables)
        root = source_output_root(spark, tables)
        ledger = _draft(spark, tables)
        stored = Tables(spark, tables).entries
        assert picked.count() > 0
        assert ledger.count() == stored.count() - picked.count()
        assert ledger.join(picked, ["user_id", "id"], "left_semi").count() == 0
    finally:
        if previous:
            spark.conf.set("spark.ledgerlake.outputDir", previous)
        else:
            spark.conf.unset("spark.ledgerlake.outputDir")


def test_update_snapshot_changes_only_applied_edits(spark):
    from pyspark.sql import functions as F

    from ledgerlake.plans import changes as change_jobs
    from ledgerlake.sources.tables import Tables
    tables = data_dir("sf0.01")
    previous = spark.conf.get("spark.ledgerlake.outputDir", None)
    spark.conf.set("spark.ledgerlake.outputDir", tempfile.mkdtemp(prefix="side-"))
    try:
        updated = change_jobs.entries_update(spark, tables)
        applied = change_jobs.apply_entry_edits(spark, tables).where(F.col("status") == "applied")
        stored = Tables(spark, tables).entries
        assert updated.count() == stored.count()
        untouched = stored.join(applied.select("id"), "id", "left_anti")
        assert untouched.exceptAll(updated.select(*stored.columns)).count() == 0
        changed = updated.join(applied.select("id"), "id", "left_semi")
        assert changed.count() == applied.count() > 0
    finally:
        if previous:
            spark.conf.set("spark.ledgerlake.outputDir", previous)
        else:
            spark.conf.unset("spark.ledgerlake.outputDir")
