"""With every size check failing, jobs fall back to shuffle joins and still
return the same rows."""

import pytest

from ledgerlake.operators import changes, common, ledger, reports, statements
from ledgerlake.plans import changes as change_jobs
from ledgerlake.plans import reporting
from ledgerlake.plans import statements as statement_jobs
from ledgerlake.sources import versions
from tests.compare import assert_same, data_dir

CASES = [
    (reporting.account_month_totals, reports.ACCOUNT_MONTH_TOTALS_SQL),
    (reporting.category_breakdown, reports.CATEGORY_BREAKDOWN_SQL),
    (reporting.filter_payment_method, ledger.FILTER_PAYMENT_METHOD_SQL),
    (statement_jobs.formatted_amounts, statements.FORMATTED_AMOUNTS_SQL),
    (statement_jobs.serve_statements, statements.SERVE_STATEMENTS_SQL),
    (statement_jobs.delete_selected_entries, statements.DELETE_SELECTED_ENTRIES_SQL),
    (change_jobs.apply_change_batch, changes.APPLY_CHANGE_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_same_rows_without_broadcasts(spark, monkeypatch, job, sql):
    monkeypatch.setattr(common, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(versions, "BROADCAST_PLACES", -1)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, data_dir("sf0.01"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert_same(df, sql, data_dir("sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # Published results are read back as a plain scan. Otherwise the
    # size-checked joins are now shuffle joins; the heavy-account list of
    # ordered prefixes stays broadcast by its counting bound.
    if "Join" in plan:
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
