"""Physical plans stay on the JVM and never funnel the ledger through one
partition."""

import pytest

from ledgerlake.__main__ import jobs
from ledgerlake.plans import changes as change_jobs
from ledgerlake.plans import reporting, statements
from tests.compare import data_dir

JOBS = [reporting.account_month_totals, reporting.running_balance, reporting.home_dashboard,
        reporting.month_over_month, reporting.category_breakdown, reporting.filter_month,
        statements.monthly_statement, statements.serve_statements, change_jobs.entries_delete]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = reporting.filter_month(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "entries" in line]
    assert any("GreaterThanOrEqual(entry_date,2026-05-01)" in line for line in scans)
    for line in scans:
        read = line.split("ReadSchema:")[1]
        assert "item" not in read and "note" not in read


ALL_JOBS = jobs()


@pytest.mark.parametrize("name", sorted(ALL_JOBS))
def test_no_cross_joins_or_row_udfs(spark, name):
    df = ALL_JOBS[name](spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
