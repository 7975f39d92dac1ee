"""The command line lists jobs and writes a job's result."""

import os
import tempfile

from ledgerlake.__main__ import jobs, main
from tests.compare import data_dir


def test_list(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "account_month_totals" in listed and listed == sorted(jobs())


def test_run_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "totals")
    main(["month_summary", "--tables", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["user_id", "income", "spent", "saved"]
    assert written.count() > 0


def test_parameters_follow_default_types():
    import datetime as dt

    from ledgerlake.__main__ import parse_params
    from ledgerlake.plans import imports, reporting
    assert parse_params(reporting.month_summary, ["month=2024-01"]) == {"month": "2024-01"}
    assert parse_params(reporting.balance_as_of, ["as_of=2024-02-29"]) == {
        "as_of": dt.date(2024, 2, 29)}
    assert parse_params(reporting.filter_categories, ["names=Rent,Food"]) == {
        "names": ("Rent", "Food")}
    assert parse_params(imports.import_commit, ["commit=true"]) == {"commit": True}


def test_run_with_parameter(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "summary")
    main(["month_summary", "--tables", data_dir("sf0.001"), "--out", out,
          "--param", "month=2020-03"])
    assert spark.read.parquet(out).count() > 0
