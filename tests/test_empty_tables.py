"""Every job runs on empty tables and keeps its columns."""

import os
import tempfile

import pytest

from ledgerlake.__main__ import jobs
from ledgerlake.sources.tables import SCHEMAS

JOBS = jobs()


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_tables(spark, empty_dir, name):
    df = JOBS[name](spark, empty_dir)
    assert len(df.columns) > 0
    rows = df.collect()
    if name in ("categories_seed",):
        assert len(rows) == 7
    else:
        assert rows == []
