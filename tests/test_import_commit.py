"""Import commits: dry run writes nothing; each commit appends once."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlake.plans import imports
from ledgerlake.sources.tables import Tables
from tests.compare import data_dir


def test_dry_run_then_two_commits(spark):
    tables = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="import-")
    previous = spark.conf.get("spark.ledgerlake.outputDir", None)
    spark.conf.set("spark.ledgerlake.outputDir", out)
    try:
        history = Tables(spark, tables).history()
        dry = imports.import_commit(spark, tables)
        assert history.numbers() == []
        n_rows = dry.count()
        entries = spark.read.parquet(os.path.join(tables, "entries.parquet")).count()
        first = imports.import_commit(spark, tables, commit=True)
        assert sorted(r.id for r in first.collect()) == sorted(r.id for r in dry.collect())
        assert history.read(history.newest()).count() == entries + n_rows
        second = imports.import_commit(spark, tables, commit=True)
        latest = history.read(history.newest())
        assert latest.count() == entries + 2 * n_rows
        assert latest.select("id").distinct().count() == latest.count()
        assert second.agg(F.min("id")).first()[0] > first.agg(F.max("id")).first()[0]
    finally:
        if previous:
            spark.conf.set("spark.ledgerlake.outputDir", previous)
        else:
            spark.conf.unset("spark.ledgerlake.outputDir")
