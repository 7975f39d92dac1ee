"""Broadcast decisions and id ranges for tables of any size."""

import tempfile

from pyspark.sql import functions as F

from ledgerlake.functions.months import month_start_of_key
from ledgerlake.operators import common


def _is_broadcast(df):
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_small_table_does_not_clear_a_large_one(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="sizes-")
    monkeypatch.setattr(common, "BROADCAST_BYTES", 100_000)
    for name, rows in (("small", 10), ("large", 200_000)):
        spark.range(rows).write.parquet(f"{folder}/{name}")
    small, large = (spark.read.parquet(f"{folder}/{n}") for n in ("small", "large"))
    assert _is_broadcast(common.bounded_broadcast(small))
    assert not _is_broadcast(common.bounded_broadcast(large))
    assert _is_broadcast(common.bounded_broadcast(small.checkpoint()))
    assert not _is_broadcast(common.bounded_broadcast(large.checkpoint()))


def test_ids_over_thousands_of_partitions(spark):
    rows = spark.range(5000).select((F.col("id") * 7 % 5000).alias("seq"))
    numbered = common.assign_rising_ids(rows, ["seq"], 100, single_task_rows=0, parts=2000)
    assert all(r.id == r.seq + 101 for r in numbered.collect())


def test_malformed_months_are_null(spark):
    months = ["2024-01", "2024-01\n", "2024-13", "2024-1", " 2024-01", "", None]
    rows = spark.createDataFrame([(m,) for m in months], "m string")
    found = [r[0] for r in rows.select(month_start_of_key(F.col("m"))).collect()]
    assert str(found[0]) == "2024-01-01" and found[1:] == [None] * 6
