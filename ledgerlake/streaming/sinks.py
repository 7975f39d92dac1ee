"""An exactly-once, append-only sink for ``foreachBatch``.

Each micro-batch writes a new attempt folder ``batch=<id>/attempt=<run>``;
Spark's job commit marks it complete with ``_SUCCESS``. A batch replayed
after a stop writes another attempt with the same rows (the stream's
offset log replays the same input and the state store the same state), and
readers use exactly one complete attempt per batch. Nothing is deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import new_run_id

_BATCH = re.compile(r"^batch=(\d+)$")


class BatchSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jvm, jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(conf)

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch={batch_id:012d}/attempt={new_run_id()}"
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(path)

    def committed(self, before: int | None = None) -> list[tuple[int, str]]:
        """(batch id, path) of one complete attempt per batch."""
        jvm, fs = self._fs()
        Path = jvm.org.apache.hadoop.fs.Path
        root = Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            match = _BATCH.match(status.getPath().getName())
            if not match:
                continue
            batch = int(match.group(1))
            if before is not None and batch >= before:
                continue
            attempts = sorted(a.getPath().toString() for a in fs.listStatus(status.getPath())
                              if fs.exists(Path(a.getPath(), "_SUCCESS")))
            if attempts:
                found.append((batch, attempts[0]))
        return sorted(found)

    def read(self, schema, before: int | None = None) -> DataFrame:
        """Rows of every complete batch (optionally only batches < before)."""
        paths = [p for _, p in self.committed(before)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_batch(self, schema, batch_id: int) -> DataFrame:
        """Rows of one complete batch; other batches are not looked at."""
        jvm, fs = self._fs()
        Path = jvm.org.apache.hadoop.fs.Path
        folder = Path(f"{self.root}/batch={batch_id:012d}")
        attempts = sorted(a.getPath().toString() for a in (fs.listStatus(folder) if fs.exists(folder) else [])
                          if fs.exists(Path(a.getPath(), "_SUCCESS")))
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(attempts[0])

    def latest(self, schema, keys: list[str]) -> DataFrame:
        """For update-mode outputs: the newest row of every key."""
        rows = self.read(schema)
        newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
        return (rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
                .drop("_r", "batch_id"))
