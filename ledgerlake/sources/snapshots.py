"""Versioned snapshots of side tables on any Hadoop-compatible storage.

A table being read is never written over. Each publish writes a new
folder ``v=<version>-<run>``; Spark's job commit writes ``_SUCCESS`` only
after every file is in place, and readers take the newest folder that has
it. A stopped run leaves a folder without the marker, which readers skip,
so a rerun publishes the same snapshot once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import new_run_id

_FOLDER = re.compile(r"^v=(\d{8})-([0-9a-f]+)$")


class SnapshotStore:
    """Snapshots of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jvm, path.getFileSystem(conf)

    def committed(self) -> list[tuple[int, str]]:
        """(version, path) of every complete snapshot, oldest first."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            match = _FOLDER.match(name)
            if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(match.group(1)), f"{self.root}/{name}"))
        return sorted(found)

    def latest_path(self) -> str | None:
        done = self.committed()
        return done[-1][1] if done else None

    def read_latest(self, schema=None) -> DataFrame | None:
        """The newest snapshot."""
        path = self.latest_path()
        if path is None:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its folder."""
        done = self.committed()
        path = f"{self.root}/v={done[-1][0] + 1 if done else 1:08d}-{new_run_id()}"
        df.write.mode("errorifexists").parquet(path)
        return path


def publish_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the next snapshot of ``root/name`` and read it back
    (cutting the lineage)."""
    path = SnapshotStore(spark, f"{root}/{name}").publish(df)
    return spark.read.schema(df.schema).parquet(path)
