"""Versions of the ledger that share their files.

A version is a small JSON file. It names the Parquet folders that hold the ledger's
rows, and the folders that list void places: rows of those files, by file and row
number, which were deleted or replaced. A change so writes only the rows it adds and
the places it makes void, however long the ledger is. Version 0 is the stored table.

A history may also keep every account's total of each day. A change then writes the day
totals of what it adds and takes away, so balances can go on from any day without the
entries before it.

Several jobs may change the ledger at once. A version's number belongs to the job that
publishes it first. The others work out their change again, on top of that version,
so none is lost and no id is given twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACE = T.StructType([T.StructField("file", T.LongType()), T.StructField("at", T.LongType())])
DAY_TOTAL = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("entry_date", T.DateType()),
                          T.StructField("total", T.DecimalType(22, 2))])
# Void places that are sent to every task, about 50 bytes each. With more of them the
# ledger is joined by shuffle, until it is compacted.
BROADCAST_PLACES = 1_000_000


@dataclass(frozen=True)
class Change:
    """Rows to add, and the places of rows that no longer count. ``new_ids`` says that
    the added rows have ids above all others."""

    rows: DataFrame | None = None
    void: DataFrame | None = None
    new_ids: bool = False


@dataclass(frozen=True)
class Version:
    number: int
    parent: int
    rows: list[str]
    void: list[str] = field(default_factory=list)
    void_count: int = 0
    top_id: int | None = None  # None: the stored table's
    runs: dict[str, int] = field(default_factory=dict)  # versions of named runs so far
    day_totals: list[str] = field(default_factory=list)  # empty: not kept


class LedgerVersions:
    """The history of a ledger under ``root``, which starts with the table ``stored``."""

    def __init__(self, spark: SparkSession, root: str, stored: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.start = Version(0, 0, [stored])

    # ------------------------------------------------------------- versions

    def _path(self, name: str = ""):
        """A path among the version files, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/{name}".rstrip("/"))
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def numbers(self) -> list[int]:
        path, fs = self._path()
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def version(self, number: int) -> Version:
        if number == 0:
            return self.start
        path, fs = self._path(f"{number:08d}.json")
        stream = fs.open(path)
        try:
            return Version(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def newest(self) -> Version:
        return self.version(max(self.numbers(), default=0))

    def before_run(self, run: str | None) -> Version:
        """The newest version, or the one that the named run had started from if it
        has published before."""
        newest = self.newest()
        return self.version(self.version(newest.runs[run]).parent) if run in newest.runs else newest

    def _claim(self, version: Version) -> bool:
        """Publish a version under its number, unless another job has taken that."""
        draft, fs = self._path(f".{uuid.uuid4().hex}")
        target, _ = self._path(f"{version.number:08d}.json")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(asdict(version)).encode()))
        out.close()
        jvm = self.spark._jvm
        try:
            if fs.getUri().getScheme() == "file":  # a link, as a local rename would replace the other job's file
                jvm.java.nio.file.Files.createLink(*[jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, draft)])
                fs.delete(draft, False)
            else:
                options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
                jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(draft, target, options)
        except Py4JJavaError as error:
            if not error.java_exception.getClass().getName().endswith("FileAlreadyExistsException"):
                raise
            fs.delete(draft, False)
            return False
        return True

    # ----------------------------------------------------------------- rows

    def places(self, version: Version, *columns: str) -> DataFrame:
        """The ledger's rows with their ``file`` and row number ``at``."""
        rows = self.spark.read.schema(self.schema).parquet(*version.rows).select(
            *columns, F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
        if not version.void:
            return rows
        void = self.spark.read.schema(PLACE).parquet(*version.void)
        small = version.void_count <= BROADCAST_PLACES
        return rows.join(F.broadcast(void) if small else void, ["file", "at"], "left_anti")

    def read(self, version: Version, schema: T.StructType | None = None) -> DataFrame:
        """The ledger as of a version. Added rows may have more columns than the
        ledger; a ``schema`` with them shows them, null elsewhere."""
        schema = schema or self.schema
        if not version.void:
            return self.spark.read.schema(schema).parquet(*version.rows)
        wider = LedgerVersions(self.spark, self.root, self.start.rows[0], schema)
        return wider.places(version, *schema.names).select(*schema.names)

    def top_id(self, version: Version) -> int:
        """The largest id that the ledger ever had, 0 for none."""
        if version.top_id is not None:
            return version.top_id
        return self.read(self.start).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


    # ----------------------------------------------------------- day totals

    def changed_entries(self, before: Version, after: Version) -> DataFrame:
        """``id``, ``user_id``, ``entry_date`` and ``amount`` of entries in which two
        versions differ, and ``n``: how many more of them the later one has, negative for
        fewer. Only added files are read whole; old ones only if places in them became
        void or count again. The ledger must not have been compacted in between."""
        if not set(before.rows) <= set(after.rows):
            raise ValueError(f"version {after.number} no longer has the files of version {before.number}")
        columns = ["id", "user_id", "entry_date", "amount"]
        parts = [self.read(before).limit(0).select(*columns, F.lit(1).alias("n"))]
        added = [path for path in after.rows if path not in before.rows]
        if added:
            parts.append(self.places(replace(after, rows=added), *columns).select(*columns, F.lit(1).alias("n")))
        for valid, gone, n in ((before, after, -1), (after, before, 1)):
            void = [path for path in gone.void if path not in valid.void]
            if void:
                keys = self.spark.read.schema(PLACE).parquet(*void)
                small = gone.void_count <= BROADCAST_PLACES
                rows = self.places(replace(valid, rows=before.rows), *columns)
                parts.append(rows.join(F.broadcast(keys) if small else keys, ["file", "at"], "left_semi")
                             .select(*columns, F.lit(n).alias("n")))
        return reduce(DataFrame.unionByName, parts).groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0")

    def _write_totals(self, entries: DataFrame) -> str:
        folder = f"{self.root}/parts/{uuid.uuid4().hex}/day_totals"
        (entries.groupBy("user_id", "entry_date").agg(F.sum(F.col("amount") * F.col("n")).alias("total"))
         .select(*[F.col(c.name).cast(c.dataType) for c in DAY_TOTAL]).write.parquet(folder))
        return folder

    def _with_totals(self, before: Version, after: Version) -> Version:
        """``after`` with the day totals of its change, if ``before`` has any."""
        if not before.day_totals:
            return after
        return replace(after, day_totals=[*before.day_totals, self._write_totals(self.changed_entries(before, after))])

    def keep_day_totals(self, run: str | None = None) -> Version:
        """Publish the newest version with the day totals of all its entries. From then on
        every change adds its own. A named run that did this before gets its version again."""
        while True:
            newest = self.newest()
            if run is not None and run in newest.runs:
                return self.version(newest.runs[run])
            totals = newest.day_totals or [self._write_totals(self.read(newest).withColumn("n", F.lit(1)))]
            runs = newest.runs | ({run: newest.number + 1} if run is not None else {})
            version = replace(newest, number=newest.number + 1, parent=newest.number, runs=runs, day_totals=totals)
            if self._claim(version):
                return version

    def day_totals(self, version: Version) -> DataFrame:
        """Each account's ``total`` of each day, in one or several parts that add up."""
        return self.spark.read.schema(DAY_TOTAL).parquet(*version.day_totals)

    # -------------------------------------------------------------- changes

    def publish(self, change: Callable[[Version], Change], run: str | None = None,
                on: Version | None = None) -> Version:
        """Publish what ``change`` makes of the newest version, or of ``on`` if given.

        ``change`` is called again if another job was faster. A named run that has
        published before writes nothing: it gets its version again, after a call of
        ``change`` with the version it had started from."""
        while True:
            newest = self.newest()
            if run is not None and run in newest.runs:
                change(self.before_run(run))
                return self.version(newest.runs[run])
            base = on or newest
            made = self._written(base, change(base))
            runs = newest.runs | ({run: newest.number + 1} if run is not None else {})
            version = replace(made, number=newest.number + 1, parent=base.number, runs=runs)
            if self._claim(version):
                return version

    def _written(self, start: Version, change: Change) -> Version:
        base = start
        folder = f"{self.root}/parts/{uuid.uuid4().hex}"
        if change.rows is not None:
            change.rows.write.parquet(f"{folder}/rows")
            top = self.spark.read.schema(self.schema).parquet(f"{folder}/rows").agg(F.max("id")).first()[0]
            base = replace(base, rows=[*base.rows, f"{folder}/rows"],
                           top_id=top if change.new_ids and top is not None else base.top_id)
        if change.void is not None:
            change.void.select(*PLACE.names).write.parquet(f"{folder}/void")
            count = self.spark.read.schema(PLACE).parquet(f"{folder}/void").count()
            base = replace(base, void=[*base.void, f"{folder}/void"], void_count=base.void_count + count)
        return self._with_totals(start, base)

    def undo_deletions(self, number: int) -> Version:
        """Publish the ledger with the rows that a version deleted, as they last stood.
        What was published since stays. Only a version that added no rows can be taken
        back, and only until the ledger is compacted."""
        undone = self.version(number)
        before = self.version(undone.parent)
        own = [path for path in undone.void if path not in before.void]
        if undone.rows != before.rows:
            raise ValueError(f"version {number} did more than delete")
        while True:
            newest = self.newest()
            if not set(own) <= set(newest.void):
                raise ValueError(f"the deletions of version {number} no longer stand by themselves")
            version = replace(newest, number=newest.number + 1, parent=newest.number,
                              void=[path for path in newest.void if path not in own])
            version = self._with_totals(newest, version)
            if self._claim(version):
                return version

    def compact(self, order: list[str]) -> Version:
        """Publish the same ledger as one folder of files without void places, sorted
        by ``order`` within each file so that readers can skip parts of it."""
        while True:
            newest = self.newest()
            folder = f"{self.root}/parts/{uuid.uuid4().hex}/rows"
            self.read(newest).sortWithinPartitions(*order).write.parquet(folder)
            totals = ([self._write_totals(self.day_totals(newest).select("*", F.col("total").alias("amount"), F.lit(1).alias("n")))]
                      if newest.day_totals else [])
            version = replace(newest, number=newest.number + 1, parent=newest.number, rows=[folder], void=[], void_count=0,
                              day_totals=totals)
            if self._claim(version):
                return version
