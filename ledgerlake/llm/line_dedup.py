"""Drop lines that many documents repeat, such as menus and legal notices.

The documents come in batches, from the largest ids down. An index holds a hash of
every line met so far in runs: tables that are bucketed and sorted by the hash.
Each batch is merged against the runs and becomes a run of its own. A line that no
run has is new, and the document that brought it keeps it; so the copy in the
largest id stays. Of a line that a run has, only the number of further documents
is noted. Three runs of a level are merged into one of the next, so a batch meets
few runs, and no run is shuffled again to be compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import let, lower_ascii, new_folder, read_table, written

MIN_LENGTH = 40
MIN_DOCS = 5
BLANKS = " \t\n\x0b\f\r"
BATCHES = 4  # at least; longer tables get one for every BATCH_ROWS documents
BATCH_ROWS = 50_000_000


class LineRuns:
    """Levelled runs of line hashes. A row has a ``line``, the number of ``docs`` that
    held it in the batch of the run, and the ``keeper``, which is null if an earlier
    run had the line already. There are as many buckets as shuffle partitions."""

    def __init__(self, spark: SparkSession, folder: str, merge_at: int = 3):
        self.spark, self.folder, self.merge_at = spark, folder, merge_at
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for name in self._names()]

    def add(self, lines: DataFrame) -> None:
        """Store a batch, which has one row for each line, with the columns of a run."""
        lines = lines.repartition(self.buckets, "line")
        for run in self.tables():
            has = run.where("keeper is not null").select("line", F.lit(True).alias("has"))
            lines = lines.join(has, "line", "left").select(
                "line", "docs", F.when(F.col("has").isNull(), F.col("keeper")).alias("keeper"))
        self._store(lines, 0)

    def totals(self) -> DataFrame:
        """Each line once, with all its documents."""
        return self._merged(self._names())

    def _merged(self, names: list[str]) -> DataFrame:
        # Read as plain files: Spark takes a union of bucketed tables for bucketed
        # itself and would not bring the rows of a line together.
        reader = self.spark.read.schema(self.spark.table(names[0]).schema)
        rows = reader.parquet(*[f"{self.folder}/{name}" for name in names])
        return (rows.repartition(self.buckets, "line").groupBy("line")
                .agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")))

    def _store(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        runs = self.levels[level]
        runs.append(name)
        if len(runs) == self.merge_at:
            self._store(self._merged(runs), level + 1)
            self.levels[level] = []
            self._forget(runs)

    def _forget(self, names: list[str]) -> None:
        """Take tables out of the catalogue; their files stay in the folder."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        self._forget(self._names())
        self.levels = [[]]


def line_keys(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """For each line of a text a hash of it, without outer blanks and in lower
    case (A-Z only); null for lines shorter than ``min_length``."""
    lines = F.split(lower_ascii(F.coalesce(text, F.lit(""))), "\n", -1)
    return F.transform(lines, lambda line: let(F.trim(line, F.lit(BLANKS)), lambda key: F.when(
        F.length(key) >= min_length, F.xxhash64(key))))


def _batch_bounds(documents: DataFrame, rows: int) -> list[int]:
    """Ids at which to cut ``documents`` into batches of about equal size."""
    count = max(BATCHES, -(-rows // BATCH_ROWS))
    shares = [k / count for k in range(1, count)]
    return documents.agg(F.percentile_approx("doc_id", shares)).first()[0] or []


def repeated_lines(keyed: DataFrame, bounds: list[int], folder: str, min_docs: int = MIN_DOCS) -> DataFrame:
    """(line, keeper) of every line that at least ``min_docs`` documents hold.
    ``keyed`` has ``doc_id``, ``batch`` (0 for the smallest ids) and ``keys``."""
    runs = LineRuns(keyed.sparkSession, folder)
    for batch in range(len(bounds), -1, -1):
        lines = keyed.where(F.col("batch") == batch).select(
            "doc_id", F.explode(F.array_distinct(F.array_compact("keys"))).alias("line"))
        runs.add(lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")))
    found = written(runs.totals().where(F.col("docs") >= min_docs).select("line", "keeper"), f"{folder}/found")
    runs.close()
    return found


def drop_repeated_lines(documents: DataFrame, min_docs: int = MIN_DOCS, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every row of ``documents`` as a struct ``row``, with ``n_lines``, ``n_dropped``
    and ``kept``, its text without the lines that at least ``min_docs`` documents
    hold. They stay in the document with the largest id only.

    Lines are compared without outer blanks and in lower case (A-Z only); shorter
    ones than ``min_length`` characters always stay. A null or empty text is one
    empty line. Each row counts as a document; rows that share the largest id all
    keep their line, and a null id is smaller than any other.
    """
    folder = new_folder(documents.sparkSession, "lines")
    body = F.xxhash64("text")
    bounds = _batch_bounds(documents, documents.count())
    above = [F.when(F.col("doc_id") > bound, 1).otherwise(0) for bound in bounds]
    keyed = written(documents.select("doc_id", body.alias("body"), line_keys(F.col("text"), min_length).alias("keys"),
                                     sum(above, F.lit(0)).alias("batch")), f"{folder}/keys", "batch")
    found = repeated_lines(keyed, bounds, folder, min_docs)
    gone = (keyed.select("doc_id", "body", F.posexplode("keys").alias("at", "line")).where("line is not null")
            .join(found, "line").where("not doc_id <=> keeper")
            .groupBy("doc_id", "body").agg(F.sort_array(F.collect_set("at")).alias("gone"))
            .select(F.col("doc_id").alias("gone_id"), F.col("body").alias("gone_body"), "gone"))
    lines = F.split(F.coalesce(F.col("row.text"), F.lit("")), "\n", -1)
    joined = (documents.select(F.struct("*").alias("row"), "doc_id", body.alias("body"))
              .join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("body") == F.col("gone_body")), "left"))
    return joined.select(
        "row", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.coalesce(F.col("row.text"), F.lit("")))
        .otherwise(let(lines, lambda all_lines: _without(all_lines, F.col("gone")))).alias("kept"))


def _without(lines: Column, gone: Column) -> Column:
    """The lines joined again without those at the places ``gone``, which rise.
    The stretches between them are taken whole."""
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda at: at + 1))
    ends = F.concat(gone, F.array(F.size(lines)))
    stretches = F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start))
    return F.array_join(F.flatten(stretches), "\n")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and what is left of it as a hash."""
    slim = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(slim).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
