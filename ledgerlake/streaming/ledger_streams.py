"""Streaming jobs over arriving ledger entries and form submissions.

Sources are folders that receive Parquet files in arrival order
(``created_at`` for entries, ``submitted_at`` for submissions). Every job
keeps its progress in ``checkpoint_dir`` and writes through
:class:`~ledgerlake.streaming.sinks.BatchSink`, so a stop and restart at
any point gives the same final result.

With ``available_now`` (the default) a job processes what has arrived, in
several micro-batches, and returns the result; otherwise the query keeps
running in the background and the returned DataFrame reads the sink as it
is at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.months import month_key
from ledgerlake.operators import changes
from ledgerlake.operators.common import bounded_broadcast, max_id
from ledgerlake.sources.tables import ENTRIES, NEW_ENTRIES, TOTAL
from ledgerlake.streaming.sinks import BatchSink

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def _state_store(spark: SparkSession) -> None:
    """Keep per-account state in RocksDB (off-heap, spills to disk) unless
    the session chose a provider other than Spark's default in-memory one.
    A batch then saves what it changed, not a snapshot of every state partition."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    if spark.conf.get(STATE_CHANGES_ONLY, None) is None:
        spark.conf.set(STATE_CHANGES_ONLY, "true")


def read_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``source_dir`` with a declared schema, taking at
    most ``files_per_batch`` new files per micro-batch.

    By default that is one file for every core: each batch opens and saves all
    state partitions whatever it brings, so a backlog taken file by file pays that
    for every file while one core reads."""
    files = files_per_batch or spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(source_dir)


def _run(updates: DataFrame, sink: BatchSink, checkpoint_dir: str, mode: str,
         available_now: bool) -> None:
    writer = (updates.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: sink.write(df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()


BALANCE_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                               T.StructField("balance", TOTAL),
                               T.StructField("batch_id", T.LongType())])


def balance_updates(entries: DataFrame) -> DataFrame:
    """Running per-account totals of a stream of entries (any entry date)."""
    return entries.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("amount").cast(TOTAL).alias("balance"))


def stream_balances(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep every account's balance current; each batch publishes the
    accounts it changed. Returns the balances after all arrived input."""
    _state_store(spark)
    sink = BatchSink(spark, out_dir)
    updates = balance_updates(read_stream(spark, source_dir, ENTRIES, files_per_batch))
    _run(updates, sink, checkpoint_dir, "update", available_now)
    return sink.latest(BALANCE_SCHEMA, ["user_id"])


MONTH_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                             T.StructField("month", T.StringType()),
                             T.StructField("income", TOTAL), T.StructField("spent", TOTAL),
                             T.StructField("saved", TOTAL),
                             T.StructField("batch_id", T.LongType())])


def month_updates(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly income / spent / saved of a stream of entries. No watermark:
    a back-dated entry updates its month however old it is; the state is
    one row per account-month."""
    cats = bounded_broadcast(categories.select(F.col("id").alias("_cid"), "is_income"))
    rows = entries.where(F.col("user_id").isNotNull())
    rows = rows.join(cats, rows["category_id"] == cats["_cid"], "left")
    inc = F.coalesce(F.sum(F.when(F.col("is_income"), F.col("amount"))), F.lit(0)).cast(TOTAL)
    out = F.coalesce(F.sum(F.when(~F.col("is_income"), F.col("amount"))), F.lit(0)).cast(TOTAL)
    agg = rows.groupBy("user_id", month_key("entry_date").alias("month")).agg(
        inc.alias("income"), (-out).cast(TOTAL).alias("spent"))
    return agg.withColumn("saved", (F.col("income") - F.col("spent")).cast(TOTAL))


def stream_month_summaries(spark: SparkSession, source_dir: str, categories: DataFrame,
                           out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> DataFrame:
    _state_store(spark)
    sink = BatchSink(spark, out_dir)
    updates = month_updates(read_stream(spark, source_dir, ENTRIES, files_per_batch), categories)
    _run(updates, sink, checkpoint_dir, "update", available_now)
    return sink.latest(MONTH_SCHEMA, ["user_id", "month"])


def stream_submissions(spark: SparkSession, source_dir: str, entries: DataFrame,
                       categories: DataFrame, accounts: DataFrame, out_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> DataFrame:
    """Validate and append submissions batch by batch.

    Accepted rows of batch ``b`` get ids after the largest id written by
    batches before ``b`` (or of the ledger at the start), in ``seq`` order,
    so arrival in ``submitted_at`` order gives the same ids as one batch
    job. Accepted rows are appended to the ledger table ``out_dir/ledger`` and
    rejects with their reasons to ``out_dir/rejects``; the returned outcomes
    hold both. :func:`streamed_ledger` reads the ledger as it stands."""
    sink = BatchSink(spark, f"{out_dir.rstrip('/')}/outcomes")
    ledger, rejects = _submission_tables(spark, out_dir)
    # One row per batch: the largest id given out so far, committed after
    # the batch's outcomes, so a batch reads only the marker before it.
    marks = BatchSink(spark, f"{out_dir.rstrip('/')}/_high_water")
    start_id = max_id(entries)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reviewed = changes.review_submissions(batch, categories, accounts)
        earlier = marks.read_batch(HIGH_WATER_SCHEMA, batch_id - 1).agg(F.max("high_water")).first()[0]
        base = max(start_id, int(earlier)) if earlier is not None else start_id
        accepted = changes.accept_submissions(reviewed, base)
        outcomes = changes.submission_outcomes(reviewed, accepted)
        sink.write(outcomes, batch_id)
        stored = sink.read_batch(OUTCOME_SCHEMA, batch_id)
        ledger.write(stored.where(F.col("status") == "accepted").select(*ENTRIES.fieldNames()), batch_id)
        rejects.write(stored.where(F.col("status") == "rejected").select("seq", "reason"), batch_id)
        written = stored.agg(F.max("id")).first()[0]
        top = max(base, int(written)) if written is not None else base
        marks.write(spark.createDataFrame([(top,)], "high_water long"), batch_id)

    query = (read_stream(spark, source_dir, NEW_ENTRIES, files_per_batch).writeStream
             .option("checkpointLocation", checkpoint_dir).foreachBatch(handle))
    query = query.trigger(availableNow=True) if available_now else query
    running = query.start()
    if available_now:
        running.awaitTermination()
    return sink.read(OUTCOME_SCHEMA).drop("batch_id")


def _submission_tables(spark: SparkSession, out_dir: str) -> tuple[BatchSink, BatchSink]:
    return BatchSink(spark, f"{out_dir.rstrip('/')}/ledger"), BatchSink(spark, f"{out_dir.rstrip('/')}/rejects")


def streamed_ledger(spark: SparkSession, entries: DataFrame, out_dir: str) -> DataFrame:
    """The ledger at the start of the stream and all rows appended since."""
    added = _submission_tables(spark, out_dir)[0].read(ENTRIES)
    return entries.select(*ENTRIES.fieldNames()).unionByName(added)


OUTCOME_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("status", T.StringType()),
     T.StructField("reason", T.StringType())] + list(ENTRIES.fields)
    + [T.StructField("batch_id", T.LongType())])

HIGH_WATER_SCHEMA = T.StructType([T.StructField("high_water", T.LongType()),
                                  T.StructField("batch_id", T.LongType())])
