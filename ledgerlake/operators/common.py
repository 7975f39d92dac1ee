"""Shared physical patterns: size-checked broadcasts, skew-safe ordered
prefixes (running sums and positions) and distributed id assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import TOTAL

# Largest table, by its stored size, that is shipped to every task.
BROADCAST_BYTES = 16 << 20


def bounded_broadcast(df: DataFrame, probe: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when the table that bounds it is small.

    The optimizer knows the file sizes of stored tables, so nothing is read or
    counted. Pass as ``probe`` the stored table that bounds a filtered or joined
    ``df``, whose own estimate would be far too high. Beyond
    :data:`BROADCAST_BYTES` the plain DataFrame is returned and joined by
    shuffle, unless adaptive execution finds it small at run time.
    """
    bound = df if probe is None else probe
    size = bound._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


# Ordered prefixes: a key with more rows than HEAVY_KEY_ROWS is cut into
# (day, id // PREFIX_BLOCK_ROWS) buckets, so no window partition holds more
# than PREFIX_BLOCK_ROWS of its rows.
HEAVY_KEY_ROWS = 1_000_000
PREFIX_BLOCK_ROWS = 65_536


def ordered_prefix(df: DataFrame, keys: list[str], *, value: str | None = None,
                   running: str | None = None, position: str | None = None,
                   date_col: str = "entry_date", id_col: str = "id",
                   heavy_rows: int = HEAVY_KEY_ROWS,
                   block_rows: int = PREFIX_BLOCK_ROWS) -> DataFrame:
    """Per ``keys``, in ``(date_col, id_col)`` order: the 1-based ``position``
    of each row and/or the ``running`` sum of ``value`` up to and including it.

    A single window over ``keys`` would put a whole account into one task.
    Keys with more than ``heavy_rows`` rows are found by a row count per
    key; by counting, at most ``rows / heavy_rows`` keys can be heavy
    (33,000 for 33 billion rows), so their list is broadcast. Ordinary keys
    use a plain window per key, which then holds at most ``heavy_rows``
    rows. Heavy keys are cut into buckets contiguous in (date, id) order -
    one per (day, block of ``block_rows`` ids) - each windowed on its own;
    bucket totals (an aggregation combined map-side) are prefix-summed over
    the key's days, then over the blocks of each day, and added back by a join. When no key is heavy,
    adaptive execution drops that branch at run time.
    """
    heavy = F.broadcast(
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > heavy_rows).select(*keys, F.lit(True).alias("_heavy")))
    block = F.expr(f"`{id_col}` div {int(block_rows)}").cast("long")
    order = Window.partitionBy(*keys).orderBy(date_col, id_col)
    light = df.join(heavy, keys, "left_anti")
    if position:
        light = light.withColumn(position, F.row_number().over(order))
    if running:
        light = light.withColumn(running, F.sum(value).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(TOTAL))
    hot = df.join(heavy, keys, "left_semi")
    hot = hot.select(*hot.columns, F.col(date_col).alias("_bd"), block.alias("_bb"))
    return light.unionByName(_bucketed(hot, keys, value=value, running=running, position=position,
                                       date_col=date_col, id_col=id_col))


def _bucketed(b: DataFrame, keys: list[str], *, value, running, position, date_col, id_col) -> DataFrame:
    """Two-level prefix over rows carrying bucket columns ``_bd``, ``_bb``."""
    bucket_keys = [*keys, "_bd", "_bb"]
    aggs, totals = [], []
    if position:
        aggs.append(F.count(F.lit(1)).alias("_b_rows"))
        totals.append("_b_rows")
    if running:
        aggs.append(F.sum(value).alias("_b_sum"))
        totals.append("_b_sum")
    buckets = b.groupBy(*bucket_keys).agg(*aggs)
    # Days first, then the blocks of each day: no window holds all buckets.
    days = buckets.groupBy(*keys, "_bd").agg(*[F.sum(c).alias(c) for c in totals])
    day_order = Window.partitionBy(*keys).orderBy("_bd").rowsBetween(Window.unboundedPreceding, -1)
    block_order = Window.partitionBy(*keys, "_bd").orderBy("_bb").rowsBetween(
        Window.unboundedPreceding, -1)
    days = days.select(*keys, "_bd", *[
        F.coalesce(F.sum(c).over(day_order), F.lit(0)).alias(c + "_day") for c in totals])
    openings = buckets.select(*bucket_keys, *[
        F.coalesce(F.sum(c).over(block_order), F.lit(0)).alias(c) for c in totals]).join(
        days, [*keys, "_bd"]).select(*bucket_keys, *[
            (F.col(c) + F.col(c + "_day")).alias(c + "_before") for c in totals])
    in_bucket = Window.partitionBy(*bucket_keys).orderBy(date_col, id_col)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = b
    if position:
        x = x.withColumn("_pos_in_b", F.row_number().over(in_bucket))
    if running:
        x = x.withColumn("_sum_in_b", F.sum(value).over(upto))
    out = x.join(openings, bucket_keys, "inner")
    if position:
        out = out.withColumn(position, (F.col("_b_rows_before") + F.col("_pos_in_b")).cast("int"))
    if running:
        out = out.withColumn(running, (F.col("_b_sum_before") + F.col("_sum_in_b")).cast(TOTAL))
    helpers = ["_bd", "_bb", "_pos_in_b", "_sum_in_b", "_b_rows_before", "_b_sum_before"]
    return out.drop(*[c for c in helpers if c in out.columns])


def balances_in_months(entries: DataFrame, wanted: Column, earlier: Column) -> DataFrame:
    """The ``wanted`` entries, whole months of accounts, with the ``running_balance``
    over the whole history and the 1-based ``position`` among an account's wanted ones,
    both in (entry_date, id) order.

    Only the wanted months are sorted, each day of an account on its own. The rest is
    summed: each sum counts from its date ``earlier`` on, which is null or a day of the
    same month."""
    kept = F.coalesce(wanted, F.lit(False))
    days = entries.groupBy("user_id", F.when(kept, F.col("entry_date")).otherwise(earlier).alias("_day")).agg(
        F.sum("amount").alias("_sum"), F.count(F.when(kept, 1)).alias("_rows"))
    before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    openings = days.select(F.col("user_id").alias("_user"), "_day", "_rows", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_sum", "_rows")]).where("_rows > 0")
    day = Window.partitionBy("user_id", "entry_date").orderBy("id")
    rows = entries.where(wanted).withColumns({
        "_sum": F.sum("amount").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_at": F.row_number().over(day)})
    return (rows.join(openings, (F.col("user_id") == F.col("_user")) & (F.col("entry_date") == F.col("_day")))
            .select(*entries.columns, (F.col("_sum_before") + F.col("_sum")).cast(TOTAL).alias("running_balance"),
                    (F.col("_rows_before") + F.col("_at")).cast("int").alias("position")))


def max_id(entries: DataFrame) -> int:
    """Largest ledger id, 0 for an empty ledger (one scalar to the driver)."""
    top = entries.agg(F.max("id").alias("h")).first()["h"]
    return int(top) if top is not None else 0


# Batches up to this many rows are numbered by one ordered window in a
# single task; larger ones are numbered partition by partition.
SINGLE_TASK_ROWS = 1_000_000


def assign_rising_ids(df: DataFrame, order_cols: list[str], base: int,
                      id_col: str = "id", single_task_rows: int = SINGLE_TASK_ROWS,
                      parts: int | None = None) -> DataFrame:
    """Give rows ids ``base + 1, base + 2, ...`` in ``order_cols`` order.

    ``order_cols`` must identify a row. A batch proven (by a bounded count)
    to hold at most ``single_task_rows`` rows is numbered by one ordered
    window. A larger one is range-partitioned on the order into ``parts``
    (default: one per ``single_task_rows`` rows), sorted within
    each partition, numbered locally, and shifted by the row counts of the
    partitions before them; the partitioned rows are checkpointed first so
    that partition numbers cannot change between counting and numbering.
    Either way the ids do not depend on how the input was split.
    """
    if df.limit(single_task_rows + 1).count() <= single_task_rows:
        order = Window.orderBy(*order_cols)  # at most single_task_rows rows
        return df.withColumn(id_col, F.lit(base).cast("long") + F.row_number().over(order))
    ensure_checkpoint_dir(df.sparkSession)
    if parts is None:
        parts = -(-df.count() // max(single_task_rows, 1))
    ranged = (df.repartitionByRange(parts, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")  # one row per partition
                  .withColumn(id_col, F.lit(base).cast("long") + F.col("_offset") + F.col("_local") + 1)
                  .drop("_part", "_local", "_offset"))
