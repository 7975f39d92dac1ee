"""Count the tokens of each document in flat token files.

Such a file holds nothing but token ids of a fixed width, little-endian, with an
end-of-document id after each document and no index. The files are cut into
blocks; numpy finds the end ids inside each block on its own. A running scan over
the blocks of a file then tells each block where the document that it begins in
had started, so documents that cross blocks are counted whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

BLOCK_TOKENS = 1 << 19
TASK_BYTES = 64 << 20  # read by one task, about


def _read_range(path: str, start: int, size: int) -> bytes:
    """A byte range of a file that every machine can reach."""
    if path.startswith("file:"):
        file = open("/" + path.removeprefix("file:").lstrip("/"), "rb")
    else:
        system, name = FileSystem.from_uri(path)
        file = system.open_input_file(name)
    with file:
        file.seek(start)
        return file.read(size)


def count_document_tokens(files: DataFrame, end_id: int, token_bytes: int = 2,
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path``, ``doc_no`` (from 0 in its file), ``first_token`` and
    ``n_tokens`` for every document in ``files(path, length)``, of which each task
    reads only its blocks, or in ``files(path, content)``.

    An end id right after another, or at the file's start, ends an empty
    document. Tokens after the last end id are a document too; if there are
    none, there is no such document. Bytes after the last whole token are
    ignored. An empty or null file has no documents.
    """
    width = block_tokens * token_bytes
    held = "content" in files.columns
    whole = F.floor((F.length("content") if held else F.col("length")) / token_bytes) * token_bytes
    cuts = F.when(whole > 0, F.sequence(F.lit(0), F.floor((whole - 1) / width).cast("int")))
    start = F.col("block").cast("long") * width
    blocks = (files.select("*", whole.alias("whole"), F.explode(cuts).alias("block"))
              .withColumns({"start": start, "bytes": F.least(F.lit(width), F.col("whole") - start).cast("int")}))

    def ends(data: bytes) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(data, f"<u{token_bytes}") == end_id).astype(np.int32)

    @F.pandas_udf("array<int>")
    def held_ends(data: pd.Series) -> pd.Series:
        return data.map(ends)

    @F.pandas_udf("array<int>")
    def read_ends(path: pd.Series, start: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([ends(_read_range(*block)) for block in zip(path, start, size)], dtype=object)

    if held:
        found = held_ends(F.substring("content", (F.col("start") + 1).cast("int"), F.col("bytes")))
    else:
        total = files.agg(F.sum("length")).first()[0] or 0
        blocks = blocks.select("path", "block", "start", "bytes").repartition(
            max(files.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES)))
        found = read_ends("path", "start", "bytes")
    tokens = (F.col("bytes") / token_bytes).cast("int").alias("tokens")
    found = stored(blocks.select("path", "block", tokens, found.alias("ends")))
    base = F.col("block").cast("long") * block_tokens
    # The scan passes one short row per block; the end ids stay where they were found.
    marks = found.select("path", "block", F.size("ends").alias("n"),
                         F.when(F.size("ends") > 0, base + F.element_at("ends", -1)).alias("last_end"))
    order = Window.partitionBy("path").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = marks.select(
        "path", "block", F.lead("block").over(order).isNull().alias("is_last"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("docs_before"),
        (F.coalesce(F.last("last_end", ignorenulls=True).over(earlier), F.lit(-1)) + 1).alias("open_since"))
    # A shuffle by both spreads a file over all tasks; sending the end ids to the scan's rows would not.
    stitched = found.join(scanned.hint("shuffle_hash"), ["path", "block"])
    # The last block closes what is still open at the end of the file.
    final = F.when(F.col("is_last"), F.array("tokens")).otherwise(F.array().cast("array<int>"))
    closed = stitched.select("path", base.alias("base"), "docs_before", "open_since", F.size("ends").alias("n_ends"),
                             F.concat("ends", final).alias("ends"))
    spans = F.transform("ends", lambda end, k: F.struct(
        F.when(k == 0, F.col("open_since")).otherwise(F.col("base") + F.get("ends", k - 1) + 1).alias("first_token"),
        (F.col("base") + end).alias("end"), (F.col("docs_before") + k).alias("doc_no"),
        (k == F.col("n_ends")).alias("unended")))
    return (closed.select("path", F.explode(spans).alias("s")).select("path", "s.*")
            .where(~F.col("unended") | (F.col("end") > F.col("first_token")))
            .select("path", "doc_no", "first_token", (F.col("end") - F.col("first_token")).alias("n_tokens")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The token files of a folder, of any length, for ``count_document_tokens``.
    Their folder must be one that all machines share."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")
