"""Trie of the beginnings that conversations share, with totals for each subtree.

A node is a distinct sequence of first turns. It is known by a hash of that sequence,
which grows from turn to turn. Totals go from the leaves to the root by time-forward
processing: the nodes are sorted by depth, deepest first, and each waits in a
priority queue until its parent comes up, which then takes over its totals. The queue
writes to the disk what does not fit.

The trie is cut into subtrees that are worked on at the same time. Nodes that more
than a set share of all conversations pass through stay above the cut, so a popular
beginning does not make one subtree large. They are few and come last, with the
totals of the subtrees' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

ROOT = ""
CUT_SHARES = 500  # a node stays above the cut if more than 1 in so many conversations pass it
QUEUE_ITEMS = 200_000  # held in memory by a task
OUT_ROWS = 20_000
NODE_FIELDS = ["depth", "node", "parent", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_SCHEMA = ("depth long, node string, parent string, conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, parent_conv_id long")


class SpillingQueue:
    """A priority queue of tuples. When it holds ``limit`` of them, it writes them in
    order to a temporary file and keeps only the first one that is not taken yet."""

    def __init__(self, limit: int = QUEUE_ITEMS):
        self.limit, self.heap, self.files = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, (item, -1))
        if len(self.heap) > self.limit + len(self.files):
            self._spill()

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        for item, source in sorted(self.heap):
            if source < 0:
                pickle.dump(item, file)
        file.seek(0)
        self.heap = [entry for entry in self.heap if entry[1] >= 0]
        heapq.heapify(self.heap)
        self.files.append(file)
        self._refill(len(self.files) - 1)

    def _refill(self, source: int) -> None:
        try:
            heapq.heappush(self.heap, (pickle.load(self.files[source]), source))
        except EOFError:
            self.files[source].close()

    def first(self) -> tuple | None:
        return self.heap[0][0] if self.heap else None

    def pop(self) -> tuple:
        item, source = heapq.heappop(self.heap)
        if source >= 0:
            self._refill(source)
        return item


def pass_totals(nodes: Iterable[tuple], queue: SpillingQueue) -> Iterator[tuple]:
    """Nodes with the totals of their subtrees and the ``conv_id`` of their parent,
    which is None where the parent is not among them. ``nodes`` have the fields
    ``NODE_FIELDS`` and come deepest first, then by ``node``."""
    for depth, node, parent, conv_id, n_convs, n_children, n_leaves, saved in nodes:
        while (head := queue.first()) is not None and head[:2] <= (-depth, node):
            key_depth, key, child = queue.pop()
            if (key_depth, key) != (-depth, node):
                yield *child, None
                continue
            n_children, n_leaves, saved = n_children + 1, n_leaves + child[6], saved + child[7]
            yield *child, conv_id
        n_leaves = n_leaves if n_children else 1
        queue.push((1 - depth, parent, (depth, node, parent, conv_id, n_convs, n_children, n_leaves, saved)))
    while queue.first() is not None:
        yield *queue.pop()[2], None


def _totals(nodes: DataFrame) -> DataFrame:
    """:func:`pass_totals` within each partition of ``nodes``."""
    columns = [*NODE_FIELDS, "parent_conv_id"]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out = []
        for row in pass_totals(rows, SpillingQueue()):
            out.append(row)
            if len(out) == OUT_ROWS:
                yield pd.DataFrame(out, columns=columns).astype({"parent_conv_id": "Int64"})
                out = []
        yield pd.DataFrame(out, columns=columns).astype({"parent_conv_id": "Int64"})

    return nodes.select(NODE_FIELDS).sortWithinPartitions(F.desc("depth"), "node").mapInPandas(work, NODE_SCHEMA)


def _paths(turns: DataFrame) -> DataFrame:
    """For each turn the node it leads to. Turns stand in order of ``turn``, null
    first; equal ones by role, then by the first 64 characters, then by a hash."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), F.length(text).alias("chars"),
        F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), role, text).alias("two"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "start", "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def upto(column: str) -> Column:
        return F.hex(F.bit_xor(F.xxhash64("depth", column)).over(so_far))

    placed = slim.withColumn("depth", F.row_number().over(order).cast("long")).withColumn(
        "node", F.concat_ws("-", upto("one"), upto("two")))
    return placed.select("conv_id", "depth", "node", "chars", F.lag("node", 1, ROOT).over(order).alias("parent"),
                         F.lead("node").over(order).isNull().alias("last"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a hash of the ids of the conversations that end at a node,
    in rising order with commas between. They pass through a task one by one."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, digest, out = None, None, []
        for batch in batches:
            for node, conv_id in zip(batch["node"], batch["conv_id"]):
                if node != at:
                    if digest:
                        out.append((at, digest.hexdigest()))
                    at, digest = node, hashlib.sha256(str(conv_id).encode())
                else:
                    digest.update(f",{conv_id}".encode())
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
            out = []
        if digest:
            yield pd.DataFrame([(at, digest.hexdigest())], columns=["node", "ends_sha256"])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInPandas(work, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cut_shares: int = CUT_SHARES) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are
    empty, and rows without a ``conv_id`` are left out. ``conversations(conv_id)`` names
    those that may have no turn; they belong to the root only. Without conversations
    there is no node.

    A node is named by its smallest ``conv_id`` and its ``depth``. ``n_convs`` is how many
    conversations begin so. ``n_children``, ``n_leaves`` and ``saved_tokens`` describe the
    subtree below it, itself included: what is saved is the text, in characters, that
    all but the first of its conversations need not be read for again.
    ``ends_sha256`` is a hash of the ids of those that have no further turn.
    """
    paths = stored(_paths(turns))
    every = paths.select("conv_id")
    if conversations is not None:
        every = every.unionAll(conversations.select("conv_id").where("conv_id is not null"))
    every = stored(every.distinct())
    crowd = every.count() // cut_shares
    top = Window.partitionBy("conv_id").orderBy("depth")
    # At most cut_shares nodes of each depth, and no deeper than that many conversations go.
    crowded = F.broadcast(stored(paths.groupBy("node").count().where(F.col("count") > crowd)
                                 .select("node", F.lit(True).alias("above"))))
    cut = paths.join(crowded, "node", "left").withColumn(
        "subtree", F.first(F.when(F.col("above").isNull(), F.col("node")), ignorenulls=True).over(top))
    saved = (F.count("*") - 1) * F.first("chars")
    nodes = stored(cut.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("subtree").alias("subtree"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.lit(0).cast("long").alias("n_children"),
        F.lit(0).cast("long").alias("n_leaves"), saved.cast("long").alias("saved_tokens")))

    below = stored(_totals(nodes.where("subtree is not null").repartition("subtree")))
    handed = below.where("parent_conv_id is null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("more"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), "conv_id", "n_convs",
        *[F.lit(0).cast("long").alias(c) for c in NODE_FIELDS[5:]])
    above = nodes.where("subtree is null").select(NODE_FIELDS).unionAll(root).join(handed, "node", "left").select(
        *NODE_FIELDS[:5], *[F.coalesce(new, F.lit(0)).alias(c) for c, new in zip(NODE_FIELDS[5:7], ("more", "leaves"))],
        (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"))
    above = stored(_totals(above.coalesce(1)))
    names = F.broadcast(above.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id")))
    whole = below.join(names, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above_id")).drop("above_id").unionByName(above)

    silent = every.join(paths.where("last").select("conv_id"), "conv_id", "left_anti")
    ends = _id_digests(paths.where("last").select("node", "conv_id").unionByName(silent.withColumn("node", F.lit(ROOT))))
    return whole.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
