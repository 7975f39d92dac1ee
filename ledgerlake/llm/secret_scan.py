"""Find credentials in texts, also those that only their neighbours give away.

Three kinds of text are always reported: a value assigned to a name such as
``password``, an access key that starts with ``AKIA``, and a long run of hex
digits. Other random-looking tokens are too common to report alone. A credential
usually has several parts, though: an identifier, a secret and an endpoint. A
weak candidate for one part is reported when a matching other part stands near
it in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerlake.llm.common import broadcast_if_small, content_key, read_table, stored

SCOPE = 500  # characters between parts of one credential at most

# (kind, role, weak, pattern, group whose length counts, least length), in the
# order in which spans with one start are listed.
KINDS = [
    ("assign", "secret", False,
     r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "identifier", False, r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", "secret", False, r"[0-9a-f]{32,}", 0, 32),
    # Digits and capitals mixed, as in account and key ids.
    ("identifier", "identifier", True,
     r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{16,}(?![A-Za-z0-9])", 0, 16),
    # Digits, capitals and small letters mixed, as in base64 text.
    ("secret", "secret", True,
     r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
     r"[A-Za-z0-9+/_-]{32,}(?![A-Za-z0-9+/_-])", 0, 32),
    ("endpoint", "endpoint", True, r"""(?<![A-Za-z0-9])[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", 0, 8),
]
BASE = [kind for kind, _, weak, *_ in KINDS if not weak]
# A text without any of these has no secret and no identifier.
ANY_PART = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]|"""
            r"[A-Z0-9]{16}|[A-Za-z0-9+/_-]{32}")
# Roles that make a weak candidate of each role credible.
COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}


def _matches(text: Column, order: int) -> Column:
    """For each match of a kind: the characters between it and the match before,
    its own length, and whether it counts."""
    *_, pattern, group, least = KINDS[order]
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    return F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("all"), counted.alias("part")),
                       lambda m, at: F.struct(F.lit(order).alias("kind"), at.alias("at"),
                                              F.length(m["gap"]).alias("gap"), F.length(m["all"]).alias("n"),
                                              (F.length(m["part"]) >= least).alias("counts")))


def find_parts(documents: DataFrame) -> DataFrame:
    """Every candidate in ``documents(doc_id, text)``: ``doc_id``, ``text_key``,
    ``kind`` (its place in ``KINDS``), ``start`` and ``end`` (characters, end
    exclusive). Rows with equal id and text count once."""
    suspects = documents.where(F.col("text").rlike(ANY_PART)).select(
        "doc_id", content_key(F.col("text")).alias("text_key"), "text")
    found = F.flatten(F.array(*(_matches(F.col("text"), k) for k in range(len(KINDS)))))
    before = (Window.partitionBy("doc_id", "text_key", "kind").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (suspects.select("doc_id", "text_key", F.explode(found).alias("m"))
            .select("doc_id", "text_key", "m.*").where("n is not null").distinct()
            .withColumn("end", F.sum(F.col("gap") + F.col("n")).over(before))
            .where("counts").select("doc_id", "text_key", "kind", (F.col("end") - F.col("n")).alias("start"), "end"))


def link_parts(parts: DataFrame) -> DataFrame:
    """The parts to report: all of the base kinds, and the weak ones that have a
    complement within ``SCOPE`` characters and do not overlap a base span.

    Texts are cut into cells of ``SCOPE`` characters, and parts are joined where
    they reach the same cell, so no part meets more than its neighbourhood."""
    role = F.element_at(F.array(*(F.lit(k[1]) for k in KINDS)), F.col("kind") + 1)
    key = ["doc_id", "text_key"]
    base = parts.where(F.col("kind") < len(BASE))
    weak = parts.where(F.col("kind") >= len(BASE))

    def cells(rows: DataFrame, reach: int) -> DataFrame:
        first, last = (F.floor((F.col("start") - reach) / SCOPE), F.floor((F.col("end") + reach) / SCOPE))
        return rows.withColumn("cell", F.explode(F.sequence(first, last)))

    def beside(rows: DataFrame) -> DataFrame:
        return cells(rows, 0).select(*(F.col(c).alias(f"other_{c}") for c in (*key, "cell", "start", "end")),
                                     role.alias("other_role"))

    def near(gap: int) -> Column:
        same = (F.col("doc_id").eqNullSafe(F.col("other_doc_id"))
                & (F.col("text_key") == F.col("other_text_key")) & (F.col("cell") == F.col("other_cell")))
        return same & (F.greatest("start", "other_start") - F.least("end", "other_end") <= gap)

    needs = F.create_map(*(F.lit(x) for pair in COMPLEMENTS.items() for x in (pair[0], ",".join(pair[1]))))
    fits = F.array_contains(F.split(F.element_at(needs, role), ","), F.col("other_role"))
    linked = cells(weak, SCOPE).join(beside(parts), near(SCOPE) & fits, "left_semi").drop("cell").distinct()
    known = (cells(linked, 0).join(beside(base), near(-1), "left_semi")
             .select(*(F.col(c).alias(f"known_{c}") for c in parts.columns)).distinct())
    same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in parts.columns]
    return base.unionAll(linked.join(known, same, "left_anti"))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per text with something to report: ``secret_id``, ``secret_key``
    (the hash of its text) and ``spans``, an array of (start, kind, end) in
    order."""
    parts = stored(find_parts(documents))
    return (link_parts(parts).groupBy(F.col("doc_id").alias("secret_id"), F.col("text_key").alias("secret_key"))
            .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each base kind and all reported spans for every document. A
    null text is empty."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = broadcast_if_small(stored(scan_secrets(documents)), 100_000)
    rows = documents.select("doc_id", content_key(F.col("text")).alias("text_key")).join(
        found, (F.col("text_key") == F.col("secret_key")) & F.col("doc_id").eqNullSafe(F.col("secret_id")), "left")
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = spans.getField("kind")
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(BASE)]
    base = F.filter(spans, lambda s: s["kind"] < len(BASE))
    return rows.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                       listed(spans).alias("spans"))
