"""Find benchmark passages inside training documents.

A passage counts as leaked when ten consecutive words of a benchmark item stand
in a document, ignoring case and punctuation. Items with fewer words must occur
whole.

The search is by winnowing. Each text is read as overlapping grams of five
words, and of every six consecutive grams the one with the smallest hash is
kept. Ten shared words contain six shared grams, so both texts keep the same
smallest one, and a join on the kept hashes misses no leak. Each hit is then
extended word by word on both sides to see whether ten words really agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import (broadcast_if_small, content_key, let, lower_ascii, read_table,
                                   stored)

# Letters, digits and everything outside ASCII.
TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 10
GRAM = 5
REACH = SPAN - GRAM  # words that a hit can need on either side


def _token_hashes(text: Column) -> Column:
    tokens = F.regexp_extract_all(lower_ascii(text), F.lit(TOKEN), F.lit(0))
    return F.coalesce(F.transform(tokens, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _sliding(values: Column, width: int, combine) -> Column:
    """``combine`` of every ``width`` consecutive entries; empty if there are
    fewer."""
    starts = F.when(F.size(values) >= width, F.sequence(F.lit(0), F.size(values) - width))
    found = F.transform(starts, lambda i: combine(*(F.get(values, i + k) for k in range(width))))
    return F.coalesce(found, F.array().cast("array<bigint>"))


def _grams(tokens: Column) -> Column:
    return _sliding(tokens, GRAM, F.xxhash64)


def _whole(tokens: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` tokens, apart from those of grams."""
    return _sliding(tokens, width, lambda *run: F.xxhash64(F.lit(f"whole {width}"), *run))


def _winnowed(tokens: Column) -> Column:
    kept = let(_grams(tokens), lambda g: _sliding(g, REACH + 1, F.least))
    return F.array_distinct(kept)


def _around(tokens: Column, at: Column) -> Column:
    """The gram at ``at`` with ``REACH`` tokens before and after it; null beyond
    the text."""
    near = [F.when(at + k >= 0, F.get(tokens, at + k)) for k in range(-REACH, GRAM + REACH)]
    return F.array(*near)


def _agreeing(mine: Column, theirs: Column, places: list[int]) -> Column:
    """How many of ``places``, taken in turn, agree before the first that does
    not."""
    count = F.lit(len(places))
    for n, k in reversed(list(enumerate(places))):
        same = F.coalesce(F.get(mine, F.lit(k)) == F.get(theirs, F.lit(k)), F.lit(False))
        count = F.when(~same, n).otherwise(count)
    return count


def _benchmark_prints(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """(print, item_id, around) for all items, and the lengths of short ones.
    ``around`` is null for an item that must occur whole."""
    items = stored(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                                    _token_hashes(F.col("text")).alias("tokens"))
                   .where(F.size("tokens") > 0).distinct())
    short = F.size("tokens") < SPAN
    widths = sorted(r[0] for r in items.where(short).select(F.size("tokens")).distinct().collect())
    tokens = F.col("tokens")
    placed = let(_grams(tokens), lambda g: let(_winnowed(tokens), lambda kept: F.filter(
        F.transform(g, lambda value, at: F.struct(value.alias("print"), _around(tokens, at).alias("around"))),
        lambda p: F.array_contains(kept, p["print"]))))
    prints = (items.where(~short).select("item_id", F.explode(placed).alias("p"))
              .select("p.print", "item_id", "p.around"))
    for width in widths:
        whole = F.get(_whole(tokens, width), 0)
        prints = prints.unionAll(items.where(F.size("tokens") == width)
                                 .select(whole.alias("print"), "item_id", F.lit(None).alias("around")))
    return stored(prints.distinct()), widths


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaks of ``benchmark(item_id, text)`` into ``documents(doc_id, text)``.

    Returns two tables keyed by ``doc_id`` and ``text_key`` (a hash of the
    text). The first has ``n_words`` and ``copies`` (equal rows) for every
    document; null and empty texts have no words. The second has a row for each
    leaking passage: ``item_id`` and the document's words ``first`` to before
    ``end``. Items without words match nothing; a null ``item_id`` counts as an
    empty one.
    """
    prints, widths = _benchmark_prints(benchmark)
    wanted = broadcast_if_small(stored(prints.select("print", F.lit(True).alias("known")).distinct()))
    keyed = documents.select("doc_id", content_key(F.col("text")).alias("text_key"), "text")
    tokens = F.col("tokens")
    own = keyed.select("doc_id", "text_key", _token_hashes(F.col("text")).alias("tokens"))
    searched = reduce(F.concat, [_winnowed(tokens), *(F.array_distinct(_whole(tokens, w)) for w in widths)])
    # Every row of a document meets here; partial sums leave one per document.
    seen = stored(own.select("doc_id", "text_key", F.size("tokens").cast("long").alias("n_words"),
                             F.posexplode_outer(searched).alias("at", "print"))
                  .join(wanted, "print", "left").groupBy("doc_id", "text_key", "n_words")
                  .agg(F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("copies"),
                       F.coalesce(F.max("known"), F.lit(False)).alias("suspect")))

    suspects = broadcast_if_small(stored(seen.where("suspect").select(
        F.col("doc_id").alias("suspect_id"), F.col("text_key").alias("suspect_key"))))
    again = keyed.join(suspects, (F.col("text_key") == F.col("suspect_key"))
                       & F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
    again = again.select("doc_id", "text_key", _token_hashes(F.col("text")).alias("tokens"))
    places = F.transform(_grams(tokens), lambda g, at: F.struct(
        at.alias("at"), F.lit(0).alias("width"), g.alias("print"), _around(tokens, at).alias("mine")))
    for width in widths:
        places = F.concat(places, F.transform(_whole(tokens, width), lambda g, at: F.struct(
            at.alias("at"), F.lit(width).alias("width"), g.alias("print"),
            F.lit(None).cast("array<bigint>").alias("mine"))))
    if_few = F.broadcast if prints.count() <= 100_000 else (lambda rows: rows)
    hits = (again.select("doc_id", "text_key", F.explode(places).alias("place"))
            .select("doc_id", "text_key", "place.*").join(if_few(prints), "print"))
    before = _agreeing(F.col("mine"), F.col("around"), list(range(REACH - 1, -1, -1)))
    inside = _agreeing(F.col("mine"), F.col("around"), list(range(REACH, REACH + GRAM)))
    after = _agreeing(F.col("mine"), F.col("around"), list(range(REACH + GRAM, REACH + SPAN)))
    leaks = (hits.withColumns({"before": before, "inside": inside, "after": after})
             .where((F.col("width") > 0) | ((F.col("inside") == GRAM)
                                            & (F.col("before") + F.col("after") >= REACH)))
             .select("doc_id", "text_key", "item_id",
                     F.when(F.col("width") > 0, F.col("at")).otherwise(F.col("at") - F.col("before")).alias("first"),
                     F.when(F.col("width") > 0, F.col("at") + F.col("width"))
                     .otherwise(F.col("at") + GRAM + F.col("after")).alias("end")))
    return seen.select("doc_id", "text_key", "n_words", "copies"), leaks


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    leaks = find_leaks(documents.select("doc_id", "text"), benchmark)[1]
    leaking = broadcast_if_small(stored(leaks.select(F.col("doc_id").alias("leak_id"),
                                                     F.col("text_key").alias("leak_key")).distinct()))
    rows = documents.select(F.struct("*").alias("row"), content_key(F.col("text")).alias("text_key"))
    return rows.join(leaking, (F.col("text_key") == F.col("leak_key"))
                     & F.col("row.doc_id").eqNullSafe(F.col("leak_id")), "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in leaked passages, and
    which benchmark items they come from."""
    seen, leaks = find_leaks(read_table(spark, tables_dir, "documents"),
                             read_table(spark, tables_dir, "benchmark"))
    earlier = (Window.partitionBy("doc_id", "text_key").orderBy("first", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    added = F.col("end") - F.greatest(F.col("first"), F.coalesce(F.max("end").over(earlier), F.lit(0)))
    found = (leaks.withColumn("added", F.greatest(added, F.lit(0)))
             .groupBy(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key"))
             .agg(F.sum("added").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    rows = seen.join(found, (F.col("text_key") == F.col("leak_key"))
                     & F.col("doc_id").eqNullSafe(F.col("leak_id")), "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (rows.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"))
            .withColumn("contaminated", F.col("n_hit") > 0).drop("copy"))
