"""Models learned from the ledger, trained and applied as Spark jobs.

* Category suggestion: the category most often used for the same item text
  (by the same account first, then by anyone), then a naive Bayes vote of
  the item's words, then the most frequent category.
* Spending forecast: an exponentially weighted average of an account's
  past monthly spending, gaps counted as zero.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.months import parse_month
from ledgerlake.functions.text import strip_unicode_space
from ledgerlake.operators.ledger import enrich, owned
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import TOTAL


def item_key(col="item") -> F.Column:
    """Item text with case, outer whitespace and repeated inner spaces
    ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(strip_unicode_space(c)), r"\s+", " ")


def _top_label(counts: DataFrame, keys: list[str], label: str, out: str) -> DataFrame:
    """Most frequent label per key (ties to the smaller label). The window
    holds at most one row per label of a key."""
    order = Window.partitionBy(*keys).orderBy(F.desc("_n"), label)
    return (counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select(*keys, F.col(label).alias(out)))


def suggest_categories(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predicted ``category_id`` for each ``test`` row (``id``, ``user_id``,
    ``item``) learned from ``train`` rows (``user_id``, ``item``,
    ``category_id``). Every prediction is a label seen in training.

    Training reads the entries once: every statistic (per-account and
    global item votes, label priors, word counts) is derived from one table
    of (account, item text, label) counts, which is much smaller than the
    ledger because item texts repeat."""
    counts = (train.where(F.col("category_id").isNotNull())
              .groupBy("user_id", item_key().alias("_key"), "category_id")
              .agg(F.count(F.lit(1)).alias("_n")))
    ensure_checkpoint_dir(train.sparkSession)
    counts = counts.checkpoint()
    by_user = _top_label(counts, ["user_id", "_key"], "category_id", "_by_user")
    item_counts = counts.groupBy("_key", "category_id").agg(F.sum("_n").alias("_n"))
    by_item = _top_label(item_counts, ["_key"], "category_id", "_by_item")
    priors = item_counts.groupBy("category_id").agg(F.sum("_n").alias("_n"))
    word_counts = (item_counts.select("category_id", "_n",
                                      F.explode(F.split("_key", " ")).alias("_word"))
                   .where(F.col("_word") != "")
                   .groupBy("_word", "category_id").agg(F.sum("_n").alias("_wc")))
    cat_words = word_counts.groupBy("category_id").agg(F.sum("_wc").alias("_nc"))
    # To the driver go the label counts (one row per category) and the
    # vocabulary size: the priors, the training size and the most frequent
    # label, which is the last-resort prediction.
    label_counts = sorted(((-r["_n"], r["category_id"]) for r in priors.collect()))
    if not label_counts:
        return test.select("id", F.lit(None).cast("long").alias("predicted_category_id"))
    top = {"category_id": label_counts[0][1]}
    total = -sum(n for n, _ in label_counts)
    vocab = word_counts.select("_word").distinct().count()
    cat_stats = priors.join(cat_words, "category_id", "left").select(
        "category_id", F.log(F.col("_n") / F.lit(total)).alias("_prior"),
        F.log(F.coalesce("_nc", F.lit(0)) + F.lit(vocab)).alias("_denom"))

    te = test.select("id", "user_id", item_key().alias("_key"))
    # Word votes only matter for item texts never seen in training.
    unseen = te.join(by_item.select("_key"), "_key", "left_anti")
    te_words = (unseen.select("id", F.explode(F.array_distinct(F.split("_key", " "))).alias("_word"))
                .where(F.col("_word") != ""))
    known = te_words.join(word_counts, "_word")
    n_known = known.groupBy("id").agg(F.countDistinct("_word").alias("_t"))
    votes = known.groupBy("id", "category_id").agg(F.sum(F.log(F.col("_wc") + 1)).alias("_hits"))
    scored = (votes.join(n_known, "id").join(F.broadcast(cat_stats), "category_id")
              .select("id", "category_id",
                      (F.col("_prior") + F.col("_hits") - F.col("_t") * F.col("_denom")).alias("_s")))
    order = Window.partitionBy("id").orderBy(F.desc("_s"), "category_id")
    bayes = (scored.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
             .select("id", F.col("category_id").alias("_by_words")))

    out = (te.join(by_user, ["user_id", "_key"], "left")
             .join(by_item, "_key", "left")
             .join(bayes, "id", "left"))
    return out.select("id", F.coalesce("_by_user", "_by_item", "_by_words",
                                       F.lit(top["category_id"])).alias("predicted_category_id"))


def monthly_spent(entries: DataFrame, categories: DataFrame) -> DataFrame:
    rows = enrich(owned(entries), categories)
    return rows.groupBy("user_id", F.trunc("entry_date", "month").alias("month_start")).agg(
        (-F.coalesce(F.sum(F.when(~F.col("is_income"), F.col("amount"))), F.lit(0)))
        .alias("spent"))


def forecast_spend(entries: DataFrame, categories: DataFrame, as_of: dt.date,
                   half_life_months: float = 3.0) -> DataFrame:
    """Forecast of next month's spending per account.

    History is every complete month before the month holding ``as_of``,
    from the account's first month on; months without entries count as 0.
    Weights halve every ``half_life_months``."""
    current, _ = parse_month(as_of.strftime("%Y-%m"))
    nxt = (current.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    monthly = monthly_spent(entries.where(F.col("entry_date") < F.lit(current)), categories)
    firsts = monthly.groupBy("user_id").agg(F.min("month_start").alias("_first"))
    span = firsts.select("user_id", F.explode(F.sequence(
        F.col("_first"), F.add_months(F.lit(current), -1), F.expr("interval 1 month"))).alias("month_start"))
    filled = span.join(monthly, ["user_id", "month_start"], "left").withColumn(
        "spent", F.coalesce("spent", F.lit(0)))
    age = F.months_between(F.lit(current), F.col("month_start")).cast("double")
    weight = F.exp(-F.lit(math.log(2) / half_life_months) * (age - 1))
    agg = filled.groupBy("user_id").agg(
        (F.sum(F.col("spent").cast("double") * weight) / F.sum(weight)).alias("_f"),
        F.count(F.lit(1)).alias("history_months"),
        F.avg(F.col("spent").cast("double")).alias("_mean"))
    return agg.select(
        "user_id", F.lit(nxt.strftime("%Y-%m")).alias("forecast_month"),
        F.round(F.col("_f"), 2).cast(TOTAL).alias("forecast_spent"),
        F.round(F.col("_mean"), 2).cast(TOTAL).alias("average_spent"),
        "history_months")
