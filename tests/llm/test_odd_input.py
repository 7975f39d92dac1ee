"""Every operator over odd rows and over no rows at all."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (decontamination, licenses, mixing, quality_rules, secret_scan, sharding, simhash,
                            toxicity, url_filters)
from tests.llm.texts import SCHEMA, odd_rows

LABELS = "doc_id long, quality int, toxic int"


def _labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 0, 1), (4, 0, 1)], LABELS)


def _items(spark):
    return spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog near the"), (2, None), (3, "")],
                                 "item_id long, text string")


# Operators that return each row once.
WHOLE = {
    "quality": lambda s, d: quality_rules.judge_quality(d, quality_rules.fit_quality_trees(d, _labels(s))),
    "near duplicates": lambda s, d: simhash.near_duplicate_groups(d),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, toxicity.fit_toxicity_model(d, _labels(s))),
    "licenses": lambda s, d: licenses.scan_licenses(d),
    "mix": lambda s, d: mixing.mix_sources(d.withColumn("size", F.lit(3).cast("long"))),
    "shards": lambda s, d: sharding.shuffle_into_shards(d),
    "urls": lambda s, d: url_filters.judge_urls(d.withColumnRenamed("text", "url")),
}

# Pipeline steps, which return the columns they got.
STEPS = {
    "quality": lambda s, d: quality_rules.keep_good_documents(d, _labels(s)),
    "near duplicates": lambda s, d: simhash.keep_one_per_group(d),
    "leaks": lambda s, d: decontamination.drop_leaking_documents(d, _items(s)),
    "mix": lambda s, d: mixing.mix_documents(d),
    "shards": lambda s, d: sharding.shard_documents(d),
}


@pytest.mark.parametrize("name", WHOLE)
def test_each_row_comes_back_once(spark, name):
    rows = spark.createDataFrame(odd_rows(), SCHEMA)
    assert WHOLE[name](spark, rows).count() == rows.count()
    assert WHOLE[name](spark, rows.limit(0)).count() == 0


@pytest.mark.parametrize("name", STEPS)
def test_steps_keep_columns(spark, name):
    rows = spark.createDataFrame(odd_rows(), SCHEMA)
    out = STEPS[name](spark, rows)
    assert [c for c in out.columns if c not in ("shard", "slot")] == [c for c in rows.columns if c != "shard"]
    assert {r["row"] for r in out.collect()} <= {"own"}
    assert STEPS[name](spark, rows.limit(0)).count() == 0


def test_secrets_in_odd_rows(spark):
    rows = spark.createDataFrame(odd_rows(), SCHEMA)
    assert secret_scan.scan_secrets(rows).count() == 0
    assert secret_scan.scan_secrets(rows.limit(0)).count() == 0


def test_one_row_stays_of_repeated_documents(spark):
    kept = simhash.keep_one_per_group(spark.createDataFrame(odd_rows(), SCHEMA)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 6, 7] or sorted(r.doc_id for r in kept) == [1, 3, 6, 7, 8]
