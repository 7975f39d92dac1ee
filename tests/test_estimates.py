"""Approximate answers against exact brute force, and the category model
against held-out entries."""

import datetime as dt
import math

import duckdb
import pytest

from ledgerlake.operators import learning
from ledgerlake.sources.tables import Tables
from tests.compare import data_dir


def test_forecast_beats_simple_guesses(spark):
    """Months the forecast has not seen, with each account's errors measured
    against its own average, as currencies differ."""
    t = Tables(spark, data_dir("sf0.1"))
    errors = {"forecast": [], "average": [], "last month": []}
    spent = {(r.user_id, r.month_start): float(r.spent)
             for r in learning.monthly_spent(t.entries, t.categories).collect()}
    for month in (3, 4, 5):
        last, target = dt.date(2026, month - 1, 1), dt.date(2026, month + 1, 1)
        for r in learning.forecast_spend(t.entries, t.categories, dt.date(2026, month, 15)).collect():
            actual, average = spent.get((r.user_id, target), 0.0), float(r.average_spent)
            if r.history_months >= 12 and average > 0:
                guesses = float(r.forecast_spent), average, spent.get((r.user_id, last), 0.0)
                for name, guess in zip(errors, guesses):
                    errors[name].append(abs(guess - actual) / average)
    means = {name: sum(e) / len(e) for name, e in errors.items()}
    assert means["forecast"] < min(means["average"], means["last month"])


def test_cluster_conf_scales_partitions():
    from ledgerlake.session import cluster_conf
    small = int(cluster_conf(8)["spark.sql.shuffle.partitions"])
    big = int(cluster_conf(4000, shuffle_bytes=100 << 40)["spark.sql.shuffle.partitions"])
    assert small == 200 and big == (100 << 40) // (128 << 20)
