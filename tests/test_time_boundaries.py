"""UTC month and day boundaries (rows made up for tests)."""

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import changes, reports
from ledgerlake.sources.tables import ENTRIES, NEW_ENTRIES
from tests.golden import frames

UTC = dt.timezone.utc


def test_late_entries_start_at_utc_midnight(spark):
    day = dt.date(2024, 1, 15)
    rows = [
        (1, "a", "x", day, 2, Decimal("-1"), None, None, dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC)),
        (2, "a", "y", day, 2, Decimal("-2"), None, None, dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=UTC)),
        (3, "a", "z", day, 2, Decimal("-4"), None, None, dt.datetime(2024, 3, 9, tzinfo=UTC)),
    ]
    late = reports.late_entry_restatements(spark.createDataFrame(rows, ENTRIES)).collect()
    assert [(r["month"], r["late_count"], r["late_total"]) for r in late] == [
        ("2024-01", 2, Decimal("-6"))]


def test_submission_date_defaults_to_utc_day(spark):
    g = frames(spark)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        late_evening = dt.datetime(2024, 3, 31, 23, 30, tzinfo=UTC)  # already April in Tokyo
        subs = spark.createDataFrame(
            [(1, "a", "Tea", None, "Shopping", "Expense", Decimal("3"), None, None, late_evening)],
            NEW_ENTRIES)
        row = changes.review_submissions(subs, g["categories"], g["accounts"]).collect()[0]
        assert row["entry_date"] == dt.date(2024, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
