"""Money text edge cases (values made up for tests)."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.money import money_text, signed_money_text

D = Decimal
SCHEMA = "v decimal(22,2), symbol string, decimals int, thousands_sep string, decimal_sep string"


def render(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return [r[0] for r in df.select(money_text("v")).collect()]


def test_conventions_and_rounding(spark):
    rows = [
        (D("-1234567.50"), "Rp", 2, ".", ","),
        (D("1234.50"), "¥", 0, ",", "."),    # half to even: 1234
        (D("1235.50"), "¥", 0, ",", "."),    # half to even: 1236
        (D("-0.40"), "¥", 0, ",", "."),      # rounds to zero, keeps its minus
        (D("0.00"), "Rp", 2, ".", ","),      # exact zero has no minus
        (None, "Rp", 2, ".", ","),           # null is written as zero
        (D("9876543.21"), "€", 3, " ", ","),
        (D("999.99"), "$", 1, ",", "."),
    ]
    assert render(spark, rows) == [
        "Rp -1.234.567,50", "¥ 1,234", "¥ 1,236", "¥ -0", "Rp 0,00", "Rp 0,00",
        "€ 9 876 543,210", "$ 1,000.0"]


def test_sign_first_receipts(spark):
    df = spark.createDataFrame([(D("-300000.00"), "Rp", 2, ".", ","), (D("1500.00"), "¥", 0, ",", ".")],
                               SCHEMA)
    got = [r[0] for r in df.select(signed_money_text(F.col("v"))).collect()]
    assert got == ["-Rp 300.000,00", "+¥ 1,500"]


def test_change_labels_round_half_to_even(spark):
    from ledgerlake.operators.reports import change_label, change_pct
    df = spark.createDataFrame([(12.5,), (13.5,), (-0.3,), (0.0,), (-0.5,), (0.5,), (2.5,), (None,)],
                               "c double")
    got = [r[0] for r in df.select(change_label(F.col("c"))).collect()]
    suffix = "% vs last month"
    assert got == [f"+12{suffix}", f"+14{suffix}", f"-0{suffix}", f"+0{suffix}", f"-0{suffix}",
                   f"+0{suffix}", f"+2{suffix}", None]
    pairs = spark.createDataFrame([(D("90.00"), D("-60.00")), (D("5.00"), D("0.00"))],
                                  "cur decimal(22,2), prev decimal(22,2)")
    changes = [r[0] for r in pairs.select(change_pct(F.col("cur"), F.col("prev"))).collect()]
    assert changes == [250.0, None]
