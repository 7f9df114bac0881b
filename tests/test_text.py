"""Money, number, date and rate text rules on hand-picked cells, including
malformed ones. All cell values are made up for the test."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from overage_audit.functions.money import is_bad_money, money_value, rate_text
from overage_audit.functions.parse import date_value, is_bad_date, is_bad_number, number_value


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_money(spark):
    good = {"$1,234.50": D("1234.50"), "15": D("15.00"), "-$15.00": D("-15.00"), "1.00495": D("1.01"),
            " $90.00 ": D("90.00"), "$45": D("45.00")}
    assert _eval(spark, list(good), money_value) == list(good.values())
    bad = ["n/a", "($15.00)", "$-", "USD 30.00", "$100,000,000.00", "abc", "1e3"]
    assert _eval(spark, bad, money_value) == [None] * len(bad)
    assert _eval(spark, bad, is_bad_money) == [True] * len(bad)
    assert _eval(spark, [None, "", "   "], is_bad_money) == [False, False, False]


def test_numbers(spark):
    assert _eval(spark, ["10", " 2.5", "1e2", "-0.5", ".5"], number_value) == [10.0, 2.5, 100.0, -0.5, 0.5]
    assert _eval(spark, ["NaN", "Infinity", "1,200.5", "abc"], is_bad_number) == [True] * 4
    assert _eval(spark, [None, "  "], is_bad_number) == [False, False]


def test_dates(spark):
    import datetime as dt

    assert _eval(spark, ["2026-03-01", "3/1/2026", "12/31/2025", "2024-02-29"], date_value) == [
        dt.date(2026, 3, 1), dt.date(2026, 3, 1), dt.date(2025, 12, 31), dt.date(2024, 2, 29)]
    bad = ["2026-03", "TBD", "2026-02-30", "13/1/2026", "2025-02-29", " 2026-03-01", "0000-01-01"]
    assert _eval(spark, bad, is_bad_date) == [True] * len(bad)


def test_rate_text(spark):
    df = spark.createDataFrame(
        [(D("90.00"), D("165.00")), (D("0.00"), D("110.00")), (None, D("10.00")), (D("1.00"), D("0.00")),
         (D("1.00"), D("3.00")), (D("2.00"), D("3.00")), (D("-5.00"), D("10.00"))],
        "c decimal(20,2), b decimal(20,2)",
    )
    got = [r[0] for r in df.select(rate_text(F.col("c"), F.col("b"))).collect()]
    assert got == ["54.55%", "0.00%", "%", "%", "33.33%", "66.67%", "-50.00%"]
