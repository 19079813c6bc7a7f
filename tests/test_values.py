import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paperlane.functions.values import clean_money, first_int, read_dashed_date, read_iso_date, slug


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_iso_dates(spark):
    got = _one(spark, read_iso_date, ["2026-03-18", " 2026-3-8 ", "2026-03-18 (approx)", "2026-03-18T10:00",
                                       "2026/03/18", "March 18, 2026", "2026-02-30", "", None, "18/03/2026"])
    assert got == [dt.date(2026, 3, 18), dt.date(2026, 3, 8), dt.date(2026, 3, 18), dt.date(2026, 3, 18),
                   None, None, None, None, None, None]


def test_dashed_dates(spark):
    got = _one(spark, read_dashed_date, ["2024-06-01", "2024-6-1 junk", "2024-02-30", "None", "2024/06/01"])
    assert got == [dt.date(2024, 6, 1), None, None, None, None]


def test_first_int(spark):
    got = _one(spark, lambda c: first_int(c, 1200), ["24", "24 months", "2 years", "24 mo.", "twenty-four",
                                                      "2000000000", "1200", "1201", None])
    assert got == [24, 24, 2, 24, None, None, 1200, None, None]


def test_clean_money(spark):
    got = _one(spark, clean_money, ["1420.75", "$1,420.75", "USD 1420.75", "USD 5.00.", "-$50.00", "1.420,75",
                                    "n/a", "TBD", "", None, "2.345", "2.344", "5.", ".5"])
    assert got == [Decimal("1420.75"), Decimal("1420.75"), Decimal("1420.75"), None, Decimal("50.00"),
                   Decimal("1.42"), None, None, None, None, Decimal("2.35"), Decimal("2.34"), Decimal("5.00"),
                   Decimal("0.50")]


def test_slug_trims_then_cuts(spark):
    got = _one(spark, slug, ["WC-2214-Warranty window exceeded", "--A  b--", "x" * 90])
    assert got == ["wc-2214-warranty-window-exceeded", "a-b", "x" * 80]
