"""Reading of Brazilian counts, amounts, categories and dates, including unreadable text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from yieldlake.functions import text as X


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_counts(spark):
    got = _one(spark, X.parse_count, ["1.234.567", "0", "3.000.000.000", "1,5", "N/A", "", None, "12 3"])
    assert got == [1234567, 0, 3000000000, None, None, None, None, None]


def test_amounts(spark):
    texts = ["R$ 1.234,56", "0,65%", "R$ 1,5 B", "R$ 250,5 M", "R$ -3,20", "1.5",
             "R$ 900 K", "1,5 m", "1,5 Bi", "-R$ 1,00", "1d", "N/A", "-", "", "NaN", "1e3", None]
    got = _one(spark, X.parse_amount, texts)
    assert got[:6] == pytest.approx([1234.56, 0.65, 1.5e9, 2.505e8, -3.2, 15.0])
    assert got[6:] == [None] * 11


def test_amounts_of_any_length(spark):
    texts = ["123.456.789.012.345.678.901.234.567", "0,0000000000004", "0," + "1" * 60, "1" * 40 + " B"]
    assert _one(spark, X.parse_amount, texts) == pytest.approx([1.23456789012345678e26, 4e-13, 1 / 9, 1 / 9 * 1e49])


def test_amount_rounding_half_away_from_zero(spark):
    got = _one(spark, lambda c: X.parse_amount_decimal(c, 2, 20), ["R$ 0,125", "R$ -0,125", "R$ 1,5 B"])
    assert [str(v) for v in got] == ["0.13", "-0.13", "1500000000.00"]


def test_categories(spark):
    texts = ["Tijolo: Lajes Corporativas", "Tijolo: GALPÕES", "Papel", "Papel:", "A:B:C", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(X.category_type(F.col("s")), X.category_sector(F.col("s"))).collect()
    assert [tuple(r) for r in rows] == [
        ("tijolo", "lajescorporativas"), ("tijolo", "galpões"), ("papel", ""), ("papel", ""),
        ("a", "b"), (None, None),
    ]


def test_registration_falls_back_to_run_date(spark):
    run = "2021-03-30T15:26:52.164896"
    texts = ["05/03/2012", "5/3/2012", "05/03/12", "N/A", None, "31/02/2012"]
    df = spark.createDataFrame([(t, run) for t in texts], "s string, run_id string")
    got = [r[0] for r in df.select(X.parse_registration(F.col("s"), F.col("run_id"))).collect()]
    fallback = dt.date(2021, 3, 30)
    assert got == [dt.date(2012, 3, 5), dt.date(2012, 3, 5), fallback, fallback, fallback, fallback]


def test_payout_dates_two_digit_years(spark):
    texts = ["31/07/20", "1/2/20", "31/12/68", "01/01/69", "29/02/72", "31/02/20", "31/01/2020", "", None]
    got = _one(spark, X.parse_payout_date, texts)
    assert got == [dt.date(2020, 7, 31), dt.date(2020, 2, 1), dt.date(2068, 12, 31), dt.date(1969, 1, 1),
                   dt.date(1972, 2, 29), None, None, None, None]
