"""Scalar functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.functions import (
    billions_text,
    confidence_tier,
    error_band,
    error_pct_text,
    extract_billions,
    extract_code,
    parse_number,
    parse_period,
    pct_error,
    review_flag,
    to_billions,
)


def _one_col(spark, values, ddl="t string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_extract_code_rules(spark):
    labels = ["Retail trade [44-45]", "Food [445]", "Grocers [44511]", "Six [445110]", "4451 grocers",
              "445110 six", "none", None, " 445 leading space", "Café [4452]"]
    got = [r[0] for r in _one_col(spark, labels).select(extract_code(F.col("t"))).collect()]
    assert got == ["44", "445", "44511", None, "4451", "44511", None, None, None, "4452"]


def test_parse_period_accepts_months_and_real_days_only(spark):
    texts = ["2021-05", " 2021-05", "2022-02 ", "2021-05-01", "2021-05-15", "2019-13", "2020/04", "May 2021", "",
             None, "2024-02-30", "2021-5-01"]
    got = [r[0] for r in _one_col(spark, texts).select(parse_period(F.col("t"))).collect()]
    d = dt.date
    assert got == [d(2021, 5, 1), d(2021, 5, 1), d(2022, 2, 1), d(2021, 5, 1), d(2021, 5, 15), None, None, None,
                   None, None, None, None]


def test_parse_number_reads_plain_and_scientific_text_only(spark):
    texts = ["1.2340E+04", "0", "..", "", None, "not available", "12d", "NaN", " 7.5 "]
    got = [r[0] for r in _one_col(spark, texts).select(parse_number(F.col("t"))).collect()]
    assert got == [12340.0, 0.0, None, None, None, None, None, None, 7.5]


def test_percent_error_divides_by_absolute_actual(spark):
    df = spark.createDataFrame([(200.0, 190.0), (200.0, 200.0), (0.0, 5.0), (None, 5.0), (-200.0, -190.0)],
                               "a double, p double")
    got = [r[0] for r in df.select(pct_error(F.col("a"), F.col("p"))).collect()]
    assert got == [5.0, 0.0, None, None, 5.0]


def test_band_billions_and_display(spark):
    df = spark.createDataFrame([(2_000_000.0, 0.05)], "p double, m double")
    low, high = error_band(F.col("p"), F.col("m"))
    r = df.select(to_billions(F.col("p")), to_billions(low), to_billions(high), billions_text(F.col("p")),
                  error_pct_text(F.col("m"))).first()
    assert tuple(r) == (2.0, 1.9, 2.1, "$2.00B", "±5.0%")


def test_confidence_tiers_and_review_flag(spark):
    df = _one_col(spark, [0.039, 0.04, 0.06, 0.07], "m double")
    got = [tuple(r) for r in df.select(confidence_tier(F.col("m")), review_flag(F.col("m"))).collect()]
    assert got == [("high", False), ("moderate", False), ("low", False), ("low", True)]


def test_extract_billions(spark):
    texts = ["$4.13 billion", "about $0.58B, up to $0.63B", "$582 million", "$1,200 billion", None,
             "total $12 BILLION", "$5Bn is not a B word", "$7.25b."]
    got = [r[0] for r in _one_col(spark, texts).select(extract_billions(F.col("t"))).collect()]
    assert got == [4.13, 0.58, None, None, None, 12.0, None, 7.25]
