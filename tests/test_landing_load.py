"""Batch loads of landed files and conformed signals, on small files written here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.operators import quality, signals

HEADER = "ref_date,geo,naics_code,naics_description,value,status,source_table,pulled_at\n"


def row(date: str, geo: str = "Ontario", value: str = "5.0", status: str = "") -> str:
    return f"{date},{geo},445,Food,{value},{status},t,2024-01-02 03:04:05\n"


def test_a_future_date_stops_a_load_before_it_writes(spark):
    rows = spark.createDataFrame([("2024-01-01",), ("2031-01-01",), (None,)], "day string").select(F.col("day").cast("date").alias("ref_date"))
    with pytest.raises(quality.QualityRuleViolation, match="no_future_dates \\(1 rows\\)"):
        quality.expect_or_fail(rows, quality.future_date_rule(F.lit("2026-03-01").cast("date")))


def test_unreadable_signal_text_is_null(spark):
    landed = spark.createDataFrame([("2021-05", "1.25E+02"), ("2021-02-30", ".."), ("word", ""), (None, None)], "ref_date string, amount string")
    landed = landed.withColumns({"geo": F.lit("Ontario"), "naics_code": F.lit("445")})
    out = signals.conform_signal(landed, "amount", "cpi", "office", F.current_timestamp()).collect()
    assert [(str(r.ref_date), r.signal_value) for r in out] == [("2021-05-01", 125.0)] + [("None", None)] * 3
    assert {(r.signal_name, r.source) for r in out} == {("cpi", "office")}
