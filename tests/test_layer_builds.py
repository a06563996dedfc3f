"""How often jobs load the landed files: once for all layers built from them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.plans import layer_jobs, model_jobs, track_jobs


@pytest.fixture
def loads(monkeypatch):
    """The data folders whose landed files were loaded, one entry a load."""
    found, load = [], layer_jobs.load_retail_bronze
    monkeypatch.setattr(layer_jobs, "load_retail_bronze", lambda spark, data_dir: found.append(data_dir) or load(spark, data_dir))
    return found


@pytest.fixture
def landed(spark, tmp_path) -> str:
    """A folder with one landed file: twenty months of one series."""
    at = dt.datetime(2024, 1, 1)
    rows = [("statcan_retail_2024_01.csv", at, f"{2022 + i // 12}-{i % 12 + 1:02d}-01", "Ontario", "445", "Food", str(100.0 + i), None,
             "20100056", "2024-01-01 06:00:00") for i in range(20)]
    spark.createDataFrame(rows, layer_jobs.LANDING_SCHEMA).write.parquet(f"{tmp_path}/retail_landing.parquet")
    return str(tmp_path)


def test_a_built_feature_table_is_not_built_again(spark, landed, loads):
    gold = layer_jobs.silver_to_feature_table(spark, landed)
    assert sorted(model_jobs.feature_table(spark, landed).collect()) == sorted(gold.collect())
    assert gold.count() == 8
    assert len(loads) == 1


def test_drift_is_computed_once(spark):
    months = [(dt.date(2025, m, 1), 9.0) for m in range(1, 7)]
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def error(value):
        seen.add(1)
        return value

    record = spark.createDataFrame(months, "ref_date date, error double").select("ref_date", error("error").alias("pct_error"))
    decision = track_jobs.drift_decision(record)
    computed = seen.value
    assert computed > 0
    assert [(r["latest_date"], r["recent_mape"], r["retrain"]) for r in decision.collect()] == [(dt.date(2025, 6, 1), 9.0, True)]
    assert seen.value == computed
