"""Panel features on a small series built here: known answers, gaps, leakage and the plan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import features, metrics


def _series(spark, months=14, start=(2020, 1), skip=()):
    rows = []
    y, m = start
    for i in range(months):
        d = dt.date(y + (m - 1 + i) // 12, (m - 1 + i) % 12 + 1, 1)
        if d not in skip:
            rows.append(("445", "Ontario", d, 100.0 + 10 * i, None, "Food [445]"))
    return spark.createDataFrame(rows, "naics_code string, geo string, ref_date date, value double, status string, "
                                       "naics_description string")


def test_feature_table_known_rows(spark):
    out = features.build_feature_table(_series(spark)).orderBy("ref_date").collect()
    assert [r.ref_date for r in out] == [dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
    first, second = out
    assert (first.value, first.lag_1m, first.lag_2m, first.lag_3m, first.lag_6m, first.lag_12m) == (
        220, 210, 200, 190, 160, 100)
    assert (first.rolling_3m_avg, first.rolling_6m_avg) == (200, 185)
    assert (second.lag_12m, second.rolling_3m_avg, second.rolling_6m_avg) == (110, 210, 195)
    assert (first.month, first.naics_encoded, first.geo_encoded) == (1, 1, 1)


def test_baseline_scores_known_values(spark):
    feats = features.build_feature_table(_series(spark))
    got = {r.baseline: r.mape for r in metrics.baseline_scores(feats).collect()}
    assert got["last_month"] == pytest.approx(0.044466, abs=1e-6)
    assert got["same_month_last_year"] == pytest.approx(0.533597, abs=1e-6)
    assert got["rolling_3m"] == pytest.approx(0.088933, abs=1e-6)


def test_row_lags_shift_after_a_gap_and_calendar_lags_do_not(spark):
    gap = _series(spark, skip={dt.date(2020, 7, 1)})
    rows = features.drop_warmup(features.window_features(gap)).collect()
    assert [(r.ref_date, r.lag_12m) for r in rows] == [(dt.date(2021, 2, 1), 100)]
    cal = {r.ref_date: r for r in features.lag_features(gap, calendar=True).collect()}
    assert cal[dt.date(2021, 2, 1)].lag_12m == 110
    assert cal[dt.date(2021, 2, 1)].lag_6m == 170
    assert cal[dt.date(2021, 1, 1)].lag_6m is None


def test_rolling_mean_rounds_half_up_exactly(spark):
    rows = [("1", "g", dt.date(2020, m, 1), v) for m, v in ((1, 0.01), (2, 0.02), (3, 0.0), (4, 1.0))]
    df = spark.createDataFrame(rows, "naics_code string, geo string, ref_date date, value double")
    got = [r.rolling_3m_avg for r in features.rolling_features(df).orderBy("ref_date").collect()]
    # (0.01 + 0.02 + 0.0) / 3 = 0.01 exactly after half-up rounding; first row has no history.
    assert got == [None, 0.01, 0.02, 0.01]


def test_changing_a_later_month_never_changes_earlier_features(spark):
    base = _series(spark, months=20)
    changed = base.withColumn("value", F.when(F.col("ref_date") == dt.date(2021, 3, 1), F.lit(99999.0))
                              .otherwise(F.col("value")))
    cols = ["ref_date", "lag_1m", "lag_12m", "rolling_3m_avg", "rolling_6m_avg"]
    before = features.build_feature_table(base).filter(F.col("ref_date") <= dt.date(2021, 3, 1)).select(*cols)
    after = features.build_feature_table(changed).filter(F.col("ref_date") <= dt.date(2021, 3, 1)).select(*cols)
    assert sorted(before.collect()) == sorted(after.collect())


def test_window_features_plan_one_exchange(spark):
    plan = features.window_features(_series(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert plan.count("Window [") == 1


def test_holdout_split_and_period_filter(spark):
    feats = features.build_feature_table(_series(spark, months=26))
    split = features.time_holdout_split(feats).collect()
    assert {r.cutoff for r in split} == {dt.date(2021, 2, 1)}
    assert sum(r.split == "test" for r in split) == 12
    kept = features.filter_period(_series(spark), "2020-03-01", "2020-05-01").count()
    assert kept == 3
    assert features.filter_period(_series(spark), "2020-03-01").count() == 12


def test_encodings_are_joined_without_an_exchange_of_the_panel(spark):
    """Also when the sizes of the tables are not known beforehand."""
    panel = _series(spark, months=30)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = features.build_panel_feature_table(panel)
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert table.count() == 18
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
