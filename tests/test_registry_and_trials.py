"""Stored models, contests between them, and forecasts of many months, on the smallest tables and on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import forecast, model
from panelcast.plans import forecast_jobs, model_jobs, revision_jobs, trial_jobs
from panelcast.plans.layer_jobs import lakehouse
from panelcast.session import fresh_dir
from panelcast.sources.registry import ModelRegistry
from panelcast.sources.tables import Lakehouse


def month(i: int) -> dt.date:
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


@pytest.fixture(scope="module")
def small_model(spark):
    rows = spark.range(40).select(*[(F.col("id") * (i + 1) % 17).cast("double").alias(c) for i, c in enumerate(model.FEATURES)],
                                  F.col("id").cast("double").alias("value"))
    return model.train_pooled_model(rows, params={**model.MODEL_PARAMS, "n_estimators": 2})


def test_only_a_lower_error_moves_the_champion(spark, small_model):
    lake = Lakehouse(spark, fresh_dir(spark, "registry"))
    registry = ModelRegistry(lake)
    assert registry.champion() is None
    first = registry.register(small_model, "run-1", month(0), 0.2)
    registry.promote(first.version, "first model")
    second = registry.register(small_model, "run-2", month(12), 0.1)
    assert registry.challenge(second.version, {1: 0.2, 2: 0.2}) == 1  # a tie
    assert registry.challenge(second.version, {1: 0.2, 2: None}) == 1
    assert registry.champion() == first
    assert registry.challenge(second.version, {1: 0.2, 2: 0.1}) == 2
    # Another session opens the same folder.
    found = ModelRegistry(Lakehouse(spark, lake.root)).champion()
    assert found == second and found.load().stages[-1].getNumTrees == 2
    assert ModelRegistry(lake, "another").versions() == []


def test_each_month_builds_on_the_months_forecast_before(spark):
    """The stand-in model predicts the last value plus one, so a series goes on by ones."""
    series = [("445", "Ontario", month(i), float(i)) for i in range(14)]
    series += [("445", "Quebec", month(i), float(i)) for i in range(12)]
    series += [("455", "Quebec", month(i), 1.0) for i in range(11)]  # too short to forecast
    history = spark.createDataFrame(series, "naics_code string, geo string, ref_date date, value double")

    def predict(rows):
        return rows.withColumn("prediction", F.col("lag_1m") + 1)

    def run(target):
        made = forecast.forecast_months(history, predict, str(target), fresh_dir(spark, "months"))
        return {(r.naics_code, r.geo, r.ref_date): (r.step, r.value) for r in made.collect()}

    near, far = run(month(15)), run(month(27))
    assert near == {("445", "Ontario", month(i)): (i - 13, float(i)) for i in (14, 15)} | {
        ("445", "Quebec", month(i)): (i - 11, float(i)) for i in range(12, 16)}
    assert near.items() <= far.items() and len(far) == 14 + 16


def test_a_missing_level_takes_that_of_the_year_before(spark):
    row = spark.createDataFrame([(1.0, None, float("nan"), None, 5.0, 2.0, None)], ", ".join(f"{c} double" for c in model.LEVEL_FEATURES))
    assert tuple(forecast.without_gaps(row).first()) == (1.0, 5.0, 5.0, 5.0, 5.0, 2.0, 5.0)


def test_a_series_that_restarts_after_zeros_is_trained_on_and_predicted(spark):
    fields = ", ".join(f"{c} double" for c in (*model.FEATURES, "value"))
    steady = [(100.0 + i,) * 7 + (float(i % 12 + 1), 1.0, 1.0, 100.0 + i) for i in range(60)]
    restart = [(0.0,) * 4 + (80.0, 0.0, 0.0, 3.0, 1.0, 1.0, 90.0)]
    silent = [(0.0,) * 7 + (3.0, 1.0, 1.0, 2.0)]
    rows = spark.createDataFrame(steady + restart + silent, fields)
    scales = [r[0] for r in model.scale_free(rows, "rolling_6m_avg").select(model.SCALE).collect()]
    assert min(scales) == 1.0 and 80.0 in scales
    fitted = model.train_pooled_model(rows, params={**model.MODEL_PARAMS, "n_estimators": 5}, scale_by="rolling_6m_avg")
    scored = model.score(fitted, rows, scale_by="rolling_6m_avg")
    assert scored.count() == 62 and scored.filter("lag_12m = 80 and prediction > 0").count() == 1


def test_trials_and_forecasts_on_the_tables(spark, small_dir):
    contest = {r.version: r for r in trial_jobs.challenge_champion(spark, small_dir).collect()}
    assert set(contest) == {1, 2} and contest[1].rows == contest[2].rows > 0
    assert contest[2].champion == (contest[2].mape < contest[1].mape) and contest[1].champion != contest[2].champion
    assert {r.version: r for r in trial_jobs.challenge_champion(spark, small_dir).collect()} == contest

    ahead = {(r.naics_code, r.geo): r for r in forecast_jobs.forecast_next_month_ahead(spark, small_dir).collect()}
    months = forecast_jobs.forecast_until(spark, small_dir, "2026-04-01").collect()
    first = {(r.naics_code, r.geo): r for r in months if r.step == 1}
    assert first.keys() == ahead.keys()
    for key, r in first.items():
        assert (r.target_month, r.data_through, r.predicted_value) == (ahead[key].target_month, ahead[key].data_through, ahead[key].predicted_value)
    assert {r.target_month for r in months if r.step > 1} <= {dt.date(2026, 3, 1), dt.date(2026, 4, 1)}

    compared = trial_jobs.score_against_baselines(spark, small_dir).collect()
    total = next(r for r in compared if r.naics_code is None)
    weighted = sum(r.rows * r.model_mape for r in compared if r.naics_code) / total.rows
    assert total.model_mape == pytest.approx(weighted)


def test_drivers_follow_the_champion(spark, small_dir, small_model):
    model_jobs.importance(spark, small_dir)
    lake = lakehouse(spark, small_dir)
    registry = ModelRegistry(lake)
    before = registry.champion()
    other = registry.register(small_model, "other-run", before.cutoff)
    registry.promote(other.version, "test")
    try:
        model_jobs.importance(spark, small_dir)
        assert {r[0] for r in lake.read("gold", "shap_importance").select("champion_run").distinct().collect()} == {"other-run"}
    finally:
        registry.promote(before.version, "test over")


def test_repeated_monthly_runs_change_nothing(spark, small_dir):
    dates = revision_jobs.run_dates(dt.date(2024, 11, 1), dt.date(2024, 12, 1))
    revision_jobs.run_monthly_forecasts(spark, small_dir, dates[:1])
    lake = lakehouse(spark, small_dir)
    first = sorted(map(tuple, lake.read("gold", "monthly_forecasts").collect()))
    revision_jobs.run_monthly_forecasts(spark, small_dir, dates)
    revision_jobs.run_monthly_forecasts(spark, small_dir, dates)
    rows = sorted(map(tuple, lake.read("gold", "monthly_forecasts").collect()))
    assert first and rows[: len(first)] == first and len({r[:3] for r in rows}) == len(rows)
    assert {r[0] for r in rows} == set(dates)
