"""The pooled model on a generated seasonal panel beats the same-month-last-year baseline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.constants import FEATURES
from panelcast.operators import features, metrics, model


def seasonal_panel(spark):
    ids = spark.range(3300)
    k = (F.col("id") / 110).cast("int")
    m = F.col("id") % 110
    noise = (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000 - 0.5) * 0.02
    value = ((50000 + 120000 * k) * (1 + 0.12 * F.sin(2 * F.pi() * (m % 12) / 12)) * F.pow(F.lit(1.006), m)
             * (1 + noise))
    return ids.select(
        F.concat(F.lit("c"), (k % 5).cast("string")).alias("naics_code"),
        F.concat(F.lit("g"), (k / 5).cast("int").cast("string")).alias("geo"),
        F.add_months(F.lit("2017-01-01").cast("date"), m.cast("int")).alias("ref_date"),
        value.alias("value"),
        F.lit(None).cast("string").alias("status"),
    )


def test_model_beats_seasonal_baseline_and_scores_deterministically(spark):
    feats = features.build_panel_feature_table(seasonal_panel(spark))
    assert feats.count() == 2940
    split = features.time_holdout_split(feats)
    fitted = model.train_pooled_model(split.filter("split = 'train'"))
    test = split.filter("split = 'test'")
    scored = model.score(fitted, test)
    model_mape = model.holdout_mape(scored).first()["mape"]
    seasonal = {r.baseline: r.mape for r in metrics.baseline_scores(features.complete_rows(test, FEATURES)).collect()}
    assert model_mape < seasonal["same_month_last_year"]
    again = model.score(fitted, test).select("naics_code", "geo", "ref_date", "prediction")
    assert sorted(again.collect()) == sorted(scored.select("naics_code", "geo", "ref_date", "prediction").collect())


def test_scale_free_panel_model_beats_seasonal_baseline_on_the_panel(spark, small_dir):
    from panelcast.plans import model_jobs, panel_jobs

    table = panel_jobs.feature_table_panel(spark, small_dir)
    test = features.complete_rows(features.time_holdout_split(table), FEATURES).filter("split = 'test'")
    per_code = model_jobs.train_pooled_model_panel(spark, small_dir)
    rows = per_code.agg(F.sum("rows")).first()[0]
    overall = per_code.agg((F.sum(F.col("mape") * F.col("rows")) / F.sum("rows")).alias("m")).first()["m"]
    seasonal = {r.baseline: r.mape for r in metrics.baseline_scores(test).collect()}
    assert rows == test.count()
    assert overall < seasonal["same_month_last_year"]
    scored = model_jobs.score_panel(spark, small_dir)
    assert scored.count() == features.complete_rows(table, FEATURES).count()


def test_feature_sets_are_compared_on_their_own_rows(spark):
    """The second feature tells the target exactly, the first nothing."""
    rows = spark.range(200).select(
        F.lit(1.0).alias("plain"), (F.col("id") % 10 + 1).cast("double").alias("telling"), ((F.col("id") % 10 + 1) * 100).cast("double").alias("value"),
        F.when(F.col("id") < 150, "train").otherwise("test").alias("split"))
    params = {**model.MODEL_PARAMS, "n_estimators": 20, "subsample": 1.0, "learning_rate": 0.5}
    base, more = model.compare_feature_sets({"base": (rows, ["plain"]), "more": (rows, ["plain", "telling"])}, params)
    assert (base[0], *base[2:]) == ("base", 150, 50, 1, 0.0) and more[2:5] == (150, 50, 2)
    assert more[1] < 0.05 < base[1] and more[5] == pytest.approx((more[1] - base[1]) / base[1])


def test_a_small_set_dealt_over_many_partitions_is_fitted_in_one_task(spark, monkeypatch):
    fitted_in = []

    class Recording(model.Pipeline):
        def fit(self, dataset, params=None):
            fitted_in.append((dataset.rdd.getNumPartitions(), dataset.count()))
            return super().fit(dataset, params)

    monkeypatch.setattr(model, "Pipeline", Recording)
    rows = spark.range(300).select((F.col("id") % 10).cast("double").alias("x"), F.col("id").cast("double").alias("value"))
    model.train_pooled_model(rows.repartition(40), ["x"], {**model.MODEL_PARAMS, "n_estimators": 2})
    assert fitted_in == [(1, 300)]


def test_fit_tasks_follow_cores_and_then_rows():
    assert [model.fit_tasks(n, 12) for n in (0, 25_000, 5_000_000, 60_000_000)] == [1, 3, 12, 121]


def test_scoring_without_a_model_builds_the_feature_table_once(spark, monkeypatch):
    from panelcast.plans import model_jobs

    built = []

    def table(spark, data_dir):
        built.append(data_dir)
        return features.build_panel_feature_table(seasonal_panel(spark))

    monkeypatch.setattr(model_jobs, "feature_table_panel", table)
    assert model_jobs.score_panel(spark, "/made-up/panel").count() == 2940
    assert built == ["/made-up/panel"]
