"""The model jobs end to end on the smallest tables: champion, explanations, backtest and SQL functions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelcast.constants import FEATURES
from panelcast.plans import forecast_jobs, layer_jobs, model_jobs


def test_model_chain(spark, small_dir):
    accuracy = model_jobs.train_pooled_model(spark, small_dir)
    assert accuracy.count() >= 1
    lake = layer_jobs.lakehouse(spark, small_dir)
    versions = lake.read("ml", "model_versions").orderBy(F.col("version").desc())
    newest = versions.first()
    reloaded = PipelineModel.load(newest["path"])
    champ = model_jobs.champion(spark, small_dir)
    assert newest["run_id"] == champ.run_id
    runs = lake.read("ml", "runs").filter(F.col("run_id") == champ.run_id)
    assert {"mape", "holdout_rows"} <= {r.metric for r in runs.collect()}

    shap = model_jobs.shap_values_rows(spark, small_dir)
    gold = lake.read("gold", "features")
    mllib = reloaded.transform(gold.dropna(subset=list(FEATURES)).withColumns(
        {c: F.col(c).cast("double") for c in FEATURES})).select("naics_code", "geo", "ref_date",
                                                                 F.col("prediction").alias("p"))
    check = shap.join(mllib, ["naics_code", "geo", "ref_date"]).agg(
        F.max(F.abs(F.col("base_value") + F.aggregate("shap", F.lit(0.0), lambda a, b: a + b) - F.col("prediction"))
              / F.greatest(F.abs("prediction"), F.lit(1.0))).alias("additivity"),
        F.max(F.abs(F.col("prediction") - F.col("p")) / F.greatest(F.abs("p"), F.lit(1.0))).alias("vs_mllib"),
        F.count_distinct("base_value").alias("bases"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert check["n"] == shap.count()
    assert check["additivity"] < 1e-9 and check["vs_mllib"] < 1e-9 and check["bases"] == 1

    drivers = model_jobs.top_drivers(spark, small_dir)
    assert drivers.groupBy("naics_code").agg(F.max("rank").alias("k")).filter("k > 5").count() == 0
    explained = spark.sql("SELECT * FROM explain_prediction('445', 'anywhere')")
    assert explained.count() == len(FEATURES)

    layer_jobs.data_freshness(spark, small_dir)
    assert {r.layer for r in spark.sql("SELECT * FROM data_freshness()").collect()} == {"silver", "gold"}

    first = model_jobs.backtest_track_record(spark, small_dir)
    rows = sorted(first.drop("run_date").collect())
    second = model_jobs.backtest_track_record(spark, small_dir)
    assert sorted(second.drop("run_date").collect()) == rows
    assert second.groupBy("ref_date", "naics_code", "geo").count().filter("count > 1").count() == 0

    ahead = forecast_jobs.forecast_next_month_ahead(spark, small_dir)
    assert ahead.filter(F.col("target_month") != F.add_months("data_through", 1)).count() == 0
    report = forecast_jobs.publish_forecast_report(spark, small_dir)
    assert report.columns == ["category", "naics_code", "province", "forecast_billions", "low_billions",
                              "high_billions", "confidence", "forecast_error_pct", "primary_driver"]
