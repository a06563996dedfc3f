"""Forecast jobs: next-month predictions with error bands, tiers and drivers, and the published report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.constants import DEFAULT_MAPE, FALLBACK_DRIVER, FEATURES, MODEL_NAME, CHAMPION_ALIAS
from panelcast.functions import confidence_tier, error_band, error_pct_text, review_flag, to_billions
from panelcast.operators import explain, features, forecast, model, panel
from panelcast.plans.layer_jobs import lakehouse, retail_bronze_to_silver
from panelcast.plans.model_jobs import category_name, champion, drivers_table, feature_table, importance, model_accuracy
from panelcast.session import fresh_dir
from panelcast.sources.files import export_json_document, export_json_lines

FORECAST_COLUMNS = ("naics_code", "geo", "target_month", "data_through", "predicted_value", "mape", "low", "high",
                    "confidence", "review", "driver_1", "driver_2")
REPORT_MONTH = "2026-07-01"


def _decorate(spark: SparkSession, data_dir: str, predicted: DataFrame) -> DataFrame:
    """Add MAPE, band, tier, review flag and the top two drivers of each row's category."""
    acc = model_accuracy(spark, data_dir).select("naics_code", F.col("mape").alias("_acc"))
    drivers = drivers_table(importance(spark, data_dir)).groupBy("naics_code").agg(
        F.max(F.when(F.col("rank") == 1, F.col("driver"))).alias("_d1"),
        F.max(F.when(F.col("rank") == 2, F.col("driver"))).alias("_d2"),
    )
    df = predicted.join(acc, "naics_code", "left").join(drivers, "naics_code", "left")
    df = df.withColumn("mape", F.coalesce(F.col("_acc"), F.lit(DEFAULT_MAPE)))
    low, high = error_band(F.col("predicted_value"), F.col("mape"))
    return df.select(
        "naics_code", "geo", "target_month", "data_through", "predicted_value", "mape",
        low.alias("low"), high.alias("high"), confidence_tier(F.col("mape")).alias("confidence"),
        review_flag(F.col("mape")).alias("review"),
        F.coalesce(F.col("_d1"), F.lit(FALLBACK_DRIVER)).alias("driver_1"),
        F.coalesce(F.col("_d2"), F.lit(FALLBACK_DRIVER)).alias("driver_2"),
    )


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the champion's forecast from its newest complete row (anchor ``latest``)."""
    champ = champion(spark, data_dir)
    gold = features.complete_rows(feature_table(spark, data_dir), FEATURES)
    latest = panel.latest_per_series(gold)
    scored = model.score(champ.load(), latest).select(
        "naics_code", "geo", F.col("ref_date").alias("target_month"), F.col("ref_date").alias("data_through"),
        F.col("prediction").alias("predicted_value"),
    )
    return _decorate(spark, data_dir, scored)


def forecast_next_month_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the forecast of the month after its newest data (anchor ``next``).

    A row with a null value is appended at the newest month plus one before
    the features are built, so the forecast uses only observed months. A
    series of fewer than twelve observed rows has no forecast.
    """
    champ = champion(spark, data_dir)
    ahead = features.drop_warmup(forecast.next_month_features(retail_bronze_to_silver(spark, data_dir)))
    scored = model.score(champ.load(), forecast.without_gaps(ahead))
    return _decorate(spark, data_dir, scored.select(
        "naics_code", "geo", F.col("ref_date").alias("target_month"), "data_through",
        F.col("prediction").alias("predicted_value")))


def forecast_until(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Per series, a forecast of every month from the end of its data to ``target``.

    Each month's prediction feeds the features of the months after it, so a report can
    name a month that lies several months ahead of the data. The first month
    is that of :func:`forecast_next_month_ahead`.
    """
    champ = champion(spark, data_dir).load()
    months = forecast.forecast_months(retail_bronze_to_silver(spark, data_dir), lambda rows: model.score(champ, rows), target,
                                      fresh_dir(spark, "forecast-months"))
    return months.select("naics_code", "geo", F.col("ref_date").alias("target_month"), "step",
                         F.add_months("ref_date", -F.col("step")).alias("data_through"), F.col("value").alias("predicted_value"))


def forecast_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, forecasts up to the month that the next report names."""
    return forecast_until(spark, data_dir, REPORT_MONTH)


def explain_forecast_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each series' forecast for the coming month differs from the one for its newest month, feature by feature.

    A feature contributes the difference of its Shapley values in the two
    rows; a series' contributions add up to the change of its forecast.
    """
    champ = champion(spark, data_dir)
    series = ["naics_code", "geo"]
    newest = panel.latest_per_series(features.complete_rows(feature_table(spark, data_dir), FEATURES))
    ahead = features.complete_rows(features.drop_warmup(forecast.next_month_features(retail_bronze_to_silver(spark, data_dir))), FEATURES)
    leaves = explain.leaves_from_pipeline(spark, champ.load(), champ.path)
    both = [rows.select(*series, "ref_date", *FEATURES, F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("_values"), F.lit(side).alias("_side"))
            for side, rows in (("from", newest), ("to", ahead))]
    explained = explain.shap_values(both[0].unionByName(both[1]), leaves, FEATURES, [*series, "ref_date", "_values", "_side"])
    row = F.struct("ref_date", "_values", "prediction", "shap")
    pairs = explained.groupBy(*series).agg(*[F.max(F.when(F.col("_side") == side, row)).alias(f"_{side}") for side in ("from", "to")]).dropna()
    each = pairs.select(*series, "_from", "_to", F.posexplode(F.array(*[F.lit(c) for c in FEATURES])).alias("_i", "feature"))

    def of(side: str, name: str):
        return F.get(F.col(f"_{side}.{name}"), F.col("_i"))

    out = each.select(
        *series, "feature", F.col("_from.ref_date").alias("from_month"), F.col("_to.ref_date").alias("target_month"),
        of("from", "_values").alias("from_value"), of("to", "_values").alias("to_value"),
        F.col("_from.prediction").alias("from_prediction"), F.col("_to.prediction").alias("to_prediction"),
        (of("to", "shap") - of("from", "shap")).alias("contribution"))
    by_size = Window.partitionBy(*series).orderBy(F.abs("contribution").desc(), "feature")
    return out.withColumn("rank", F.row_number().over(by_size))


def report_records(forecasts: DataFrame) -> DataFrame:
    """The nine-field published record per series, amounts in billions."""
    return forecasts.select(
        category_name(F.col("naics_code")).alias("category"), "naics_code", F.col("geo").alias("province"),
        to_billions(F.col("predicted_value")).alias("forecast_billions"),
        to_billions(F.col("low")).alias("low_billions"),
        to_billions(F.col("high")).alias("high_billions"),
        "confidence", error_pct_text(F.col("mape")).alias("forecast_error_pct"),
        F.col("driver_1").alias("primary_driver"),
    )


def publish_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' forecast as a published record, written as one JSON document and as JSON Lines."""
    forecasts = forecast_next_month(spark, data_dir)
    records = report_records(forecasts)
    lake = lakehouse(spark, data_dir)
    backtest = (lake.read("gold", "predictions").agg(F.avg("pct_error").alias("b"))
                if lake.exists("gold", "predictions") else spark.range(1).select(F.lit(None).cast("double").alias("b")))
    meta = forecasts.agg(F.max("data_through").alias("data_through"), F.max("target_month").alias("forecast_month"))
    meta = meta.crossJoin(backtest).select(
        F.lit(dt.date.today().isoformat()).alias("prediction_date"),
        F.date_format("forecast_month", "yyyy-MM").alias("forecast_month"),
        F.date_format("data_through", "yyyy-MM").alias("data_through"),
        F.lit(f"{MODEL_NAME}@{CHAMPION_ALIAS}").alias("model"),
        F.when(F.col("b").isNotNull(), F.format_string("%.2f%%", F.col("b"))).alias("backtest_mape"),
        F.lit("Forecasts in billions of dollars; the band is prediction times one minus and plus the "
              "category's holdout MAPE.").alias("note"),
    )
    out = fresh_dir(spark, "report")
    export_json_document(meta, records, f"{out}/document", ["naics_code", "province"])
    export_json_lines(records, f"{out}/records")
    return records
