"""Jobs of the pooled forecasting model: training, scoring, explanation and backtest.

The champion of a data folder is kept in its model registry, with the path it
is stored under. Later jobs (explanation, backtest, forecasts), also those of
later sessions, load it from there and train it first when there is none yet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.constants import (
    CATEGORY_NAMES,
    DRIVER_LABELS,
    FEATURES,
    MODEL_PARAMS,
    POOLED_RUN_NAME,
    SHAP_RUN_NAME,
    SIGNAL_NAMES,
    SIGNALS_RUN_NAME,
    BACKTEST_RUN_NAME,
)
from panelcast.functions import pct_error, abs_error, utc_date
from panelcast.operators import explain, features, model, runs, track
from panelcast.operators.signals import lookup
from panelcast.plans.layer_jobs import feature_table, lakehouse, silver_to_feature_table
from panelcast.plans.panel_jobs import feature_table_panel
from panelcast.session import fresh_dir
from panelcast.sources.files import write_csv
from panelcast.sources.registry import ModelRegistry, ModelVersion
from panelcast.sources.tables import Lakehouse

log = logging.getLogger(__name__)

BACKTEST_START, BACKTEST_END = "2025-01-01", "2026-02-01"
PANEL_RUN_NAME = "xgboost_pooled_panel_v1"
PANEL_MODEL = "panel_model"
# The open panel mixes national totals with small towns, so its model is fitted scale-free.
PANEL_SCALE = "rolling_6m_avg"
KEYS = ("naics_code", "geo", "ref_date")


def category_name(code) -> F.Column:
    return lookup(CATEGORY_NAMES, code)


def _fit_and_record(lake: Lakehouse, registry: ModelRegistry, table: DataFrame, run_name: str,
                    scale_by: str | None = None, contest: bool = False) -> tuple[ModelVersion, DataFrame]:
    """Split, fit on train rows, score test rows, store the model and record the run.

    Returns the stored version and its errors per code. The version becomes
    champion; in a ``contest`` only if the standing champion does worse on the same test rows.
    """
    split = features.time_holdout_split(table)
    cutoff = split.select("cutoff").first()
    cutoff = cutoff["cutoff"] if cutoff else None
    complete = features.complete_rows(split, (*FEATURES, "value"))
    fitted = model.train_pooled_model(complete.filter(F.col("split") == "train"), scale_by=scale_by)
    scored = model.score(fitted, complete.filter(F.col("split") == "test"), scale_by=scale_by)
    kept = fresh_dir(lake.spark, "holdout-errors")
    model.holdout_errors(scored, "naics_code").write.parquet(kept)
    errors = lake.spark.read.parquet(kept)

    overall, per_code = errors.filter("overall"), errors.filter("not overall").drop("overall")
    metric_rows = overall.select(F.lit("mape").alias("metric"), F.col("mape").alias("value")).unionByName(
        overall.select(F.lit("holdout_rows").alias("metric"), F.col("rows").cast("double").alias("value"))
    ).unionByName(per_code.select(F.concat(F.lit("mape_"), "naics_code").alias("metric"), F.col("mape").alias("value")))
    run_id = runs.new_run_id()
    version = registry.register(fitted, run_id, cutoff, overall.first()["mape"], scale_by)
    params = {**MODEL_PARAMS, "n_features": len(FEATURES), **({"scale_by": scale_by} if scale_by else {})}
    lake.append(runs.run_rows(metric_rows, run_name, F.lit(cutoff).cast("date"), run_id, params,
                              {"model_path": version.path}), "ml", "runs")
    standing = registry.champion() if contest else None
    if standing is None:
        registry.promote(version.version, "newly trained")
    else:
        theirs = model.holdout_mape(model.score(standing.load(), complete.filter(F.col("split") == "test"), scale_by=standing.scale_by))
        registry.challenge(version.version, {version.version: version.mape, standing.version: theirs.first()["mape"]})
    return version, per_code


def _train(spark: SparkSession, data_dir: str, contest: bool, table: DataFrame | None) -> DataFrame:
    """Fit the pooled model before a twelve-month holdout; holdout MAPE per category.

    Stores the model as the next version, records the run with parameters and overall and
    per-category MAPE, and makes it the champion; in a ``contest`` only if it beats the standing one. The
    model accuracy table is replaced when the champion changes.
    """
    lake = lakehouse(spark, data_dir)
    registry = ModelRegistry(lake)
    table = silver_to_feature_table(spark, data_dir) if table is None else table
    version, per_cat = _fit_and_record(lake, registry, table, POOLED_RUN_NAME, contest=contest)
    accuracy = per_cat.select(
        "naics_code", category_name(F.col("naics_code")).alias("category_name"), "mape",
        F.lit(str(version.version)).alias("model_version"), F.lit(version.run_id).alias("run_id"),
    )
    return lake.write_snapshot(accuracy, "gold", "model_accuracy") if registry.champion() == version else accuracy


def train_pooled_model(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Train the pooled model, make it the champion and return its holdout MAPE per category.

    The feature table is built anew first, unless it is given as ``table``.
    """
    return _train(spark, data_dir, False, table)


def train_challenger(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Train the pooled model anew; it becomes champion only if it beats the standing one on the same rows."""
    return _train(spark, data_dir, True, table)


def champion(spark: SparkSession, data_dir: str) -> ModelVersion:
    """The current champion of a data folder, trained first when there is none."""
    registry = ModelRegistry(lakehouse(spark, data_dir))
    standing = registry.champion()
    if standing is None:
        train_pooled_model(spark, data_dir)
        standing = registry.champion()
    return standing


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    champion(spark, data_dir)
    return lakehouse(spark, data_dir).read("gold", "model_accuracy")


def train_pooled_model_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled model over every complete series of the full panel; test MAPE per code.

    The settings are those of :func:`train_pooled_model`; features and target
    are taken relative to each row's trailing six-row mean, because one tree
    ensemble on raw levels cannot span series from national totals to small
    towns.
    """
    return _fit_panel_model(spark, data_dir, feature_table_panel(spark, data_dir))


def _fit_panel_model(spark: SparkSession, data_dir: str, table: DataFrame) -> DataFrame:
    lake = lakehouse(spark, data_dir)
    registry = ModelRegistry(lake, PANEL_MODEL)
    _, per_code = _fit_and_record(lake, registry, table, PANEL_RUN_NAME, scale_by=PANEL_SCALE)
    return per_code


def score_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel model's prediction for every complete feature row of the full panel."""
    registry = ModelRegistry(lakehouse(spark, data_dir), PANEL_MODEL)
    table = feature_table_panel(spark, data_dir)
    if registry.champion() is None:
        _fit_panel_model(spark, data_dir, table)
    champ = registry.champion()
    return model.score(champ.load(), table, scale_by=champ.scale_by).select(
        *KEYS, "prediction")


def _shap_rows(spark: SparkSession, data_dir: str, keep=("naics_code", "geo", "ref_date")) -> DataFrame:
    champ = champion(spark, data_dir)
    leaves = explain.leaves_from_pipeline(spark, champ.load(), champ.path)
    gold = features.complete_rows(feature_table(spark, data_dir), FEATURES)
    return explain.shap_values(gold, leaves, FEATURES, list(keep))


def shap_values_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley attributions of the champion's prediction for every complete feature row."""
    return _shap_rows(spark, data_dir)


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per feature over all explained rows, highest first."""
    return explain.global_importance(_shap_rows(spark, data_dir), FEATURES)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per category and feature of the champion, ranked; written as CSV and as a table."""
    lake = lakehouse(spark, data_dir)
    shap = _shap_rows(spark, data_dir, keep=("naics_code", "naics_description", "geo", "ref_date"))
    imp = explain.category_importance(shap, FEATURES)
    champ = champion(spark, data_dir)
    out = lake.write_snapshot(imp.withColumn("champion_run", F.lit(champ.run_id)), "gold", "shap_importance").drop("champion_run")
    write_csv(out, fresh_dir(spark, "export-shap-importance"))
    metrics = explain.global_importance(shap, FEATURES).select(
        F.concat(F.lit("mean_abs_shap_"), F.col("feature")).alias("metric"), F.col("mean_abs_shap").alias("value")
    )
    lake.append(runs.run_rows(metrics, SHAP_RUN_NAME, F.lit(champ.cutoff).cast("date"),
                              tags={"champion_run": champ.run_id}), "ml", "runs")
    return out


def importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored importance table, made anew when it explains another model than the champion."""
    lake = lakehouse(spark, data_dir)
    champ = champion(spark, data_dir)
    if lake.exists("gold", "shap_importance"):
        stored = lake.read("gold", "shap_importance")
        if "champion_run" in stored.columns and not stored.filter(F.col("champion_run") == champ.run_id).isEmpty():
            return stored.drop("champion_run")
    return shap_importance(spark, data_dir)


def drivers_table(importance: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` drivers per category with labels, whole-number importance and an interpretation."""
    top = importance.filter(F.col("rank") <= k)
    label = F.coalesce(lookup(DRIVER_LABELS, F.col("feature")), F.col("feature"))
    first = top.filter(F.col("rank") == 1).select("naics_code", label.alias("_first"))
    name = F.coalesce(category_name(F.col("naics_code")), F.col("naics_code"))
    interp = F.concat(F.lit("For "), name, F.lit(", the top demand driver is "), F.col("_first"),
                      F.lit(". This means the model relies most heavily on this signal when forecasting."))
    return top.join(first, "naics_code", "left").select(
        "naics_code", "rank", "feature", label.alias("driver"),
        F.round(F.col("mean_abs_shap"), 0).alias("relative_importance"), interp.alias("interpretation"),
    )


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five drivers per category; also registers the ``explain_prediction`` SQL table function."""
    from panelcast.plans.sql_functions import register_explain_prediction

    imp = importance(spark, data_dir)
    register_explain_prediction(spark, lakehouse(spark, data_dir).location("gold", "shap_importance"))
    return drivers_table(imp)


def backtest_rows(scored: DataFrame, champ: ModelVersion) -> DataFrame:
    """Track-record rows of scored feature rows: errors, names, version, run date and in-sample flag."""
    return scored.select(
        "ref_date", "naics_code", category_name(F.col("naics_code")).alias("category_name"), "geo",
        F.col("value").alias("actual_value"), F.col("prediction").alias("predicted_value"),
        abs_error(F.col("value"), F.col("prediction")).alias("abs_error"),
        pct_error(F.col("value"), F.col("prediction")).alias("pct_error"),
        F.lit(str(champ.version)).alias("model_version"),
        utc_date(F.current_timestamp()).alias("run_date"),
        (F.col("ref_date") <= F.lit(champ.cutoff).cast("date")).alias("in_sample"),
    )


def backtest_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score January 2025 to February 2026 with the fixed champion and merge into the track record."""
    lake = lakehouse(spark, data_dir)
    champ = champion(spark, data_dir)
    gold = features.filter_period(feature_table(spark, data_dir), BACKTEST_START, BACKTEST_END)
    scored = model.score(champ.load(), gold)
    rows = backtest_rows(scored, champ)
    staged = lake.append_batch(rows, "monitoring", "backtest_batches", fresh_dir(spark, "staging-backtest"))
    out = lake.upsert(staged, "gold", "predictions", track.TRACK_KEY, "ref_date", fresh_dir(spark, "staging-merge"))
    pct = F.col("pct_error")
    metric_rows = staged.agg(F.avg(pct).alias("value")).select(F.lit("mean_pct_error").alias("metric"), "value")
    for by in ("naics_code", "geo"):
        metric_rows = metric_rows.unionByName(staged.groupBy(by).agg(F.avg(pct).alias("value")).select(
            F.concat(F.lit("mean_pct_error_"), F.col(by)).alias("metric"), "value"))
    lake.append(runs.run_rows(metric_rows, BACKTEST_RUN_NAME, F.lit(champ.cutoff).cast("date"),
                              tags={"champion_run": champ.run_id}), "ml", "runs")
    return out.select(*rows.columns)


def retrain_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the same split with and without lagged signals; compare holdout MAPE and sizes."""
    from panelcast.plans.signal_jobs import feature_table_with_signals

    lake = lakehouse(spark, data_dir)
    table = features.time_holdout_split(feature_table_with_signals(spark, data_dir))
    table = table.filter(F.col("value").isNotNull())
    lag_cols = [f"{n}_lag1" for n in SIGNAL_NAMES]
    trend_cols = [c for c in lag_cols if c.startswith("trends_")]
    base = features.complete_rows(table, FEATURES)
    with_sig = features.complete_rows(
        base.filter(F.col("cpi_lag1").isNotNull() & F.col("gas_price_cents_per_litre_lag1").isNotNull())
        .fillna(0.0, subset=trend_cols), [*FEATURES, *lag_cols])
    compared = model.compare_feature_sets({"base": (base, list(FEATURES)),
                                           "with_signals": (with_sig, [*FEATURES, *lag_cols])})
    out = spark.createDataFrame(
        compared,
        "feature_set string, mape double, train_rows bigint, test_rows bigint, n_features int, relative_change double",
    )
    metric_rows = out.select(F.concat(F.lit("mape_"), F.col("feature_set")).alias("metric"), F.col("mape").alias("value"))
    cutoff = table.select("cutoff").first()
    lake.append(runs.run_rows(metric_rows.unionByName(
        out.filter("feature_set = 'with_signals'").select(F.lit("mape").alias("metric"), F.col("mape").alias("value"))),
        SIGNALS_RUN_NAME, F.lit(cutoff["cutoff"] if cutoff else None).cast("date"),
        params={**MODEL_PARAMS, "n_features": len(FEATURES) + len(lag_cols)}), "ml", "runs")
    return out
