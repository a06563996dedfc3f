"""Jobs that put models to the test: champion against challenger, pooled against separate, year by year.

Models of one job are fitted at the same time. Errors are fractions of the
actual value over rows whose value is not 0, always the same rows for all that are compared.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.constants import FEATURES, MODEL_NAME, MODEL_PARAMS
from panelcast.functions import round_half_up
from panelcast.operators import features, model, runs
from panelcast.operators.metrics import ape
from panelcast.plans.layer_jobs import lakehouse
from panelcast.plans.model_jobs import champion, feature_table
from panelcast.session import fresh_dir
from panelcast.sources.registry import ModelRegistry

CONTEST_RUN_NAME = "champion_contest_v1"
SEPARATE_RUN_NAME = "separate_models_v1"
WALK_RUN_NAME = "walk_forward_v1"


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.complete_rows(feature_table(spark, data_dir), (*FEATURES, "value"))


def _month(rows: DataFrame, back: int):
    """The newest month of the rows less ``back`` months; None without rows."""
    return rows.agg(F.add_months(F.max("ref_date"), -back)).first()[0]


def _predicted(rows: DataFrame, fitted: Mapping[str, PipelineModel | None]) -> DataFrame:
    """Add one prediction column per model to the same rows; a missing model predicts null."""
    for name, one in fitted.items():
        rows = (rows.withColumn(name, F.lit(None).cast("double")) if one is None
                else model.score(one, rows).withColumnRenamed("prediction", name))
    return rows


def challenge_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a model trained on newer data only if it beats the standing one on the same holdout.

    The standing model ends 24 months before the newest month, the challenger
    12 months. Both are stored in the registry of this holdout, so a repeated
    call finds them there, compares again and moves nothing.
    """
    lake, rows = lakehouse(spark, data_dir), _complete(spark, data_dir)
    table = feature_table(spark, data_dir)
    holdout_start = _month(table, 12)
    if holdout_start is None:
        return spark.createDataFrame([], "version int, cutoff date, rows bigint, mape double, champion boolean, path string")
    registry = ModelRegistry(lake, f"{MODEL_NAME}-{holdout_start:%Y-%m}")
    cutoffs = [_month(table, 24), holdout_start]
    stored = {v.cutoff: v for v in registry.versions()}
    fitted = model.fit_together({c: rows.filter(F.col("ref_date") <= F.lit(c)) for c in cutoffs if c not in stored})
    for cutoff in cutoffs:
        if cutoff in fitted:
            stored[cutoff] = registry.register(fitted[cutoff], runs.new_run_id(), cutoff)
    versions = [stored[c] for c in cutoffs if c in stored]
    if versions and registry.champion() is None:
        registry.promote(versions[0].version, "first model")

    holdout = rows.filter((F.col("ref_date") > F.lit(holdout_start)) & (F.col("value") != 0))
    scored = _predicted(holdout, {f"v{v.version}": v.load() for v in versions})
    errors = scored.agg(F.count(F.lit(1)).alias("rows"), *[F.avg(ape(F.col("value"), F.col(f"v{v.version}"))).alias(f"v{v.version}")
                                                          for v in versions]).first()
    mapes = {v.version: errors[f"v{v.version}"] for v in versions}
    winner = registry.challenge(versions[-1].version, mapes) if len(versions) > 1 else registry.champion().version
    log = spark.createDataFrame([(f"mape_version_{v}", e) for v, e in mapes.items()] + [("champion_version", float(winner))],
                                "metric string, value double")
    lake.append(runs.run_rows(log, CONTEST_RUN_NAME, F.lit(holdout_start)), "ml", "runs")
    return spark.createDataFrame(
        [(v.version, v.cutoff, errors["rows"], mapes[v.version], v.version == winner, v.path) for v in versions],
        "version int, cutoff date, rows bigint, mape double, champion boolean, path string")


def compare_separate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of one pooled model and of one model per category, per category and overall.

    The overall error of the separate models is null if a category has none.
    """
    rows = _complete(spark, data_dir)
    cutoff = _month(feature_table(spark, data_dir), 12)
    past = F.col("ref_date") <= F.lit(cutoff).cast("date")
    codes = [r["naics_code"] for r in rows.select("naics_code").distinct().orderBy("naics_code").collect()]
    fitted = model.fit_together({None: rows.filter(past)} | {c: rows.filter(past & (F.col("naics_code") == c)) for c in codes})
    tested = _predicted(rows.filter(~past & (F.col("value") != 0)), {"pooled": fitted.get(None)})
    separate = reduce(DataFrame.unionByName, [
        _predicted(tested.filter(F.col("naics_code") == c), {"separate": fitted.get(c)}) for c in codes] or [_predicted(tested, {"separate": None})])

    error = {name: ape(F.col("value"), F.col(name)) for name in ("pooled", "separate")}
    tests = separate.rollup("naics_code").agg(
        F.grouping_id().alias("overall"), F.count(F.lit(1)).alias("test_rows"), F.avg(error["pooled"]).alias("pooled_mape"),
        F.when(F.count(error["separate"]) == F.count(F.lit(1)), F.avg(error["separate"])).alias("separate_mape"))
    sizes = rows.filter(past).rollup("naics_code").agg(F.grouping_id().alias("overall"), F.count(F.lit(1)).alias("train_rows"))
    result = tests.filter("test_rows > 0").join(sizes.withColumnRenamed("naics_code", "_code"),
                                                F.col("naics_code").eqNullSafe(F.col("_code")) & (tests["overall"] == sizes["overall"]), "left")
    out = result.select("naics_code", F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "test_rows", "pooled_mape", "separate_mape")
    kept = fresh_dir(spark, "separate-models")
    out.write.parquet(kept)
    out = spark.read.parquet(kept)
    lake = lakehouse(spark, data_dir)
    for kind in ("pooled", "separate"):
        metrics = out.select(F.concat_ws("_", F.lit("mape"), "naics_code").alias("metric"), F.col(f"{kind}_mape").alias("value"))
        lake.append(runs.run_rows(metrics, SEPARATE_RUN_NAME, F.lit(cutoff).cast("date"), params={**MODEL_PARAMS, "models": kind}), "ml", "runs")
    return out


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model and of the same month a year before, for each past year that has a year of history.

    Each year is predicted by a model trained on the months before it.
    """
    rows = _complete(spark, data_dir)
    months = [r["ref_date"] for r in rows.select("ref_date").distinct().orderBy("ref_date").collect()]
    cutoffs, back = [], 12
    while months and sum(m <= (cutoff := _back(months[-1], back)) for m in months) >= 12:
        cutoffs.append(cutoff)
        back += 12
    fitted = model.fit_together({c: rows.filter(F.col("ref_date") <= F.lit(c)) for c in cutoffs})
    results = []
    for window, cutoff in enumerate(cutoffs, 1):
        year = rows.filter((F.col("ref_date") > F.lit(cutoff)) & (F.col("ref_date") <= F.add_months(F.lit(cutoff), 12)) & (F.col("value") != 0))
        errors = _predicted(year, {"predicted": fitted[cutoff]}).agg(
            F.count(F.lit(1)).alias("test_rows"), F.avg(ape(F.col("value"), F.col("predicted"))).alias("model_mape"),
            F.avg(ape(F.col("value"), F.col("lag_12m"))).alias("same_month_last_year_mape"))
        size = rows.filter(F.col("ref_date") <= F.lit(cutoff)).agg(F.count(F.lit(1)).alias("train_rows"))
        results.append(size.crossJoin(errors).select(F.lit(window).alias("window"), F.lit(cutoff).alias("cutoff"), "train_rows", *errors.columns))
    if not results:
        return spark.createDataFrame([], "window int, cutoff date, train_rows bigint, test_rows bigint, model_mape double, same_month_last_year_mape double")
    kept = fresh_dir(spark, "walk-forward")
    reduce(DataFrame.unionByName, results).write.parquet(kept)
    out, lake = spark.read.parquet(kept), lakehouse(spark, data_dir)
    for window, cutoff in enumerate(cutoffs, 1):
        own = out.filter(F.col("window") == window).unpivot([], ["model_mape", "same_month_last_year_mape"], "metric", "value")
        lake.append(runs.run_rows(own, WALK_RUN_NAME, F.lit(cutoff), tags={"window": window}), "ml", "runs")
    return out


def _back(month, months: int):
    """The first day of the month ``months`` before ``month``."""
    index = month.year * 12 + month.month - 1 - months
    return month.replace(year=index // 12, month=index % 12 + 1)


def score_against_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the champion and of three naive forecasts on the same holdout rows, per category and overall."""
    champ = champion(spark, data_dir)
    rows = _complete(spark, data_dir).filter((F.col("ref_date") > F.lit(champ.cutoff).cast("date")) & (F.col("value") != 0))
    forecasts = {"model_mape": "prediction", "last_month_mape": "lag_1m", "same_month_last_year_mape": "lag_12m", "rolling_3m_mape": "rolling_3m_avg"}
    errors = model.score(champ.load(), rows).rollup("naics_code").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(ape(F.col("value"), F.col(c))).alias(name) for name, c in forecasts.items()])
    naive = F.col("same_month_last_year_mape")
    return errors.filter("rows > 0").withColumn(
        "improvement_pct", round_half_up(F.try_divide(naive - F.col("model_mape"), naive) * 100, 1))
