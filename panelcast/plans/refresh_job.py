"""The scheduled monthly run: ingest, transform, drift decision, conditional retrain,
backtest, evaluation and override check, each step logged.

The first run trains a model. Later runs train one only when errors have
drifted, and promote it only if it beats the champion on the same rows.
Steps run in order, each on the tables that earlier steps made; a failed
step is logged and stops the run with its error. Step outcomes are kept on
the driver (one small record per step) and appended to the decision log in
one write when the run ends, whether it succeeded or not.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans import layer_jobs, message_jobs, model_jobs, signal_jobs, track_jobs
from panelcast.plans.layer_jobs import lakehouse
from panelcast.session import fresh_dir
from panelcast.sources.registry import ModelRegistry

log = logging.getLogger(__name__)

JOB_NAME = "monthly_refresh_job"
STEP_SCHEMA = "step string, status string, detail string, seconds double"


def _drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift over our own track record when it exists, else over the stored history."""
    lake = lakehouse(spark, data_dir)
    if lake.exists("gold", "predictions"):
        return track_jobs.drift_decision(lake.read("gold", "predictions"))
    return track_jobs.drift_check(spark, data_dir)


def monthly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage of the monthly refresh; one row per step with its status and detail."""
    steps: list[tuple[str, str, str, float]] = []

    def run(name: str, fn, *made: DataFrame, describe=lambda df: f"{df.count()} rows") -> DataFrame:
        start = time.time()
        try:
            out = fn(spark, data_dir, *made)
            detail = describe(out)
        except Exception as exc:
            steps.append((name, "failed", f"{type(exc).__name__}: {exc}", time.time() - start))
            raise
        steps.append((name, "succeeded", detail, time.time() - start))
        return out

    try:
        retail = run("ingest_retail", layer_jobs.load_retail_bronze)
        signals = run("ingest_signals", signal_jobs.load_signals_bronze)
        silver = run("retail_to_silver", layer_jobs.retail_bronze_to_silver, retail)
        run("signals_to_silver", signal_jobs.signals_to_silver, signals)
        gold = run("silver_to_gold", layer_jobs.silver_to_feature_table, silver)
        drift = run("drift_check", _drift, describe=lambda df: str(df.first().asDict()) if df.first() else "no record")
        decision = drift.first()
        if ModelRegistry(lakehouse(spark, data_dir)).champion() is None:
            run("train", model_jobs.train_pooled_model, gold)
            run("explain", model_jobs.importance)
        elif decision is not None and decision["retrain"]:
            run("train", model_jobs.train_challenger, gold)
            run("explain", model_jobs.importance)
        else:
            steps.append(("train", "skipped", "error within threshold", 0.0))
        run("backtest", model_jobs.backtest_track_record)
        run("evaluate", message_jobs.evaluate_agent_answers)
        run("overrides", track_jobs.pending_overrides, describe=lambda df: str(df.first().asDict()))
    finally:
        _log_steps(spark, data_dir, steps)
    return spark.createDataFrame(steps, STEP_SCHEMA)


def _log_steps(spark: SparkSession, data_dir: str, steps) -> None:
    if not steps:
        return
    lake = lakehouse(spark, data_dir)
    rows = spark.createDataFrame(steps, STEP_SCHEMA).select(
        F.lit(None).cast("bigint").alias("message_id"),
        F.expr("uuid()").alias("decision_id"),
        F.current_timestamp().alias("logged_at"),
        F.lit(JOB_NAME).alias("agent_name"),
        F.concat(F.lit("step_"), F.col("status")).alias("action"),
        F.format_string("step=%s seconds=%.1f detail=%s", "step", "seconds", "detail").alias("details"),
        F.lit(None).cast("string").alias("model_version"),
    )
    lake.append_batch(rows, "governance", "ai_decision_log", fresh_dir(spark, "staging-job-log"))
