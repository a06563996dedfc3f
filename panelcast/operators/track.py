"""The prediction track record: typed history, keyed replay and error columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import abs_error, abs_pct_error, pct_error
from panelcast.sources.tables import Lakehouse, MergeRejected

log = logging.getLogger(__name__)

TRACK_KEY = ("ref_date", "naics_code", "geo")
TRACK_COLUMNS = (
    "ref_date", "naics_code", "category_name", "geo", "actual_value", "predicted_value",
    "abs_error", "pct_error", "model_version", "run_date",
)


def typed_history(history: DataFrame) -> DataFrame:
    """Stored backtest rows with ``ref_date`` and ``run_date`` read as dates."""
    return history.select(
        F.try_to_date(F.col("ref_date"), "yyyy-MM-dd").alias("ref_date"),
        "naics_code", "category_name", "geo", "actual_value", "predicted_value", "abs_error", "pct_error",
        "model_version",
        F.try_to_date(F.col("run_date"), "yyyy-MM-dd").alias("run_date"),
    )


def replay_batches(spark: SparkSession, history: DataFrame, lake: Lakehouse, layer: str, name: str,
                   staging_root: str, batch_col: str = "run_date", keys: Sequence[str] = TRACK_KEY) -> DataFrame:
    """Apply each batch of ``history``, oldest first, as a keyed merge into a table.

    A rejected batch (null or repeated keys) is logged and changes nothing.
    Only the distinct batch labels reach the driver.
    """
    labels = [r[0] for r in history.select(batch_col).distinct().orderBy(batch_col).collect() if r[0] is not None]
    for i, label in enumerate(labels):
        batch = history.filter(F.col(batch_col) == F.lit(label))
        try:
            lake.upsert(batch, layer, name, keys, "ref_date", f"{staging_root}/batch-{i}")
        except MergeRejected as exc:
            log.warning("batch %s of %s.%s: %s", label, layer, name, exc)
    if not lake.exists(layer, name):
        return history.filter(F.lit(False))
    return lake.read(layer, name).select(*history.columns)


def accepted_batches(history: DataFrame, batch_col: str = "run_date", keys: Sequence[str] = TRACK_KEY) -> DataFrame:
    """The rows of the batches that a replay accepts.

    A batch is accepted when, after exact copies count once, no key part is
    null and no key has two rows.
    """
    rows = history.dropDuplicates()
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = rows.groupBy(batch_col, *keys).agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.groupBy(batch_col).agg(
        F.max(F.col("_n")).alias("_max_n"),
    ).join(rows.groupBy(batch_col).agg(F.count_if(null_key).alias("_nulls")), batch_col)
    ok = bad.filter((F.col("_max_n") <= 1) & (F.col("_nulls") == 0)).select(batch_col)
    return rows.join(ok, batch_col, "left_semi").select(*history.columns)


def latest_accepted(history: DataFrame, batch_col: str = "run_date", keys: Sequence[str] = TRACK_KEY) -> DataFrame:
    """The result of a replay in one pass: per key, its row from the latest accepted batch."""
    w = Window.partitionBy(*keys).orderBy(F.col(batch_col).desc())
    accepted = accepted_batches(history, batch_col, keys)
    return accepted.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(*history.columns)


def publication_audit(history: DataFrame) -> DataFrame:
    """Per key of the track record, its first and newest prediction, the changes between, and both errors.

    Both are judged by the actual value of the newest batch.
    """
    before = F.lag("predicted_value").over(Window.partitionBy(*TRACK_KEY).orderBy("run_date"))
    rows = accepted_batches(history).withColumn("_before", before)
    first, newest = F.min(F.struct("run_date", "predicted_value")), F.max(F.struct("run_date", "predicted_value", "actual_value"))
    audit = rows.groupBy(*TRACK_KEY).agg(
        F.count(F.lit(1)).alias("publications"), first.alias("f"), newest.alias("n"),
        F.count_if(F.col("predicted_value") != F.col("_before")).alias("changes"))
    actual = F.col("n.actual_value")
    return audit.select(
        *TRACK_KEY, "publications", F.col("f.run_date").alias("first_run"), F.col("n.run_date").alias("newest_run"),
        F.col("f.predicted_value").alias("first_prediction"), F.col("n.predicted_value").alias("newest_prediction"), "changes",
        actual.alias("actual_value"), (abs_pct_error(actual, F.col("f.predicted_value")) * 100).alias("first_error_pct"),
        (abs_pct_error(actual, F.col("n.predicted_value")) * 100).alias("newest_error_pct"))


def merged_plan(record: DataFrame, overrides: DataFrame) -> DataFrame:
    """One planned value per key: the newest override where there is one, else the model's prediction."""
    usable = overrides.filter(F.col("geo").isNotNull() & F.col("override_value").isNotNull())
    newest = usable.groupBy(*TRACK_KEY).agg(
        F.max(F.struct("created_at", "override_id", "override_value", "planner")).alias("o"), (F.count(F.lit(1)) - 1).alias("superseded"))
    both = record.select(*TRACK_KEY, F.col("predicted_value").alias("model_value")).join(newest, list(TRACK_KEY), "full")
    planned = both.select(*TRACK_KEY, "model_value", "o.override_id", "o.override_value", "o.planner",
                          F.coalesce("superseded", F.lit(0)).alias("superseded"), F.coalesce("o.override_value", "model_value").alias("plan_value"))
    change = F.try_divide(F.col("plan_value") - F.col("model_value"), F.abs("model_value")) * 100
    return planned.withColumn("change_pct", change)


def with_row_errors(df: DataFrame, actual: str = "actual_value", predicted: str = "predicted_value") -> DataFrame:
    """Recomputed absolute and percent errors, dividing by the absolute actual."""
    return df.withColumns({
        "abs_error": abs_error(F.col(actual), F.col(predicted)),
        "pct_error": pct_error(F.col(actual), F.col(predicted)),
    })


def pending_overrides(overrides: DataFrame, actual: str = "actual_value") -> DataFrame:
    """One row: human overrides still waiting for an actual value, and all overrides."""
    return overrides.agg(
        F.count_if(F.col(actual).isNull()).alias("pending"),
        F.count(F.lit(1)).alias("total"),
    )
