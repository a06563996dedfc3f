"""Run records and the model version table.

A run is a set of metric rows sharing a ``run_id``, with its name, start
time, training cutoff, parameters and tags. Runs are appended to a table in
one write per batch; versions of the champion model are appended to a
version table, and the newest promotion holds the champion alias.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from panelcast.constants import CANDIDATE_RUN_PREFIX, CHAMPION_ALIAS, DEFAULT_MAPE, MODEL_NAME, POOLED_RUN_NAME
from panelcast.functions import round_half_up, utc_date

RUN_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("run_name", StringType()),
    StructField("started_at", TimestampType()),
    StructField("cutoff", DateType()),
    StructField("metric", StringType()),
    StructField("value", DoubleType()),
    StructField("params", MapType(StringType(), StringType())),
    StructField("tags", MapType(StringType(), StringType())),
])

VERSION_SCHEMA = StructType([
    StructField("model", StringType()),
    StructField("version", IntegerType()),
    StructField("run_id", StringType()),
    StructField("mape", DoubleType()),
    StructField("path", StringType()),
    StructField("promoted_at", TimestampType()),
])


def new_run_id() -> str:
    return uuid.uuid4().hex


def _string_map(d: Mapping[str, object] | None) -> Column:
    if not d:
        return F.create_map().cast("map<string,string>")
    items = []
    for k, v in sorted(d.items()):
        items += [F.lit(str(k)), F.lit(str(v))]
    return F.create_map(*items)


def run_rows(metrics: DataFrame, run_name: str, cutoff: Column, run_id: str | None = None,
             params: Mapping[str, object] | None = None, tags: Mapping[str, object] | None = None) -> DataFrame:
    """Run records for one run from a ``(metric, value)`` frame.

    ``cutoff`` may refer to columns of ``metrics``. The start time is the
    clock time of the write, in UTC.
    """
    rid = run_id or new_run_id()
    return metrics.select(
        F.lit(rid).alias("run_id"),
        F.lit(run_name).alias("run_name"),
        F.current_timestamp().alias("started_at"),
        cutoff.cast("date").alias("cutoff"),
        F.col("metric").cast("string").alias("metric"),
        F.col("value").cast("double").alias("value"),
        _string_map(params).alias("params"),
        _string_map(tags).alias("tags"),
    )


def run_scores(runs: DataFrame, metric: str = "mape") -> DataFrame:
    """Per run: its smallest non-null ``metric`` value, with name, start and cutoff.

    Runs with no such value are left out.
    """
    rows = runs.filter((F.col("metric") == metric) & F.col("value").isNotNull())
    best = rows.groupBy("run_id").agg(
        F.min(F.struct(F.col("value").alias("mape"), "run_name", "started_at", "cutoff")).alias("s")
    )
    return best.select("run_id", "s.run_name", "s.mape", "s.started_at", "s.cutoff")


def best_run(runs: DataFrame, prefix: str = CANDIDATE_RUN_PREFIX) -> DataFrame:
    """The run named with ``prefix`` (case-sensitive) with the lowest MAPE; ties by smaller id."""
    cands = run_scores(runs).filter(F.startswith(F.col("run_name"), F.lit(prefix)))
    return cands.orderBy(F.col("mape").asc(), F.col("run_id").asc()).limit(1)


def newest_run_metric(runs: DataFrame, run_name: str, metric: str) -> DataFrame:
    """One row (or none): ``value`` of ``metric`` in the newest run named ``run_name``.

    Newest is the greatest start time, ties by the greater run id. A metric
    recorded more than once keeps its smallest non-null value.
    """
    named = runs.filter(F.col("run_name") == run_name)
    newest = named.groupBy().agg(F.max(F.struct("started_at", "run_id")).alias("n")).select("n.run_id")
    vals = named.join(newest, "run_id", "left_semi").filter(F.col("metric") == metric)
    return newest.join(vals.groupBy("run_id").agg(F.min("value").alias("value")), "run_id", "left")


def accuracy_history(runs: DataFrame, category: str, n: int = 6, default_mape: float = DEFAULT_MAPE,
                     champion_name: str = POOLED_RUN_NAME) -> DataFrame:
    """The ``n`` newest runs with a positive MAPE, in percent, beside the category's current MAPE."""
    scored = run_scores(runs).filter(F.col("mape") > 0)
    w = Window.orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    top = scored.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= n)
    current = newest_run_metric(runs, champion_name, f"mape_{category}").select(
        round_half_up(F.col("value") * 100, 2).alias("_cat")
    )
    fallback = round_half_up(F.lit(default_mape) * 100, 2)
    cat = current.groupBy().agg(F.coalesce(F.max("_cat"), fallback).alias("category_mape_pct"))
    return top.crossJoin(F.broadcast(cat)).select(
        "position", "run_id", "run_name",
        round_half_up(F.col("mape") * 100, 2).alias("mape_pct"),
        utc_date(F.col("started_at")).alias("run_date"),
        "category_mape_pct",
    )


def newest_score(runs: DataFrame, run_name: str) -> DataFrame:
    """The newest run named ``run_name`` that has a MAPE: its id and MAPE (zero or one row)."""
    scored = run_scores(runs).filter(F.col("run_name") == run_name)
    return scored.groupBy().agg(F.max(F.struct("started_at", "run_id", "mape")).alias("n")).filter(
        F.col("n").isNotNull()
    ).select("n.run_id", "n.mape")


def compare_to_baseline(runs: DataFrame, categories, champion_name: str = POOLED_RUN_NAME,
                        baseline_name: str = "baseline_same_month_last_year") -> DataFrame:
    """Champion improvement over the seasonal baseline beside each category's own error.

    ``improvement_pct = (baseline - champion) / baseline * 100``; the same on
    every row. A category without its own metric uses the champion MAPE. No
    rows when either run is missing.
    """
    champ = newest_score(runs, champion_name).select(F.col("run_id").alias("c_run"), F.col("mape").alias("c_mape"))
    base = newest_score(runs, baseline_name).select(F.col("mape").alias("b_mape"))
    cats = runs.sparkSession.createDataFrame([(c,) for c in categories], "naics_code string")
    per_cat = runs.filter(F.col("metric").startswith("mape_")).select(
        F.col("run_id").alias("c_run"), F.expr("substring(metric, 6)").alias("naics_code"), "value"
    ).groupBy("c_run", "naics_code").agg(F.min("value").alias("cat_mape"))
    both = champ.crossJoin(base)
    out = both.crossJoin(F.broadcast(cats)).join(per_cat, ["c_run", "naics_code"], "left")
    improvement = round_half_up(F.try_divide(F.col("b_mape") - F.col("c_mape"), F.col("b_mape")) * 100, 1)
    return out.select(
        "naics_code",
        round_half_up(F.coalesce(F.col("cat_mape"), F.col("c_mape")) * 100, 1).alias("model_mape_pct"),
        round_half_up(F.col("b_mape") * 100, 1).alias("naive_baseline_mape_pct"),
        improvement.alias("improvement_pct"),
    )


def next_version(versions: DataFrame | None, spark: SparkSession, best: DataFrame, model_path: Column,
                 model: str = MODEL_NAME) -> DataFrame:
    """The version row promoting ``best`` (run_id, mape): one more than the highest so far."""
    if versions is None:
        top = spark.createDataFrame([(0,)], "v int")
    else:
        top = versions.filter(F.col("model") == model).agg(F.coalesce(F.max("version"), F.lit(0)).alias("v"))
    return best.crossJoin(top).select(
        F.lit(model).alias("model"),
        (F.col("v") + 1).cast("int").alias("version"),
        "run_id",
        F.col("mape").cast("double").alias("mape"),
        model_path.alias("path"),
        F.current_timestamp().alias("promoted_at"),
    )


def with_alias(versions: DataFrame, alias: str = CHAMPION_ALIAS) -> DataFrame:
    """Versions with the alias on the newest promotion of each model."""
    w = Window.partitionBy("model")
    newest = F.max("version").over(w)
    return versions.withColumn("alias", F.when(F.col("version") == newest, F.lit(alias)))
