"""Accuracy metrics: MAPE, naive baselines, backtest summaries and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.constants import DRIFT_FACTOR
from panelcast.functions import abs_pct_error, round_half_up

# Naive forecasts and the feature each one predicts with.
BASELINES = {
    "last_month": "lag_1m",
    "same_month_last_year": "lag_12m",
    "rolling_3m": "rolling_3m_avg",
}


def ape(actual: Column, predicted: Column) -> Column:
    """Absolute percentage error as a fraction; null when the actual is 0 or null."""
    return abs_pct_error(actual, predicted)


def mape(df: DataFrame, actual: str = "value", predicted: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Mean absolute percentage error (fraction) and the rows scored, overall or per group."""
    e = ape(F.col(actual), F.col(predicted))
    aggs = [F.avg(e).alias("mape"), F.count(e).alias("rows")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def mape_with_overall(df: DataFrame, by: str, actual: str = "value", predicted: str = "prediction") -> DataFrame:
    """MAPE per group plus one overall row with a null group.

    The overall row is its own global aggregate, so it is present even when
    the input is empty.
    """
    e = ape(F.col(actual), F.col(predicted))
    aggs = [F.avg("_e").alias("mape"), F.count("_e").alias("rows")]
    scored = df.withColumn("_e", e)
    grouped = scored.groupBy(by).agg(*aggs)
    overall = scored.agg(*aggs).select(F.lit(None).cast("string").alias(by), "mape", "rows")
    return grouped.unionByName(overall)


def baseline_scores(features: DataFrame, baselines: Mapping[str, str] = BASELINES, actual: str = "value") -> DataFrame:
    """MAPE and rows scored of each naive forecast, all from one aggregate."""
    aggs = []
    for name, col in baselines.items():
        e = ape(F.col(actual), F.col(col))
        aggs += [F.avg(e).alias(f"{name}__mape"), F.count(e).alias(f"{name}__rows")]
    one = features.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(n).alias("baseline"), F.col(f"{n}__mape").alias("mape"), F.col(f"{n}__rows").alias("rows"))
        for n in baselines
    ])).alias("b")
    return one.select(stack).select("b.baseline", "b.mape", "b.rows")


def baseline_scores_by_category(features: DataFrame, by: str = "naics_code", actual: str = "value") -> DataFrame:
    """Last-month and same-month-last-year MAPE per category."""
    return features.groupBy(by).agg(
        F.avg(ape(F.col(actual), F.col("lag_1m"))).alias("mape_last_month"),
        F.avg(ape(F.col(actual), F.col("lag_12m"))).alias("mape_same_month_last_year"),
    )


def backtest_summary(track: DataFrame) -> DataFrame:
    """Mean percent error overall, by category and by province.

    Category and province rows come from one grouping-sets scan and are
    rounded half up to 2 places; the overall row is a global aggregate, so it
    exists even for an empty record, and is not rounded. ``rows`` counts the
    group's rows and ``months`` its distinct dates.
    """
    aggs = [F.avg("pct_error").alias("_mean"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ref_date").alias("months")]
    groups = track.groupingSets([["naics_code"], ["geo"]], "naics_code", "geo").agg(F.grouping_id().alias("_g"), *aggs)
    by_group = groups.select(
        F.when(F.col("_g") == 1, F.lit("category")).otherwise(F.lit("province")).alias("level"),
        F.when(F.col("_g") == 1, F.col("naics_code")).otherwise(F.col("geo")).alias("grp"),
        round_half_up(F.col("_mean"), 2).alias("mean_pct_error"), "rows", "months",
    )
    overall = track.agg(*aggs).select(
        F.lit("overall").alias("level"), F.lit(None).cast("string").alias("grp"),
        F.col("_mean").alias("mean_pct_error"), "rows", "months",
    )
    return overall.unionByName(by_group)


def drift_check(track: DataFrame, training_mape: float, factor: float = DRIFT_FACTOR, months: int = 3) -> DataFrame:
    """One row: whether recent error exceeds ``factor`` times the training MAPE (percent).

    ``latest`` is the newest date; the window runs from ``latest - months``
    inclusive, so ``months + 1`` months. No data, or no errors, give false.
    """
    latest = track.agg(F.max("ref_date").alias("latest_date"))
    recent = track.crossJoin(F.broadcast(latest)).filter(
        F.col("ref_date") >= F.add_months(F.col("latest_date"), -months)
    ).agg(F.avg("pct_error").alias("recent_mape"))
    threshold = F.lit(float(training_mape) * factor)
    out = latest.crossJoin(recent).select(
        "latest_date", "recent_mape", threshold.alias("threshold"),
    )
    return out.withColumn("retrain", F.coalesce(F.col("recent_mape") > F.col("threshold"), F.lit(False)))
