"""Profiles of tables: counts, suppression, nulls and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import EXCLUSION_RATE, SUPPRESSED_FLAG


def profile_table(df: DataFrame, date_col: str = "ref_date", code_col: str = "naics_code",
                  geo_col: str = "geo", value_col: str = "value") -> DataFrame:
    """One-row profile from a single aggregate: rows, columns, date range, distincts, non-null values."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
        F.count_distinct(code_col).alias("distinct_codes"),
        F.count_distinct(geo_col).alias("distinct_places"),
        F.count(value_col).alias("non_null_values"),
    )


def count_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row counts per distinct combination of ``cols``; null is its own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def suppression_profile(df: DataFrame, flag: str = SUPPRESSED_FLAG, max_rate: float = EXCLUSION_RATE,
                        geo_col: str = "geo") -> DataFrame:
    """Per place: rows, suppressed rows, their rate and whether it exceeds ``max_rate``."""
    agg = df.groupBy(geo_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == flag).alias("suppressed"),
    )
    rate = F.try_divide(F.col("suppressed"), F.col("rows"))
    return agg.select(geo_col, "rows", "suppressed", rate.alias("rate"), (rate > max_rate).alias("excluded"))


def null_profile(df: DataFrame, cols: Sequence[str], date_col: str = "ref_date", name_col: str = "signal") -> DataFrame:
    """Per column: null rows, and the first and last date it is present; one scan."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.min(F.when(F.col(c).isNotNull(), F.col(date_col))).alias(f"f{i}"),
            F.max(F.when(F.col(c).isNotNull(), F.col(date_col))).alias(f"l{i}"),
        ]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(f"n{i}").alias("null_rows"),
                 F.col(f"f{i}").alias("first_date"), F.col(f"l{i}").alias("last_date"))
        for i, c in enumerate(cols)
    ])).alias("s")
    return one.select(stack).select("s.*")


def target_correlation(df: DataFrame, target: str, cols: Sequence[str], name_col: str = "signal") -> DataFrame:
    """Sample Pearson correlation of each column with the target over complete rows.

    Null when fewer than two rows or either side is constant. ``corr`` would
    throw on a constant column under ANSI mode, so the ratio of sample
    covariance to standard deviations goes through ``try_divide``. Ranked
    highest first, nulls last, ties by name.
    """
    cond = F.col(target).isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    complete = df.filter(cond)
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.try_divide(F.covar_samp(c, target), F.stddev_samp(c) * F.stddev_samp(target)).alias(f"c{i}"))
    one = complete.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(f"c{i}").alias("correlation")) for i, c in enumerate(cols)
    ])).alias("s")
    flat = one.select(stack).select("s.*")
    w = Window.orderBy(F.col("correlation").desc_nulls_last(), F.col(name_col))
    return flat.withColumn("rank", F.row_number().over(w).cast("int"))
