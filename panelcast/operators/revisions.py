"""What was known when: restatements of a table whose rows are published again and again.

A publication is one value of a key at one pull. A revision is what
:func:`panelcast.operators.quality.newest_revision` would keep at a moment; it
holds from the arrival that brought it until one that brings a newer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH_KEY = ("ref_date", "geo", "naics_code")


def restatements(typed: DataFrame, key: Sequence[str] = MONTH_KEY) -> DataFrame:
    """Per key, its number of publications, first and newest value, changes between them and the whole change in percent.

    Rows without a date, place, value or pull time are unused. Of several values from one pull the one
    that landed last counts, then the greatest.
    """
    usable = typed.dropna(subset=["ref_date", "geo", "value", "pulled_at"])
    pulls = usable.groupBy(*key, "pulled_at").agg(F.max(F.struct("landed_at", "value"))["value"].alias("value"))
    before = F.lag("value").over(Window.partitionBy(*key).orderBy("pulled_at"))
    first, newest = F.min(F.struct("pulled_at", "value"))["value"], F.max(F.struct("pulled_at", "value"))["value"]
    per_key = pulls.withColumn("_before", before).groupBy(*key).agg(
        F.count(F.lit(1)).alias("publications"), first.alias("first_value"), newest.alias("newest_value"),
        F.count_if(F.col("value") != F.col("_before")).alias("changes"))
    return per_key.withColumn(
        "revision_pct", F.try_divide(F.col("newest_value") - F.col("first_value"), F.abs("first_value")) * 100)


def revision_order(others: Sequence[str]) -> Column:
    """The order in which revisions of a key replace each other: by pull, arrival and value, nulls first."""
    ranked = [x for c in ("pulled_at", "landed_at", "value") for x in (F.col(c).isNotNull(), F.col(c))]
    return F.struct(*[x.alias(f"_{i}") for i, x in enumerate(ranked)], *[F.col(c).alias(f"_o_{c}") for c in others])


def revision_history(typed: DataFrame, arrival: str, key: Sequence[str] = MONTH_KEY) -> DataFrame:
    """Every revision of every key with the arrivals it holds for: from ``valid_from`` to before ``valid_to``.

    ``arrival`` numbers the arrivals. The rows of version ``v`` of the table are
    those with ``valid_from <= v`` and ``valid_to`` null or greater, so all
    versions together take no more room than the revisions.
    """
    others = [c for c in typed.columns if c not in (*key, arrival)]
    best = typed.groupBy(*key, arrival).agg(F.max(revision_order(others)).alias("_best"))
    in_order = Window.partitionBy(*key).orderBy(arrival)
    newest = F.max("_best").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    kept = best.withColumn("_before", newest).filter(F.col("_before").isNull() | (F.col("_best") > F.col("_before")))
    return kept.select(*key, *[F.col(f"_best._o_{c}").alias(c) for c in others], F.col(arrival).alias("valid_from"),
                       F.lead(arrival).over(in_order).alias("valid_to"))


def version_rows(history: DataFrame, version: int) -> DataFrame:
    """The rows of one version of the table."""
    holds = (F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version))
    return history.filter(holds).drop("valid_from", "valid_to")


def version_changes(history: DataFrame, key: Sequence[str] = MONTH_KEY, value: str = "value") -> DataFrame:
    """Per arrival, the keys that it ``added`` and those whose value it ``restated``."""
    in_order = Window.partitionBy(*key).orderBy("valid_from")
    steps = history.withColumns({"_first": F.row_number().over(in_order) == 1, "_old": F.lag(value).over(in_order)})
    return steps.groupBy(F.col("valid_from").alias("version")).agg(
        F.count_if("_first").alias("added"), F.count_if(~F.col("_first") & ~F.col("_old").eqNullSafe(F.col(value))).alias("restated"))
