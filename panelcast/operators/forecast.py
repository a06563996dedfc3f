"""Forecasts of the months after a panel's data.

A forecast needs the features of a month that has no value yet. They come from
the same windows as those of observed months: a row without a value is
appended to each series first. To look further ahead, the prediction takes the
place of the missing value and the next month follows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import LAGS
from panelcast.operators.features import drop_warmup, encoded_features
from panelcast.operators.model import LEVEL_FEATURES
from panelcast.operators.panel import SERIES_KEY


def next_month_features(history: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """The feature row of the month after each series' newest one, with that one as ``data_through``."""
    dated = history.filter(F.col("ref_date").isNotNull()).select(*keys, "ref_date", "value")
    newest = dated.groupBy(*keys).agg(F.max("ref_date").alias("data_through"))
    appended = newest.withColumn("ref_date", F.add_months("data_through", 1))
    return encoded_features(dated.unionByName(appended, allowMissingColumns=True), keys=keys).filter(F.col("data_through").isNotNull())


def without_gaps(rows: DataFrame, cols: Sequence[str] = LEVEL_FEATURES) -> DataFrame:
    """Feature rows in which a missing level is that of the same month a year before, or else the newest one."""
    known = F.coalesce(F.nanvl("lag_12m", F.lit(None)), F.nanvl("lag_1m", F.lit(None)))
    return rows.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(None)), known) for c in cols})


def forecast_months(history: DataFrame, predict: Callable[[DataFrame], DataFrame], target: str, folder: str,
                    keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Predict every month from the end of each series to ``target``, one after the other.

    ``predict`` adds ``prediction`` to feature rows. Only as many rows of a
    series as its longest lag are carried from month to month. Each
    month is written to ``folder`` before the next is built on it, so a lost executor costs one month at
    most. Returns the predictions as ``value``, with the number of the month as ``step``.
    """
    spark, longest = history.sparkSession, max(LAGS)
    newest_first = Window.partitionBy(*keys).orderBy(F.col("ref_date").desc())
    recent = (history.filter(F.col("ref_date").isNotNull()).withColumn("step", 1 - F.row_number().over(newest_first))
              .filter(F.col("step") > -longest).select(*keys, "ref_date", "value", "step"))
    recent.write.parquet(f"{folder}/recent")
    recent = spark.read.parquet(f"{folder}/recent")
    months = f"{folder}/months"
    step = 1
    while True:
        known = recent if step == 1 else recent.unionByName(spark.read.schema(recent.schema).parquet(months))
        ahead = next_month_features(known.filter(F.col("step") >= step - longest), keys)
        if step == 1:
            ahead = drop_warmup(ahead)
        else:
            started = spark.read.schema(recent.schema).parquet(months).filter(F.col("step") == step - 1)
            ahead = ahead.join(started.select(*keys), list(keys), "left_semi")
        made = predict(without_gaps(ahead.filter(F.col("ref_date") <= F.lit(target).cast("date"))))
        made = made.select(*keys, "ref_date", F.col("prediction").alias("value"), F.lit(step).alias("step"))
        made.write.mode("append").parquet(months)
        done = spark.read.schema(recent.schema).parquet(months)
        if done.filter(F.col("step") == step).isEmpty():
            return done
        step += 1
