"""Jobs over the history of landed sales: restatements, versions of the bronze table, and forecasts as they would have been."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.constants import FEATURES, MAJOR_PROVINCES, TARGET_CATEGORIES
from panelcast.operators import features, forecast, model, quality, revisions, runs
from panelcast.operators.metrics import ape
from panelcast.operators.panel import SERIES_KEY
from panelcast.plans.layer_jobs import LANDING_FILE_PATTERN, _TYPED_CTE, landing_rows, lakehouse, retail_bronze_to_silver
from panelcast.sources.registry import ModelRegistry

RUN_ZONE, RUN_HOUR = ZoneInfo("America/Toronto"), 6
FIRST_RUN, LAST_RUN = dt.date(2024, 1, 1), dt.date(2026, 3, 1)
RUN_MODEL = "monthly_run_model"
ARRIVAL = ("file_name", "landed_at")


def _landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cast_bronze(landing_rows(spark, data_dir).filter(F.col("file_name").rlike(LANDING_FILE_PATTERN)))


def sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the published sales of every month, place and code were restated from pull to pull."""
    return revisions.restatements(_landed_files(spark, data_dir))


SALES_REVISIONS_SQL = f"""WITH {_TYPED_CTE},
pulls AS (
  SELECT ref_date, geo, naics_code, pulled_at, value FROM typed
  WHERE regexp_full_match(file_name, 'statcan_retail_.*\\.csv') AND ref_date IS NOT NULL AND geo IS NOT NULL
    AND value IS NOT NULL AND pulled_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ref_date, geo, naics_code, pulled_at ORDER BY landed_at DESC, value DESC) = 1
),
steps AS (SELECT *, lag(value) OVER (PARTITION BY ref_date, geo, naics_code ORDER BY pulled_at) AS old FROM pulls)
SELECT ref_date, geo, naics_code, count(*) AS publications, arg_min(value, pulled_at) AS first_value,
  arg_max(value, pulled_at) AS newest_value, count(*) FILTER (WHERE value <> old) AS changes,
  CASE WHEN arg_min(value, pulled_at) <> 0 THEN
    (arg_max(value, pulled_at) - arg_min(value, pulled_at)) / abs(arg_min(value, pulled_at)) * 100 END AS revision_pct
FROM steps GROUP BY ref_date, geo, naics_code"""


def _numbered_arrivals(landed: DataFrame) -> DataFrame:
    """Landed files in order of arrival; there is one row per file, so one task can number them."""
    return landed.select(*ARRIVAL).distinct().withColumn("version", F.row_number().over(Window.orderBy("landed_at", "file_name")))


def sales_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed file changed in the bronze sales table, with every version of the table kept.

    All versions are stored as one history of revisions, which becomes current
    when it is complete. :func:`sales_table_version` reads any of them.
    """
    landed = _landed_files(spark, data_dir)
    arrivals = _numbered_arrivals(landed)
    typed = landed.join(arrivals, list(ARRIVAL)).select(*landed.columns, "version")
    history = lakehouse(spark, data_dir).write_snapshot(revisions.revision_history(typed, "version"), "bronze", "retail_history")
    changed = arrivals.join(revisions.version_changes(history), "version", "left").fillna(0, ["added", "restated"])
    rows = F.sum("added").over(Window.orderBy("version"))
    return changed.withColumn("rows", rows).select(
        "version", *ARRIVAL, "rows", "added", "restated", (F.col("rows") - F.col("added") - F.col("restated")).alias("unchanged"))


def sales_table_version(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    """The bronze sales table as it was after the given arrival."""
    history = lakehouse(spark, data_dir).read("bronze", "retail_history")
    return revisions.version_rows(history, version).select(*quality.BRONZE_COLUMNS)


def run_dates(first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> list[dt.date]:
    """The first day of every month of a period."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def known_sales(landed: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The clean sales that each monthly run knew at its start, with its ``run_date``.

    Rows that landed later are not seen. They are first reduced to the newest
    revision per run that first knew them, so a row is copied to later runs
    only if none replaced it by then.
    """
    starts = [int(dt.datetime.combine(d, dt.time(RUN_HOUR), RUN_ZONE).timestamp()) for d in dates]
    moments = F.array(*[F.struct(F.lit(d).alias("run_date"), F.timestamp_seconds(F.lit(s)).alias("start")) for d, s in zip(dates, starts)])
    landed = landed.filter(F.col("naics_code").isin(*TARGET_CATEGORIES) & F.col("geo").isin(*MAJOR_PROVINCES))
    later = F.filter(moments, lambda m: m["start"] >= F.col("landed_at"))
    first_known = landed.withColumn("known_from", F.try_element_at(later, F.lit(1))["run_date"]).filter(F.col("known_from").isNotNull())
    newest = quality.newest_revision(first_known, ("known_from", *revisions.MONTH_KEY))
    runs_after = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d >= F.col("known_from"))
    spread = quality.newest_revision(newest.withColumn("run_date", F.explode(runs_after)).drop("known_from"), ("run_date", *revisions.MONTH_KEY))
    return quality.clean_panel(spread, columns=("run_date", *quality.SILVER_COLUMNS)).filter(F.col("ref_date").isNotNull())


def run_monthly_forecasts(spark: SparkSession, data_dir: str, dates: list[dt.date]) -> None:
    """Make the forecasts of those monthly runs that the track record lacks.

    A run uses the newest model of the runs up to it, and only what had landed by
    its start. A model is trained by the first run that knows any sales and then by each run of January. Models
    and forecasts are kept in the lakehouse, where a later session goes on.
    """
    lake = lakehouse(spark, data_dir)
    done = set()
    if lake.exists("gold", "monthly_forecasts"):
        done = {r["run_date"] for r in lake.read("gold", "monthly_forecasts").select("run_date").distinct().collect()}
    missing = [d for d in dates if d not in done]
    if not missing:
        return
    keys = ("run_date", *SERIES_KEY)
    known = lake.write_snapshot(known_sales(_landed_files(spark, data_dir), missing), "silver", "known_at_run")
    with_sales = sorted(r["run_date"] for r in known.select("run_date").distinct().collect())

    registry = ModelRegistry(lake, RUN_MODEL)
    trained = {v.cutoff: v for v in registry.versions()}
    training = [d for i, d in enumerate(with_sales) if d not in trained and (d.month == 1 or i == 0 and not trained)]
    table = features.build_feature_table(known.filter(F.col("run_date").isin(*training)), keys=keys) if training else None
    for date, fitted in model.fit_together({d: table.filter(F.col("run_date") == F.lit(d)) for d in training}).items():
        trained[date] = registry.register(fitted, runs.new_run_id(), date)

    ahead = forecast.without_gaps(features.drop_warmup(forecast.next_month_features(known, keys)))
    scored = []
    for start, until in zip(sorted(trained), [*sorted(trained)[1:], dt.date.max]):
        own = ahead.filter((F.col("run_date") >= F.lit(start)) & (F.col("run_date") < F.lit(until)))
        scored.append(model.score(trained[start].load(), own, FEATURES))
    if scored:
        made = reduce(DataFrame.unionByName, scored).select(
            "run_date", *SERIES_KEY, "data_through", F.col("ref_date").alias("target_month"), F.col("prediction").alias("predicted_value"))
        lake.append(made, "gold", "monthly_forecasts")


def replay_monthly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of every monthly run beside the sales that were published later.

    Runs start at six in the morning, Toronto time, on the first of a month.
    """
    run_monthly_forecasts(spark, data_dir, run_dates())
    actual = retail_bronze_to_silver(spark, data_dir).select(
        *SERIES_KEY, F.col("ref_date").alias("target_month"), F.col("value").alias("actual_value"))
    lake = lakehouse(spark, data_dir)
    if not lake.exists("gold", "monthly_forecasts"):
        return actual.filter("false").selectExpr(
            "target_month run_date", *SERIES_KEY, "target_month data_through", "target_month", "actual_value predicted_value",
            "actual_value", "actual_value pct_error")
    made = lake.read("gold", "monthly_forecasts")
    return made.join(actual, [*SERIES_KEY, "target_month"], "left").select(
        "run_date", *SERIES_KEY, "data_through", "target_month", "predicted_value", "actual_value",
        (ape(F.col("actual_value"), F.col("predicted_value")) * 100).alias("pct_error"))
