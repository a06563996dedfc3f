"""Jobs over the stored prediction track record and recorded model runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.constants import CATEGORY_NAMES, DEFAULT_MAPE, POOLED_RUN_NAME, TARGET_CATEGORIES
from panelcast.functions import billions_text, confidence_tier, error_band, error_pct_text, review_flag, to_billions
from panelcast.operators import metrics, panel, quality, runs, track
from panelcast.operators.metrics import ape
from panelcast.plans import _sql
from panelcast.plans.layer_jobs import _BRONZE_CTE, lakehouse, load_retail_bronze
from panelcast.session import fresh_dir, read_table

log = logging.getLogger(__name__)

TRAINING_MAPE_PCT = 4.68


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return track.typed_history(read_table(spark, data_dir, "forecast_history"))


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every stored backtest batch, oldest run first, as keyed merges into a new track record."""
    lake = lakehouse(spark, data_dir)
    name = f"predictions_replay_{fresh_dir(spark, 'x').rsplit('-', 1)[-1]}"
    return track.replay_batches(spark, _history(spark, data_dir), lake, "gold", name, fresh_dir(spark, "staging"))


def track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track record as a replay leaves it, computed in one declarative pass."""
    return track.latest_accepted(_history(spark, data_dir))


_TRACK_CTE = """hist AS (
  SELECT DISTINCT try_strptime(ref_date, '%Y-%m-%d')::DATE AS ref_date, naics_code, category_name, geo, actual_value,
    predicted_value, abs_error, pct_error, model_version, try_strptime(run_date, '%Y-%m-%d')::DATE AS run_date
  FROM forecast_history
),
batch_ok AS (
  SELECT run_date FROM hist GROUP BY run_date
  HAVING count(*) FILTER (WHERE ref_date IS NULL OR naics_code IS NULL OR geo IS NULL) = 0
     AND count(*) = count(DISTINCT (ref_date, naics_code, geo))
),
track AS (
  SELECT * FROM hist WHERE run_date IN (SELECT run_date FROM batch_ok)
  QUALIFY row_number() OVER (PARTITION BY ref_date, naics_code, geo ORDER BY run_date DESC) = 1
)"""
UPSERT_PREDICTIONS_SQL = f"WITH {_TRACK_CTE} SELECT * FROM track"


def mape_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of the latest track record per category and overall (null category)."""
    out = metrics.mape_with_overall(track_record(spark, data_dir), "naics_code", "actual_value", "predicted_value")
    return out.select("naics_code", "mape", "rows")


_APE = ("CASE WHEN actual_value IS NOT NULL AND actual_value <> 0 AND predicted_value IS NOT NULL "
        "THEN abs(actual_value - predicted_value) / abs(actual_value) END")
MAPE_BY_CATEGORY_SQL = f"""WITH {_TRACK_CTE}
SELECT naics_code, avg({_APE}) AS mape, count({_APE}) AS rows FROM track GROUP BY naics_code
UNION ALL SELECT NULL, avg({_APE}), count({_APE}) FROM track"""


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and percent error recomputed for every stored row, repeated rows kept."""
    hist = read_table(spark, data_dir, "forecast_history")
    return track.with_row_errors(hist).select("ref_date", "naics_code", "geo", "run_date", "abs_error", "pct_error")


_ABS = _sql.round_half_up("abs(actual_value - predicted_value)", 2)
ROW_ERRORS_SQL = f"""
SELECT ref_date, naics_code, geo, run_date, {_ABS} AS abs_error,
  {_sql.round_half_up(f"CASE WHEN actual_value <> 0 THEN {_ABS} / abs(actual_value) * 100 END", 4)} AS pct_error
FROM forecast_history"""


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean percent error of the latest track record overall, by category and by province."""
    return metrics.backtest_summary(track_record(spark, data_dir))


BACKTEST_SUMMARY_SQL = f"""WITH {_TRACK_CTE}
SELECT 'overall' AS level, NULL AS grp, avg(pct_error) AS mean_pct_error, count(*) AS rows,
  count(DISTINCT ref_date) AS months FROM track
UNION ALL SELECT 'category', naics_code, {_sql.round_half_up('avg(pct_error)', 2)}, count(*), count(DISTINCT ref_date)
  FROM track GROUP BY naics_code
UNION ALL SELECT 'province', geo, {_sql.round_half_up('avg(pct_error)', 2)}, count(*), count(DISTINCT ref_date)
  FROM track GROUP BY geo"""


def drift_decision(record: DataFrame) -> DataFrame:
    """The drift check of a track record, logged; its one row is kept, so readers do not compute it again."""
    out = metrics.drift_check(record, TRAINING_MAPE_PCT)
    row = out.first()
    if row is not None:
        log.info("drift check: latest=%s recent_mape=%s threshold=%s retrain=%s",
                 row["latest_date"], row["recent_mape"], row["threshold"], row["retrain"])
    return record.sparkSession.createDataFrame([] if row is None else [row], out.schema)


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the latest four months of error exceed 1.2 times the training MAPE; the decision is logged."""
    return drift_decision(track_record(spark, data_dir))


DRIFT_CHECK_SQL = f"""WITH {_TRACK_CTE},
latest AS (SELECT max(ref_date) AS latest_date FROM track),
recent AS (SELECT avg(pct_error) AS recent_mape FROM track, latest
           WHERE ref_date >= CAST(latest_date - INTERVAL 3 MONTH AS DATE))
SELECT latest_date, recent_mape, {TRAINING_MAPE_PCT} * 1.2 AS threshold,
  coalesce(recent_mape > {TRAINING_MAPE_PCT} * 1.2, false) AS retrain FROM latest, recent"""


def category_accuracy(model_runs: DataFrame, categories=TARGET_CATEGORIES, run_name: str = POOLED_RUN_NAME) -> DataFrame:
    """Per category: ``mape_<code>`` of the newest pooled-model run (null when absent)."""
    named = model_runs.filter(F.col("run_name") == run_name)
    newest = named.groupBy().agg(F.max(F.struct("started_at", "run_id")).alias("n")).select("n.run_id")
    vals = named.join(newest, "run_id", "left_semi").filter(F.col("metric").startswith("mape_"))
    return vals.groupBy(F.expr("substring(metric, 6)").alias("naics_code")).agg(F.min("value").alias("mape"))


def error_band_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band, tier, review flag and display text of each series' newest stored prediction."""
    latest = panel.latest_per_series(
        track_record(spark, data_dir).select("naics_code", "geo", "ref_date", "predicted_value")
    )
    acc = category_accuracy(read_table(spark, data_dir, "model_runs"))
    df = latest.join(acc, "naics_code", "left").withColumn("mape", F.coalesce(F.col("mape"), F.lit(DEFAULT_MAPE)))
    low, high = error_band(F.col("predicted_value"), F.col("mape"))
    return df.select(
        "naics_code", "geo", "ref_date", "mape",
        to_billions(F.col("predicted_value")).alias("forecast_billions"),
        to_billions(low).alias("low_billions"),
        to_billions(high).alias("high_billions"),
        confidence_tier(F.col("mape")).alias("tier"),
        review_flag(F.col("mape")).alias("review"),
        billions_text(F.col("predicted_value")).alias("display"),
        error_pct_text(F.col("mape")).alias("error_text"),
    )


ERROR_BAND_TIERS_SQL = f"""WITH {_TRACK_CTE},
latest AS (SELECT naics_code, geo, ref_date, predicted_value FROM track
           QUALIFY row_number() OVER (PARTITION BY naics_code, geo ORDER BY ref_date DESC) = 1),
newest_run AS (SELECT run_id FROM model_runs WHERE run_name = '{POOLED_RUN_NAME}'
               ORDER BY started_at DESC, run_id DESC LIMIT 1),
acc AS (SELECT substr(metric, 6) AS naics_code, min(value) AS mape FROM model_runs
        WHERE run_id IN (SELECT run_id FROM newest_run) AND starts_with(metric, 'mape_') GROUP BY 1),
j AS (SELECT l.*, coalesce(a.mape, {DEFAULT_MAPE}) AS mape FROM latest l LEFT JOIN acc a USING (naics_code))
SELECT naics_code, geo, ref_date, mape,
  {_sql.round_half_up('predicted_value / 1e6', 3)} AS forecast_billions,
  {_sql.round_half_up('predicted_value * (1 - mape) / 1e6', 3)} AS low_billions,
  {_sql.round_half_up('predicted_value * (1 + mape) / 1e6', 3)} AS high_billions,
  CASE WHEN mape < 0.04 THEN 'high' WHEN mape < 0.06 THEN 'moderate' ELSE 'low' END AS tier,
  mape >= 0.07 AS review,
  '$' || printf('%.2f', {_sql.round_half_up('predicted_value / 1e6', 2)}) || 'B' AS display,
  '±' || printf('%.1f', {_sql.round_half_up('mape * 100', 1)}) || '%' AS error_text
FROM j"""


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted-tree run with the lowest recorded MAPE."""
    return runs.best_run(_runs(spark, data_dir)).select("run_id", "run_name", "mape", "started_at", "cutoff")


_SCORES_CTE = """scores AS (
  SELECT run_id, arg_min(run_name, value) AS run_name, min(value) AS mape, arg_min(started_at, value) AS started_at,
    arg_min(cutoff, value) AS cutoff
  FROM model_runs WHERE metric = 'mape' AND value IS NOT NULL GROUP BY run_id
)"""
BEST_RUN_SQL = f"""WITH {_SCORES_CTE}
SELECT run_id, run_name, mape, started_at, cutoff FROM scores WHERE starts_with(run_name, 'xgboost')
ORDER BY mape, run_id LIMIT 1"""

HISTORY_CATEGORY, HISTORY_RUNS = "458", 6


def accuracy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six newest runs with a positive MAPE beside the clothing category's current MAPE."""
    return runs.accuracy_history(_runs(spark, data_dir), HISTORY_CATEGORY, HISTORY_RUNS)


ACCURACY_HISTORY_SQL = f"""WITH {_SCORES_CTE},
newest AS (SELECT run_id FROM model_runs WHERE run_name = '{POOLED_RUN_NAME}' ORDER BY started_at DESC, run_id DESC LIMIT 1),
cat AS (SELECT coalesce(max({_sql.round_half_up('value * 100', 2)}), {_sql.round_half_up(f'{DEFAULT_MAPE} * 100', 2)}) AS category_mape_pct
        FROM (SELECT min(value) AS value FROM model_runs
              WHERE run_id IN (SELECT run_id FROM newest) AND metric = 'mape_{HISTORY_CATEGORY}'))
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS position, run_id, run_name,
  {_sql.round_half_up('mape * 100', 2)} AS mape_pct, CAST(timezone('UTC', started_at) AS DATE) AS run_date, category_mape_pct
FROM scores, cat WHERE mape > 0 ORDER BY started_at DESC, run_id DESC LIMIT {HISTORY_RUNS}"""


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion improvement over the same-month-last-year baseline beside each category's error."""
    return runs.compare_to_baseline(_runs(spark, data_dir), TARGET_CATEGORIES)


_COMPARE_CTE = f"""{_SCORES_CTE},
champ AS (SELECT run_id, mape FROM scores WHERE run_name = '{POOLED_RUN_NAME}' ORDER BY started_at DESC, run_id DESC LIMIT 1),
base AS (SELECT mape FROM scores WHERE run_name = 'baseline_same_month_last_year' ORDER BY started_at DESC, run_id DESC LIMIT 1),
cats AS (SELECT unnest([{', '.join(f"'{c}'" for c in TARGET_CATEGORIES)}]) AS naics_code),
percat AS (SELECT substr(metric, 6) AS naics_code, min(value) AS cat_mape FROM model_runs
           WHERE run_id IN (SELECT run_id FROM champ) AND starts_with(metric, 'mape_') GROUP BY 1),
compare AS (
  SELECT c.naics_code, {_sql.round_half_up('coalesce(p.cat_mape, champ.mape) * 100', 1)} AS model_mape_pct,
    {_sql.round_half_up('base.mape * 100', 1)} AS naive_baseline_mape_pct,
    {_sql.round_half_up('(base.mape - champ.mape) / base.mape * 100', 1)} AS improvement_pct
  FROM champ, base, cats c LEFT JOIN percat p USING (naics_code)
)"""
COMPARE_TO_BASELINE_SQL = f"WITH {_COMPARE_CTE} SELECT * FROM compare"


def _json_number(col: str) -> F.Column:
    return F.when(F.col(col).isNull(), F.lit("null")).otherwise(F.format_string("%.1f", F.col(col)))


def baseline_comparison_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's baseline comparison as the tool's JSON reply, null fields kept.

    The reply is written like a default Python JSON encoder: ``", "`` and
    ``": "`` separators, one decimal per number and non-ASCII escaped.
    """
    cmp = compare_to_baseline(spark, data_dir)
    names = F.create_map(*[x for k, v in CATEGORY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    name = F.coalesce(names[F.col("naics_code")], F.col("naics_code"))
    interp = F.concat(
        F.lit("The forecasting model is "), F.coalesce(F.format_string("%.1f", "improvement_pct"), F.lit("None")),
        F.lit("% more accurate than a naive same-month-last-year estimate. For "), name,
        F.lit(" specifically, forecast error is \\u00b1"),
        F.coalesce(F.format_string("%.1f", "model_mape_pct"), F.lit("None")), F.lit("%."),
    )
    reply = F.concat(
        F.lit('{"category": "'), name, F.lit('", "model_mape_pct": '), _json_number("model_mape_pct"),
        F.lit(', "naive_baseline_mape_pct": '), _json_number("naive_baseline_mape_pct"),
        F.lit(', "improvement_pct": '), _json_number("improvement_pct"),
        F.lit(', "interpretation": "'), interp, F.lit('"}'),
    )
    out = cmp.select("naics_code", reply.alias("reply"))
    missing = spark.createDataFrame([(None, '{"error": "Could not retrieve model runs"}')],
                                    "naics_code string, reply string")
    fallback = missing.join(cmp.limit(1).select(F.lit(1).alias("_x")), how="left_anti")
    return out.unionByName(fallback)


_NAMES_SQL = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CATEGORY_NAMES.items())


def _jnum(c: str) -> str:
    return f"coalesce(printf('%.1f', {c}), 'null')"


BASELINE_COMPARISON_JSON_SQL = f"""WITH {_COMPARE_CTE},
named AS (SELECT *, CASE naics_code {_NAMES_SQL} ELSE naics_code END AS name FROM compare)
SELECT naics_code, '{{"category": "' || name || '", "model_mape_pct": ' || {_jnum('model_mape_pct')}
  || ', "naive_baseline_mape_pct": ' || {_jnum('naive_baseline_mape_pct')} || ', "improvement_pct": ' || {_jnum('improvement_pct')}
  || ', "interpretation": "The forecasting model is ' || coalesce(printf('%.1f', improvement_pct), 'None')
  || '% more accurate than a naive same-month-last-year estimate. For ' || name
  || ' specifically, forecast error is \\u00b1' || coalesce(printf('%.1f', model_mape_pct), 'None') || '%."}}' AS reply
FROM named
UNION ALL SELECT NULL, '{{"error": "Could not retrieve model runs"}}' WHERE NOT EXISTS (SELECT 1 FROM compare)"""


def register_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the lowest-MAPE boosted-tree run to the next version of a new version table."""
    lake = lakehouse(spark, data_dir)
    name = f"model_versions_{fresh_dir(spark, 'x').rsplit('-', 1)[-1]}"
    best = runs.best_run(_runs(spark, data_dir)).select(
        "run_id", "mape", F.lit(None).cast("string").alias("path")
    )
    row = runs.next_version(None, spark, best, F.col("path"))
    lake.append(row, "ml", name)
    versions = runs.with_alias(lake.read("ml", name))
    return versions.select("model", "version", "run_id", "mape", "alias", "promoted_at")


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean percent error, rows and errors present of the latest track record per month.

    The drift decision looks at the newest months; this shows the whole
    error path it is drawn from.
    """
    rec = track_record(spark, data_dir)
    return rec.groupBy("ref_date").agg(
        F.avg("pct_error").alias("mean_pct_error"), F.count(F.lit(1)).alias("rows"),
        F.count("pct_error").alias("scored_rows"),
    )


BACKTEST_BY_MONTH_SQL = f"""WITH {_TRACK_CTE}
SELECT ref_date, avg(pct_error) AS mean_pct_error, count(*) AS rows, count(pct_error) AS scored_rows
FROM track GROUP BY ref_date"""


def pending_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planners' forecast overrides still waiting for an actual value, and all overrides."""
    return track.pending_overrides(read_table(spark, data_dir, "forecast_overrides"))


PENDING_OVERRIDES_SQL = """
SELECT count(*) FILTER (WHERE actual_value IS NULL) AS pending, count(*) AS total FROM forecast_overrides"""


def error_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many actual values fell inside the published error band, per category and overall.

    Each row is judged by its own category's error; a band that holds fewer than
    expected is too narrow to publish.
    """
    acc = category_accuracy(read_table(spark, data_dir, "model_runs"))
    rows = track_record(spark, data_dir).filter(F.col("actual_value").isNotNull()).join(F.broadcast(acc), "naics_code", "left")
    rows = rows.withColumn("mape", F.coalesce("mape", F.lit(DEFAULT_MAPE)))
    inside = F.col("actual_value").between(*error_band(F.col("predicted_value"), F.col("mape")))
    each = rows.groupBy("naics_code").agg(F.max("mape").alias("mape"), F.count(F.lit(1)).alias("rows"), F.count_if(inside).alias("inside"))
    total = each.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "inside")])
    tier = F.when(F.col("mape").isNotNull(), confidence_tier(F.col("mape")))
    return each.unionByName(total, allowMissingColumns=True).select(
        "naics_code", "mape", tier.alias("tier"), "rows", "inside", F.try_divide("inside", "rows").alias("coverage"))


ERROR_BAND_COVERAGE_SQL = f"""WITH {_TRACK_CTE},
newest_run AS (SELECT run_id FROM model_runs WHERE run_name = '{POOLED_RUN_NAME}' ORDER BY started_at DESC, run_id DESC LIMIT 1),
acc AS (SELECT substr(metric, 6) AS naics_code, min(value) AS mape FROM model_runs
        WHERE run_id IN (SELECT run_id FROM newest_run) AND starts_with(metric, 'mape_') GROUP BY 1),
judged AS (SELECT t.*, coalesce(a.mape, {DEFAULT_MAPE}) AS mape FROM track t LEFT JOIN acc a USING (naics_code) WHERE actual_value IS NOT NULL),
counted AS (
  SELECT naics_code, CASE WHEN grouping(naics_code) = 0 THEN max(mape) END AS mape, count(*) AS rows,
    count(*) FILTER (WHERE actual_value BETWEEN predicted_value * (1 - mape) AND predicted_value * (1 + mape)) AS inside
  FROM judged GROUP BY GROUPING SETS ((naics_code), ())
)
SELECT naics_code, mape, CASE WHEN mape < 0.04 THEN 'high' WHEN mape < 0.06 THEN 'moderate' WHEN mape IS NOT NULL THEN 'low' END AS tier,
  rows, inside, CASE WHEN rows > 0 THEN inside / rows END AS coverage FROM counted"""


def score_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planners' overrides against actual sales and against the model's prediction.

    Actual values found in the track record are stored with the overrides;
    overrides without one stay pending.
    """
    track_rows = track_record(spark, data_dir).select(*track.TRACK_KEY, "predicted_value", F.col("actual_value").alias("_actual"))
    joined = read_table(spark, data_dir, "forecast_overrides").join(track_rows, list(track.TRACK_KEY), "left")
    scored = joined.withColumn("actual_value", F.coalesce("actual_value", "_actual")).drop("_actual")
    stored = lakehouse(spark, data_dir).write_snapshot(scored, "gold", "forecast_overrides")
    actual = F.col("actual_value")
    own, model = (F.abs(actual - F.col(c)) for c in ("override_value", "predicted_value"))
    verdict = (F.when(actual.isNull(), "pending").when(own.isNull() | model.isNull(), "unscored")
               .when(own < model, "better").when(own > model, "worse").otherwise("equal"))
    return stored.select(
        "override_id", "ref_date", "naics_code", "geo", "override_value", "predicted_value", "actual_value",
        (F.try_divide(own, F.abs(actual)) * 100).alias("override_error_pct"),
        (F.try_divide(model, F.abs(actual)) * 100).alias("model_error_pct"), verdict.alias("verdict"))


SCORE_OVERRIDES_SQL = f"""WITH {_TRACK_CTE},
known AS (SELECT o.override_id, o.ref_date, o.naics_code, o.geo, o.override_value, t.predicted_value,
            coalesce(o.actual_value, t.actual_value) AS actual_value
          FROM forecast_overrides o LEFT JOIN track t ON o.ref_date = t.ref_date AND o.naics_code = t.naics_code AND o.geo = t.geo),
errors AS (SELECT *, abs(actual_value - override_value) AS own, abs(actual_value - predicted_value) AS model FROM known)
SELECT override_id, ref_date, naics_code, geo, override_value, predicted_value, actual_value,
  CASE WHEN actual_value <> 0 THEN own / abs(actual_value) * 100 END AS override_error_pct,
  CASE WHEN actual_value <> 0 THEN model / abs(actual_value) * 100 END AS model_error_pct,
  CASE WHEN actual_value IS NULL THEN 'pending' WHEN own IS NULL OR model IS NULL THEN 'unscored'
    WHEN own < model THEN 'better' WHEN own > model THEN 'worse' ELSE 'equal' END AS verdict FROM errors"""


def restate_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track record with actual values and errors after restated sales; no prediction changes.

    The restated record is stored, so a later run starts from it.
    """
    lake = lakehouse(spark, data_dir)
    sales = load_retail_bronze(spark, data_dir).filter(F.col("value").isNotNull() & quality.allowed_status(F.col("status")))
    record = track_record(spark, data_dir).join(sales.select(*track.TRACK_KEY, F.col("value").alias("_sales")), list(track.TRACK_KEY), "left")
    newest = F.coalesce("_sales", "actual_value")
    out = record.select(
        *track.TRACK_KEY, "predicted_value", F.col("actual_value").alias("recorded_value"), newest.alias("actual_value"),
        (ape(F.col("actual_value"), F.col("predicted_value")) * 100).alias("recorded_error_pct"),
        (ape(newest, F.col("predicted_value")) * 100).alias("error_pct"), (~newest.eqNullSafe(F.col("actual_value"))).alias("restated"))
    return lake.write_snapshot(out, "gold", "restated_predictions")


RESTATE_TRACK_RECORD_SQL = f"""WITH {_TRACK_CTE}, {_BRONZE_CTE},
joined AS (
  SELECT t.ref_date, t.naics_code, t.geo, t.predicted_value, t.actual_value AS recorded_value, coalesce(b.value, t.actual_value) AS actual_value
  FROM track t LEFT JOIN bronze b ON b.ref_date = t.ref_date AND b.naics_code = t.naics_code AND b.geo = t.geo
    AND b.value IS NOT NULL AND (b.status IS NULL OR b.status IN ('A', 'B', 'C', 'D', 'E'))
)
SELECT *, CASE WHEN recorded_value <> 0 THEN abs(recorded_value - predicted_value) / abs(recorded_value) * 100 END AS recorded_error_pct,
  CASE WHEN actual_value <> 0 THEN abs(actual_value - predicted_value) / abs(actual_value) * 100 END AS error_pct,
  actual_value IS DISTINCT FROM recorded_value AS restated FROM joined"""


def audit_published_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every prediction changed after it was first published, and whether the first or the newest was closer."""
    return track.publication_audit(_history(spark, data_dir))


_ERROR_TO_ACTUAL = "CASE WHEN actual_value <> 0 THEN abs(actual_value - {0}) / abs(actual_value) * 100 END"
AUDIT_PUBLISHED_PREDICTIONS_SQL = f"""WITH {_TRACK_CTE},
steps AS (SELECT *, lag(predicted_value) OVER (PARTITION BY ref_date, naics_code, geo ORDER BY run_date) AS old
          FROM hist WHERE run_date IN (SELECT run_date FROM batch_ok)),
audit AS (
  SELECT ref_date, naics_code, geo, count(*) AS publications, min(run_date) AS first_run, max(run_date) AS newest_run,
    arg_min(predicted_value, run_date) AS first_prediction, arg_max(predicted_value, run_date) AS newest_prediction,
    count(*) FILTER (WHERE predicted_value <> old) AS changes FROM steps GROUP BY ref_date, naics_code, geo
)
SELECT audit.*, t.actual_value, {_ERROR_TO_ACTUAL.format('first_prediction')} AS first_error_pct,
  {_ERROR_TO_ACTUAL.format('newest_prediction')} AS newest_error_pct FROM audit JOIN track t USING (ref_date, naics_code, geo)"""


def demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one plan per series and month: planners' newest overrides over the model's forecasts."""
    return track.merged_plan(track_record(spark, data_dir), read_table(spark, data_dir, "forecast_overrides"))


DEMAND_PLAN_SQL = f"""WITH {_TRACK_CTE},
usable AS (SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY ref_date, naics_code, geo) - 1 AS superseded
           FROM forecast_overrides WHERE geo IS NOT NULL AND override_value IS NOT NULL
           WINDOW w AS (PARTITION BY ref_date, naics_code, geo ORDER BY created_at DESC, override_id DESC)),
planned AS (
  SELECT ref_date, naics_code, geo, t.predicted_value AS model_value, o.override_id, o.override_value, o.planner,
    coalesce(o.superseded, 0) AS superseded, coalesce(o.override_value, t.predicted_value) AS plan_value
  FROM track t FULL JOIN (SELECT * FROM usable WHERE place = 1) o USING (ref_date, naics_code, geo)
)
SELECT *, CASE WHEN model_value <> 0 THEN (plan_value - model_value) / abs(model_value) * 100 END AS change_pct FROM planned"""
