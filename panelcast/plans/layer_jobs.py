"""Jobs of the layered retail tables: landed rows to bronze, silver and gold.

Bronze holds typed landed rows with one newest revision per month, place
and code. Silver keeps the five target categories in the six major provinces
with usable status flags. Gold is the ten-feature table. Each job replaces
its table and returns it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from panelcast.constants import MAJOR_PROVINCES, TARGET_CATEGORIES
from panelcast.operators import features, metrics, profile, quality, runs
from panelcast.plans import _sql
from panelcast.session import fresh_dir, lake_root
from panelcast.sources import tables
from panelcast.sources.tables import Lakehouse

log = logging.getLogger(__name__)

LANDING_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("ref_date", StringType()),
    StructField("geo", StringType()),
    StructField("naics_code", StringType()),
    StructField("naics_description", StringType()),
    StructField("value", StringType()),
    StructField("status", StringType()),
    StructField("source_table", StringType()),
    StructField("pulled_at", StringType()),
])
LANDING_FILE_PATTERN = r"^statcan_retail_.*\.csv$"
LANDING_GLOB = "statcan_retail_*.csv"
AS_OF = "2026-03-01"
PREVIEW_CODE, PREVIEW_GEO, PREVIEW_ROWS = "445", "Ontario", 12
FEATURE_COLUMNS = (
    "ref_date", "geo", "naics_code", "naics_description", "value", "status",
    "lag_1m", "lag_2m", "lag_3m", "lag_6m", "lag_12m", "rolling_3m_avg", "rolling_6m_avg",
    "month", "naics_encoded", "geo_encoded",
)


def lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    return Lakehouse(spark, lake_root(spark, data_dir))


def landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed retail rows, read with the explicit text schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{data_dir.rstrip('/')}/retail_landing.parquet")


def cast_bronze_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with typed date, value and pull time; unreadable text becomes null."""
    return quality.cast_bronze(landing_rows(spark, data_dir))


_TYPED_CTE = f"""typed AS (
  SELECT file_name, landed_at, {_sql.parse_period('ref_date', trim=False)} AS ref_date, geo, naics_code, naics_description,
    {_sql.parse_number('value')} AS value, status, source_table,
    try_strptime(pulled_at, '%Y-%m-%d %H:%M:%S') AS pulled_at
  FROM retail_landing
)"""
CAST_BRONZE_TYPES_SQL = f"WITH {_TYPED_CTE} SELECT * FROM typed"

_TARGETS = ", ".join(f"'{c}'" for c in TARGET_CATEGORIES)
_MAJORS = ", ".join(f"'{g}'" for g in MAJOR_PROVINCES)
_ALLOW = f"naics_code IN ({_TARGETS}) AND geo IN ({_MAJORS}) AND (status IS NULL OR status IN ('A', 'B', 'C', 'D', 'E'))"


def clean_panel_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-list cleaning of typed landed rows."""
    return quality.clean_panel(cast_bronze_types(spark, data_dir))


CLEAN_PANEL_ALLOWLIST_SQL = f"""WITH {_TYPED_CTE}
SELECT ref_date, geo, naics_code, naics_description, value, status FROM typed WHERE {_ALLOW}"""


def drop_suppressed_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed rows without suppressed, unreliable or unavailable flags."""
    return quality.drop_suppressed(cast_bronze_types(spark, data_dir))


DROP_SUPPRESSED_DENYLIST_SQL = f"""WITH {_TYPED_CTE}
SELECT * FROM typed WHERE status IS NULL OR status NOT IN ('x', 'F', '..')"""


def landing_drop_rules():
    """The named drop rules checked on typed landed rows."""
    rules = dict(quality.bronze_drop_rules())
    rules["target_categories"] = F.col("naics_code").isin(*TARGET_CATEGORIES)
    rules["major_provinces"] = F.col("geo").isin(*MAJOR_PROVINCES)
    return rules


def expect_or_drop_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each drop rule, and rows passing all of them; :func:`surviving_rows` returns the latter."""
    return quality.rule_counts(cast_bronze_types(spark, data_dir), landing_drop_rules())


def surviving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed landed rows passing every drop rule."""
    return quality.expect_or_drop(cast_bronze_types(spark, data_dir), landing_drop_rules())


_KNOWN = ", ".join(f"'{g}'" for g in quality.KNOWN_PLACES)
_RULES_SQL = {
    "valid_date": "ref_date IS NOT NULL",
    "positive_or_suppressed": "(value > 0 OR status IS NOT NULL)",
    "known_geography": f"geo IN ({_KNOWN})",
    "target_categories": f"naics_code IN ({_TARGETS})",
    "major_provinces": f"geo IN ({_MAJORS})",
}
EXPECT_OR_DROP_RULES_SQL = f"""WITH {_TYPED_CTE},
kept AS (SELECT count(*) FILTER (WHERE {' AND '.join(f'coalesce({r}, false)' for r in _RULES_SQL.values())}) AS kept FROM typed)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS rule, (SELECT count(*) FILTER (WHERE NOT coalesce({r}, false)) FROM typed) AS broken, kept FROM kept"
    for name, r in _RULES_SQL.items()
)


def future_check(typed: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row: ``as_of``, rows dated after it, and whether the update must abort."""
    as_of_col = F.lit(as_of).cast("date")
    return typed.agg(F.count_if(F.col("ref_date") > as_of_col).alias("future_rows")).select(
        as_of_col.alias("as_of"), "future_rows", (F.col("future_rows") > 0).alias("abort")
    )


def expect_or_fail_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail-rule check over the unfiltered typed landed rows, before any write."""
    return future_check(cast_bronze_types(spark, data_dir))


EXPECT_OR_FAIL_FUTURE_SQL = f"""WITH {_TYPED_CTE}
SELECT DATE '{AS_OF}' AS as_of, count(*) FILTER (WHERE ref_date > DATE '{AS_OF}') AS future_rows,
  count(*) FILTER (WHERE ref_date > DATE '{AS_OF}') > 0 AS abort FROM typed"""


def bronze_rows(landed: DataFrame) -> DataFrame:
    """Bronze rows from landed rows: matching files only, typed, newest revision per key."""
    files = landed.filter(F.col("file_name").rlike(LANDING_FILE_PATTERN))
    merged = quality.newest_revision(quality.cast_bronze(files))
    return merged.select(*quality.BRONZE_COLUMNS)


def load_retail_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bronze snapshot of the landed files, one newest revision per month, place and code.

    A landed row dated in the future aborts the load before anything is written.
    To load the other files nevertheless, see :func:`panelcast.plans.landing_jobs.load_landed_files`.
    """
    lake, landed = lakehouse(spark, data_dir), landing_rows(spark, data_dir)
    dates = quality.cast_bronze(landed.filter(F.col("file_name").rlike(LANDING_FILE_PATTERN)))
    quality.expect_or_fail(dates, quality.future_date_rule(F.lit(AS_OF).cast("date")))
    out = lake.write_snapshot(bronze_rows(landed), "bronze", "retail")
    log.info("bronze retail rows loaded: %d", out.count())
    return out


_BRONZE_CTE = f"""{_TYPED_CTE},
bronze AS (
  SELECT ref_date, geo, naics_code, naics_description, value, status, source_table, pulled_at FROM typed
  WHERE regexp_full_match(file_name, 'statcan_retail_.*\\.csv')
  QUALIFY row_number() OVER (PARTITION BY ref_date, geo, naics_code ORDER BY pulled_at DESC NULLS LAST,
    landed_at DESC NULLS LAST, value DESC NULLS LAST, file_name DESC NULLS LAST, naics_description DESC NULLS LAST,
    status DESC NULLS LAST, source_table DESC NULLS LAST) = 1
)"""
LOAD_RETAIL_BRONZE_SQL = f"WITH {_BRONZE_CTE} SELECT * FROM bronze"


def retail_bronze_to_silver(spark: SparkSession, data_dir: str, bronze: DataFrame | None = None) -> DataFrame:
    """Batch silver table: target categories, major provinces and usable status flags.

    The landed files are loaded first, unless the ``bronze`` table of a load is given.
    """
    lake = lakehouse(spark, data_dir)
    bronze = load_retail_bronze(spark, data_dir) if bronze is None else bronze
    return lake.write_snapshot(quality.clean_panel(bronze), "silver", "retail")


_SILVER_CTE = f"""{_BRONZE_CTE},
silver AS (SELECT ref_date, geo, naics_code, naics_description, value, status FROM bronze WHERE {_ALLOW})"""
RETAIL_BRONZE_TO_SILVER_SQL = f"WITH {_SILVER_CTE} SELECT * FROM silver"


def gold_features(silver: DataFrame) -> DataFrame:
    """The ten-feature table of silver rows with a date."""
    feats = features.build_feature_table(silver.filter(F.col("ref_date").isNotNull()))
    return feats.select(*FEATURE_COLUMNS)


#: Folders whose feature table was built in this session, so that no job reads one of older data.
_BUILT: set[str] = set()


def _in_session(lake: Lakehouse) -> str:
    return f"{lake.spark.sparkContext.applicationId} {lake.root}"


def silver_to_feature_table(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Gold feature table: lags, trailing means, month and encodings past the warm-up.

    The silver table is made anew first, unless it is given.
    """
    lake = lakehouse(spark, data_dir)
    silver = retail_bronze_to_silver(spark, data_dir) if silver is None else silver
    gold = lake.write_snapshot(gold_features(silver), "gold", "features")
    _BUILT.add(_in_session(lake))
    return gold


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold feature table as last built in this session; built from the data folder when it was not yet."""
    lake = lakehouse(spark, data_dir)
    if _in_session(lake) not in _BUILT:
        silver_to_feature_table(spark, data_dir)
    return lake.read("gold", "features")


_GW = "PARTITION BY naics_code, geo ORDER BY ref_date"
_GOLD_CTE = f"""{_SILVER_CTE},
gold_windows AS (
  SELECT *, lag(value, 1) OVER ({_GW}) AS lag_1m, lag(value, 2) OVER ({_GW}) AS lag_2m,
    lag(value, 3) OVER ({_GW}) AS lag_3m, lag(value, 6) OVER ({_GW}) AS lag_6m, lag(value, 12) OVER ({_GW}) AS lag_12m,
    {_sql.rolling_mean('value', _GW, 3)} AS rolling_3m_avg, {_sql.rolling_mean('value', _GW, 6)} AS rolling_6m_avg
  FROM silver WHERE ref_date IS NOT NULL
),
gold AS (
  SELECT ref_date, geo, naics_code, naics_description, value, status, lag_1m, lag_2m, lag_3m, lag_6m, lag_12m,
    rolling_3m_avg, rolling_6m_avg, CAST(month(ref_date) AS INTEGER) AS month,
    CAST(list_position([{_TARGETS}], naics_code) AS INTEGER) AS naics_encoded,
    CAST(list_position([{_MAJORS}], geo) AS INTEGER) AS geo_encoded
  FROM gold_windows WHERE lag_12m IS NOT NULL AND NOT isnan(lag_12m)
)"""
SILVER_TO_FEATURE_TABLE_SQL = f"WITH {_GOLD_CTE} SELECT * FROM gold"


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the bronze retail table."""
    return profile.profile_table(load_retail_bronze(spark, data_dir))


PROFILE_TABLE_SQL = f"""WITH {_BRONZE_CTE}
SELECT count(*) AS rows, CAST(8 AS INTEGER) AS columns, min(ref_date) AS min_date, max(ref_date) AS max_date,
  count(DISTINCT naics_code) AS distinct_codes, count(DISTINCT geo) AS distinct_places, count(value) AS non_null_values
FROM bronze"""


def baseline_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-month and same-month-last-year MAPE per category over the gold feature table."""
    return metrics.baseline_scores_by_category(silver_to_feature_table(spark, data_dir))


def _ape_sql(actual: str, pred: str) -> str:
    return f"CASE WHEN {actual} IS NOT NULL AND {actual} <> 0 AND {pred} IS NOT NULL THEN abs({actual} - {pred}) / abs({actual}) END"


BASELINE_SCORES_BY_CATEGORY_SQL = f"""WITH {_GOLD_CTE}
SELECT naics_code, avg({_ape_sql('value', 'lag_1m')}) AS mape_last_month,
  avg({_ape_sql('value', 'lag_12m')}) AS mape_same_month_last_year
FROM gold GROUP BY naics_code"""


def freshness(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """``(layer, latest_date, row_count)`` for the silver and gold tables."""
    def one(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(F.lit(layer).alias("layer"), F.max("ref_date").alias("latest_date"),
                      F.count(F.lit(1)).alias("row_count"))
    return one(silver, "silver").unionByName(one(gold, "gold"))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest month and row count of the silver and gold retail tables.

    Also registers the SQL table function ``data_freshness()`` over the
    written tables.
    """
    gold = silver_to_feature_table(spark, data_dir)
    lake = lakehouse(spark, data_dir)
    from panelcast.plans.sql_functions import register_data_freshness

    register_data_freshness(spark, lake.location("silver", "retail"), lake.location("gold", "features"))
    return freshness(lake.read("silver", "retail"), gold)


DATA_FRESHNESS_SQL = f"""WITH {_GOLD_CTE}
SELECT 'silver' AS layer, max(ref_date) AS latest_date, count(*) AS row_count FROM silver
UNION ALL SELECT 'gold', max(ref_date), count(*) FROM gold"""


def preview_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twelve months of food and beverage in Ontario from the silver table."""
    silver = retail_bronze_to_silver(spark, data_dir)
    one = silver.filter((F.col("naics_code") == PREVIEW_CODE) & (F.col("geo") == PREVIEW_GEO)
                        & F.col("ref_date").isNotNull())
    return one.orderBy("ref_date").limit(PREVIEW_ROWS).select(*quality.SILVER_COLUMNS)


PREVIEW_SERIES_SQL = f"""WITH {_SILVER_CTE}
SELECT ref_date, geo, naics_code, naics_description, value, status FROM silver
WHERE naics_code = '{PREVIEW_CODE}' AND geo = '{PREVIEW_GEO}' AND ref_date IS NOT NULL ORDER BY ref_date LIMIT {PREVIEW_ROWS}"""


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of three naive forecasts over the gold table, each recorded as a run."""
    scores = metrics.baseline_scores(silver_to_feature_table(spark, data_dir))
    record_baselines(spark, data_dir, scores)
    return scores


BASELINE_REPORT_SQL = f"""WITH {_GOLD_CTE} """ + " UNION ALL ".join(
    f"SELECT '{name}' AS baseline, avg({_ape_sql('value', col)}) AS mape, count({_ape_sql('value', col)}) AS rows FROM gold"
    for name, col in metrics.BASELINES.items()
)


def record_baselines(spark: SparkSession, data_dir: str, scores: DataFrame) -> DataFrame:
    """Append one run per baseline (``baseline_<name>``, metric ``mape``) in one write; return those rows."""
    lake = lakehouse(spark, data_dir)
    gold = lake.read("gold", "features")
    cutoff = gold.agg(F.max("ref_date").alias("cutoff"))
    ids = {r["baseline"]: runs.new_run_id() for r in scores.select("baseline").collect()}
    id_col = F.create_map(*[x for k, v in ids.items() for x in (F.lit(k), F.lit(v))])[F.col("baseline")]
    rows = scores.crossJoin(F.broadcast(cutoff)).select(
        id_col.alias("run_id"),
        F.concat(F.lit("baseline_"), F.col("baseline")).alias("run_name"),
        F.current_timestamp().alias("started_at"),
        F.col("cutoff"),
        F.lit("mape").alias("metric"),
        F.col("mape").cast("double").alias("value"),
        F.create_map().cast("map<string,string>").alias("params"),
        F.create_map().cast("map<string,string>").alias("tags"),
    )
    lake.append(rows, "ml", "runs")
    return lake.read("ml", "runs", runs.RUN_SCHEMA).filter(F.col("run_id").isin(*ids.values()))


def record_baseline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run records appended for the three baselines: run name, metric and value per run."""
    scores = metrics.baseline_scores(silver_to_feature_table(spark, data_dir))
    return record_baselines(spark, data_dir, scores)


#: The tables of a new lakehouse, by layer, with their columns.
LAYER_TABLES = {
    "bronze": {
        "demand_statcan_retail": "ref_date date, geo string, naics_code string, naics_description string, value double, "
                                 "status string, source_table string, pulled_at timestamp",
        "demand_signals": "ref_date date, geo string, naics_code string, signal_name string, signal_value double, source string, "
                          "pulled_at timestamp",
    },
    "silver": {"demand_retail_monthly": "ref_date date, geo string, naics_code string, naics_description string, value double, status string"},
    "gold": {
        "demand_feature_table": "ref_date date, geo string, naics_code string, naics_description string, value double, status string, "
                                "lag_1m double, lag_2m double, lag_3m double, lag_6m double, lag_12m double, rolling_3m_avg double, "
                                "rolling_6m_avg double, month int, naics_encoded int, geo_encoded int",
        "demand_predictions": "ref_date date, naics_code string, category_name string, geo string, actual_value double, "
                              "predicted_value double, abs_error double, pct_error double, model_version string, run_date date",
    },
    "governance": {
        "ai_decision_log": "decision_id string, logged_at timestamp, agent_name string, action string, details string, model_version string",
        "tool_call_history": "call_id string, called_at timestamp, agent_name string, tool_name string, parameters string, result_summary string",
    },
}


def init_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a new lakehouse that holds only the bronze sales so far; list its layers, tables, columns and rows."""
    lake = Lakehouse(spark, fresh_dir(spark, "lakehouse"))
    lake.write_snapshot(load_retail_bronze(spark, data_dir), "bronze", "demand_statcan_retail")
    return tables.init_layers(lake, LAYER_TABLES)
