"""Jobs over the raw retail feed: the open-ended panel of every code and place.

The raw feed holds every level of place and industry. These jobs build a
clean panel from it and compute features, splits and naive baselines for all
of its series at once, plus profiles and code-hierarchy views of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.constants import FEATURES
from panelcast.functions import extract_code, parse_period, remap_code
from panelcast.operators import conform, features, metrics, panel, profile
from panelcast.plans import _sql
from panelcast.session import fresh_dir, read_table
from panelcast.sources.files import write_csv

PULLED_AT = "2026-03-01 00:00:00"
PERIOD_START, PERIOD_END = "2025-01-01", "2026-02-01"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_feed")


def retail_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean monthly panel: one value per (naics_code, geo, ref_date) of the raw feed."""
    return panel.retail_panel(_feed(spark, data_dir))


RETAIL_PANEL_SQL = f"WITH {_sql.panel_cte()} SELECT naics_code, geo, ref_date, value, status FROM panel"

_W = "PARTITION BY naics_code, geo ORDER BY ref_date"


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values 1, 2, 3, 6 and 12 rows back in each series, for every panel row."""
    return features.lag_features(retail_panel(spark, data_dir))


LAG_FEATURES_SQL = f"""WITH {_sql.panel_cte()}
SELECT naics_code, geo, ref_date, value, status,
  lag(value, 1) OVER ({_W}) AS lag_1m, lag(value, 2) OVER ({_W}) AS lag_2m, lag(value, 3) OVER ({_W}) AS lag_3m,
  lag(value, 6) OVER ({_W}) AS lag_6m, lag(value, 12) OVER ({_W}) AS lag_12m
FROM panel"""


def lag_features_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values exactly 1, 2, 3, 6 and 12 calendar months back, null when that month is missing."""
    return features.lag_features(retail_panel(spark, data_dir), calendar=True)


_CAL = "PARTITION BY naics_code, geo ORDER BY year(ref_date) * 12 + month(ref_date)"
LAG_FEATURES_CALENDAR_SQL = f"""WITH {_sql.panel_cte()}
SELECT naics_code, geo, ref_date, value, status,
  {', '.join(f"max(value) OVER ({_CAL} RANGE BETWEEN {k} PRECEDING AND {k} PRECEDING) AS lag_{k}m" for k in (1, 2, 3, 6, 12))}
FROM panel"""


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three- and six-row means, excluding the current row, for every panel row."""
    return features.rolling_features(retail_panel(spark, data_dir))


ROLLING_FEATURES_SQL = f"""WITH {_sql.panel_cte()}
SELECT naics_code, geo, ref_date, value, status,
  {_sql.rolling_mean('value', _W, 3)} AS rolling_3m_avg, {_sql.rolling_mean('value', _W, 6)} AS rolling_6m_avg
FROM panel"""


def feature_table_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-feature table for every series of the panel, past each series' warm-up."""
    out = features.build_panel_feature_table(retail_panel(spark, data_dir))
    return out.select(
        "naics_code", "geo", "ref_date", "value", "status", "lag_1m", "lag_2m", "lag_3m", "lag_6m", "lag_12m",
        "rolling_3m_avg", "rolling_6m_avg", "month", "naics_encoded", "geo_encoded",
    )


_FEATURE_PANEL_CTE = f"""{_sql.panel_cte()},
panel_windows AS (
  SELECT naics_code, geo, ref_date, value, status,
    lag(value, 1) OVER ({_W}) AS lag_1m, lag(value, 2) OVER ({_W}) AS lag_2m, lag(value, 3) OVER ({_W}) AS lag_3m,
    lag(value, 6) OVER ({_W}) AS lag_6m, lag(value, 12) OVER ({_W}) AS lag_12m,
    {_sql.rolling_mean('value', _W, 3)} AS rolling_3m_avg, {_sql.rolling_mean('value', _W, 6)} AS rolling_6m_avg
  FROM panel
),
code_rank AS (SELECT naics_code, CAST(row_number() OVER (ORDER BY naics_code) AS INTEGER) AS naics_encoded
              FROM (SELECT DISTINCT naics_code FROM panel)),
geo_rank AS (SELECT geo, CAST(row_number() OVER (ORDER BY geo) AS INTEGER) AS geo_encoded
             FROM (SELECT DISTINCT geo FROM panel)),
feature_panel AS (
  SELECT w.*, CAST(month(w.ref_date) AS INTEGER) AS month, c.naics_encoded, g.geo_encoded
  FROM panel_windows w JOIN code_rank c USING (naics_code) JOIN geo_rank g USING (geo)
  WHERE w.lag_12m IS NOT NULL AND NOT isnan(w.lag_12m)
)"""

FEATURE_TABLE_PANEL_SQL = f"""WITH {_FEATURE_PANEL_CTE}
SELECT naics_code, geo, ref_date, value, status, lag_1m, lag_2m, lag_3m, lag_6m, lag_12m,
  rolling_3m_avg, rolling_6m_avg, month, naics_encoded, geo_encoded FROM feature_panel"""


def baseline_scores_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of the three naive forecasts over every series of the panel's feature table."""
    return metrics.baseline_scores(feature_table_panel(spark, data_dir))


def _baseline_sql(source: str, actual: str = "value") -> str:
    parts = []
    for name, col in metrics.BASELINES.items():
        e = f"abs({actual} - {col}) / abs({actual})"
        cond = f"{actual} IS NOT NULL AND {actual} <> 0 AND {col} IS NOT NULL"
        parts.append(
            f"SELECT '{name}' AS baseline, avg(CASE WHEN {cond} THEN {e} END) AS mape, "
            f"count(CASE WHEN {cond} THEN 1 END) AS rows FROM {source}"
        )
    return " UNION ALL ".join(parts)


BASELINE_SCORES_PANEL_SQL = f"WITH {_FEATURE_PANEL_CTE} {_baseline_sql('feature_panel')}"


def time_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test label of each panel feature row by a cutoff twelve months before the latest date."""
    out = features.time_holdout_split(feature_table_panel(spark, data_dir))
    return out.select("naics_code", "geo", "ref_date", "cutoff", "split")


TIME_HOLDOUT_SPLIT_SQL = f"""WITH {_FEATURE_PANEL_CTE},
cut AS (SELECT CAST(max(ref_date) - INTERVAL 12 MONTH AS DATE) AS cutoff FROM feature_panel)
SELECT naics_code, geo, ref_date, cutoff, CASE WHEN ref_date <= cutoff THEN 'train' ELSE 'test' END AS split
FROM feature_panel, cut"""


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows dated January 2025 to February 2026 inclusive."""
    return features.filter_period(retail_panel(spark, data_dir), PERIOD_START, PERIOD_END)


FILTER_PERIOD_SQL = f"""WITH {_sql.panel_cte()}
SELECT naics_code, geo, ref_date, value, status FROM panel
WHERE ref_date >= DATE '{PERIOD_START}' AND ref_date <= DATE '{PERIOD_END}'"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the panel feature rows with all ten model features present."""
    return features.complete_rows(feature_table_panel(spark, data_dir), FEATURES).select("naics_code", "geo", "ref_date")


DROP_INCOMPLETE_SQL = f"""WITH {_FEATURE_PANEL_CTE}
SELECT naics_code, geo, ref_date FROM feature_panel
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURES)}
  AND {' AND '.join(f'NOT isnan({c})' for c in FEATURES[:7])}"""


def latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest feature row of every series of the panel, as a whole row."""
    feats = feature_table_panel(spark, data_dir).select(
        "naics_code", "geo", "ref_date", "value", "lag_1m", "lag_12m", "rolling_3m_avg"
    )
    return panel.latest_per_series(feats)


LATEST_PER_SERIES_SQL = f"""WITH {_FEATURE_PANEL_CTE}
SELECT naics_code, geo, ref_date, value, lag_1m, lag_12m, rolling_3m_avg FROM feature_panel
QUALIFY row_number() OVER (PARTITION BY naics_code, geo ORDER BY ref_date DESC) = 1"""


def count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-feed row counts by source table and status flag; null is a group."""
    return profile.count_by(_feed(spark, data_dir), ["source_table", "status"])


COUNT_BY_STATUS_SQL = "SELECT source_table, status, count(*) AS rows FROM retail_feed GROUP BY source_table, status"


def suppression_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppressed-row count and rate per place, flagging places above the exclusion rate."""
    return profile.suppression_profile(_feed(spark, data_dir))


SUPPRESSION_PROFILE_SQL = """
SELECT geo, count(*) AS rows, count(*) FILTER (WHERE status = 'x') AS suppressed,
  count(*) FILTER (WHERE status = 'x') / count(*) AS rate, count(*) FILTER (WHERE status = 'x') / count(*) > 0.65 AS excluded
FROM retail_feed GROUP BY geo"""


def extract_naics_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry code derived from each distinct industry label."""
    labels = _feed(spark, data_dir).select("naics_label").distinct()
    return labels.withColumn("naics_code", extract_code(F.col("naics_label")))


EXTRACT_NAICS_CODE_SQL = f"""
SELECT naics_label, {_sql.extract_code('naics_label')} AS naics_code FROM (SELECT DISTINCT naics_label FROM retail_feed)"""


def remap_code_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-classification code of each extracted code; other codes unchanged."""
    return extract_naics_code(spark, data_dir).withColumn("new_code", remap_code(F.col("naics_code")))


REMAP_CODE_VINTAGE_SQL = f"""
SELECT naics_label, naics_code,
  CASE naics_code WHEN '446' THEN '456' WHEN '447' THEN '457' WHEN '448' THEN '458' WHEN '452' THEN '455' ELSE naics_code END
  AS new_code
FROM ({EXTRACT_NAICS_CODE_SQL})"""


def filter_subnational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-feed rows without the national total and city rows."""
    return conform.filter_subnational(_feed(spark, data_dir))


FILTER_SUBNATIONAL_SQL = "SELECT * FROM retail_feed WHERE geo IS NULL OR (geo <> 'Canada' AND NOT contains(geo, ','))"


def parse_period_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct period text of the raw feed and the date it reads as."""
    texts = _feed(spark, data_dir).select(F.col("ref_date").alias("ref_date_text")).distinct()
    return texts.withColumn("ref_date", parse_period(F.col("ref_date_text")))


PARSE_PERIOD_TEXT_SQL = f"""
SELECT ref_date_text, {_sql.parse_period('ref_date_text')} AS ref_date
FROM (SELECT DISTINCT ref_date AS ref_date_text FROM retail_feed)"""


def union_retail_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry and e-commerce sources stacked by column name, e-commerce coded 454."""
    return conform.union_retail_sources(_feed(spark, data_dir))


UNION_RETAIL_SOURCES_SQL = f"""
SELECT ref_date, geo, naics_label, {_sql.extract_code('naics_label')} AS naics_code, value, status, source_table
FROM retail_feed WHERE source_table = '20100056'
UNION ALL
SELECT ref_date, geo, NULL AS naics_label, '454' AS naics_code, value, status, source_table
FROM retail_feed WHERE source_table = '20100057'"""


def _conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_retail(_feed(spark, data_dir), F.to_timestamp(F.lit(PULLED_AT)), label_col="naics_label")


def conform_retail_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw download rows conformed to the eight landed columns, also written as CSV with a header."""
    out = _conformed(spark, data_dir)
    write_csv(out, fresh_dir(spark, "landing-retail"))
    return out


_CONFORMED_CTE = f"""conformed AS (
  SELECT {_sql.parse_period('ref_date')} AS ref_date, geo, {_sql.retail_code('naics_label', 'source_table')} AS naics_code,
    naics_label AS naics_description, value, status, source_table, TIMESTAMP '{PULLED_AT}' AS pulled_at
  FROM retail_feed WHERE geo IS NULL OR (geo <> 'Canada' AND NOT contains(geo, ','))
)"""
CONFORM_RETAIL_FEED_SQL = f"WITH {_CONFORMED_CTE} SELECT * FROM conformed WHERE naics_code IS NOT NULL"


def deepest_code_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, month and three-digit branch, the row with the deepest code."""
    return panel.deepest_code_per_branch(_conformed(spark, data_dir))


DEEPEST_CODE_PER_BRANCH_SQL = f"""WITH {_CONFORMED_CTE}
SELECT geo, ref_date, substr(naics_code, 1, 3) AS branch, naics_code, value
FROM conformed WHERE naics_code IS NOT NULL AND ref_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY geo, ref_date, substr(naics_code, 1, 3)
  ORDER BY length(naics_code) DESC, naics_code DESC, value DESC NULLS LAST) = 1"""


def rollup_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of values per place, month and three-digit code prefix, parents and children alike."""
    return panel.rollup_code_prefix(_conformed(spark, data_dir))


ROLLUP_CODE_PREFIX_SQL = f"""WITH {_CONFORMED_CTE}
SELECT geo, ref_date, substr(naics_code, 1, 3) AS naics_3, coalesce(sum(value), 0) AS value_sum
FROM conformed WHERE naics_code IS NOT NULL AND ref_date IS NOT NULL GROUP BY ALL"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series of the panel: first and last month, months present and months missing in between.

    Late starts and gaps shift row-based lags, so this is the check to run
    before trusting ``lag_12m`` as a same-month-last-year value.
    """
    from panelcast.operators.features import month_index

    p = retail_panel(spark, data_dir)
    agg = p.groupBy("naics_code", "geo").agg(
        F.min("ref_date").alias("first_month"), F.max("ref_date").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        (F.max(month_index(F.col("ref_date"))) - F.min(month_index(F.col("ref_date"))) + 1).alias("_span"),
    )
    return agg.select("naics_code", "geo", "first_month", "last_month", "months",
                      (F.col("_span") - F.col("months")).alias("missing_months"))


SERIES_COVERAGE_SQL = f"""WITH {_sql.panel_cte()}
SELECT naics_code, geo, min(ref_date) AS first_month, max(ref_date) AS last_month, count(*) AS months,
  max(year(ref_date) * 12 + month(ref_date)) - min(year(ref_date) * 12 + month(ref_date)) + 1 - count(*) AS missing_months
FROM panel GROUP BY naics_code, geo"""
