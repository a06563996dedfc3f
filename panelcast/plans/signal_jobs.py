"""Jobs of the external signals: price index, fuel prices and search interest.

Each feed is conformed to the long signal layout and landed as CSV; bronze
reloads their union; silver aligns them to provinces; gold widens and lags
them beside the feature table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.constants import FUEL_CITY_PROVINCES, PRICE_GROUP_CODES, SIGNAL_NAMES, TARGET_CATEGORIES, TREND_KEYWORD_CODES
from panelcast.functions import parse_timestamp
from panelcast.operators import profile, signals
from panelcast.plans import _sql
from panelcast.plans.layer_jobs import _GOLD_CTE, _MAJORS, lakehouse, silver_to_feature_table
from panelcast.session import fresh_dir, read_table
from panelcast.sources.files import write_csv

log = logging.getLogger(__name__)

PULLED_AT = "2026-03-01 00:00:00"
LAG_COLUMNS = tuple(f"{n}_lag1" for n in SIGNAL_NAMES)


def _pulled_at():
    return F.to_timestamp(F.lit(PULLED_AT))


def _price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.conform_price_index(read_table(spark, data_dir, "price_index_feed"), _pulled_at())


def _fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.regional_price_mean(read_table(spark, data_dir, "fuel_price_feed"), _pulled_at())


def _trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.conform_search_trends(read_table(spark, data_dir, "search_interest"), _pulled_at())


def collect_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price index rows as provincial category signals, landed as CSV with a header."""
    out = _price_index(spark, data_dir)
    write_csv(out, fresh_dir(spark, "landing-cpi"))
    return out


def _case(mapping, col: str) -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items()) + " END"


_CPI_CTE = f"""cpi AS (
  SELECT * FROM (SELECT {_sql.parse_period('ref_date')} AS ref_date, geo, {_case(PRICE_GROUP_CODES, 'product_group')} AS naics_code,
    'cpi' AS signal_name, value AS signal_value, 'statcan_18100004' AS source, TIMESTAMP '{PULLED_AT}' AS pulled_at
    FROM price_index_feed)
  WHERE naics_code IS NOT NULL AND geo IN ({_MAJORS}) AND ref_date >= DATE '2017-01-01'
)"""
COLLECT_PRICE_INDEX_SQL = f"WITH {_CPI_CTE} SELECT * FROM cpi"


def collect_fuel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean regular unleaded price per province and month for every category, landed as CSV."""
    out = _fuel(spark, data_dir)
    write_csv(out, fresh_dir(spark, "landing-fuel"))
    return out


_CATS = ", ".join(f"'{c}'" for c in TARGET_CATEGORIES)
_FUEL_CTE = f"""fuel_rows AS (
  SELECT * FROM (SELECT {_sql.parse_period('ref_date')} AS ref_date, {_case(FUEL_CITY_PROVINCES, 'geo')} AS province, value
    FROM fuel_price_feed WHERE contains(fuel_type, 'Regular unleaded'))
  WHERE province IS NOT NULL AND ref_date >= DATE '2017-01-01'
),
fuel_mean AS (SELECT ref_date, province AS geo, avg(value) AS signal_value FROM fuel_rows GROUP BY ref_date, province),
fuel AS (
  SELECT ref_date, geo, c.naics_code, 'gas_price_cents_per_litre' AS signal_name, signal_value,
    'statcan_18100001' AS source, TIMESTAMP '{PULLED_AT}' AS pulled_at
  FROM fuel_mean, (SELECT unnest([{_CATS}]) AS naics_code) c
)"""
COLLECT_FUEL_PRICES_SQL = f"WITH {_FUEL_CTE} SELECT * FROM fuel"


def collect_search_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """National search interest of the mapped keywords as long signal rows, landed as CSV."""
    out = _trends(spark, data_dir)
    write_csv(out, fresh_dir(spark, "landing-trends"))
    return out


_TRENDS_CTE = f"""trends AS (
  SELECT ref_date, 'Canada' AS geo, {_case(TREND_KEYWORD_CODES, 'keyword')} AS naics_code,
    'trends_' || replace(keyword, ' ', '_') AS signal_name, CAST(interest AS DOUBLE) AS signal_value,
    'google_trends' AS source, TIMESTAMP '{PULLED_AT}' AS pulled_at
  FROM search_interest WHERE keyword IN ({', '.join(f"'{k}'" for k in TREND_KEYWORD_CODES)})
)"""
COLLECT_SEARCH_TRENDS_SQL = f"WITH {_TRENDS_CTE} SELECT * FROM trends"


#: Per landed file that lacks them: the value column, signal name and source. Other files carry their own.
LANDED_SIGNALS = {"cpi.csv": ("cpi_value", "cpi", "statcan_18100004")}


def conform_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed signal row, of any feed, in the seven-column long layout."""
    landed = read_table(spark, data_dir, "signal_landing")
    own = ~F.coalesce(F.col("file_name").isin(*LANDED_SIGNALS), F.lit(False))
    pulled = parse_timestamp(F.col("pulled_at"))
    out = signals.conform_signal(landed.filter(own), "signal_value", F.col("signal_name"), F.col("source"), pulled)
    for file, (value, name, source) in LANDED_SIGNALS.items():
        out = out.unionByName(signals.conform_signal(landed.filter(F.col("file_name") == file), value, name, source, pulled))
    return out


CONFORM_SIGNAL_SQL = f"""
SELECT {_sql.parse_period('ref_date', trim=False)} AS ref_date, geo, naics_code,
  CASE WHEN file_name = 'cpi.csv' THEN 'cpi' ELSE signal_name END AS signal_name,
  CASE WHEN file_name = 'cpi.csv' THEN {_sql.parse_number('cpi_value')} ELSE {_sql.parse_number('signal_value')} END AS signal_value,
  CASE WHEN file_name = 'cpi.csv' THEN 'statcan_18100004' ELSE source END AS source,
  try_strptime(pulled_at, '%Y-%m-%d %H:%M:%S') AS pulled_at FROM signal_landing"""


def load_signals_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the bronze signal table from the three conformed feeds; a rerun leaves the same rows."""
    lake = lakehouse(spark, data_dir)
    out = lake.reload("bronze", "signals", _price_index(spark, data_dir), _fuel(spark, data_dir), _trends(spark, data_dir))
    for r in out.groupBy("signal_name").count().collect():
        log.info("bronze signal %s: %d rows", r["signal_name"], r["count"])
    return out


_BRONZE_SIGNALS_CTE = f"""{_CPI_CTE}, {_FUEL_CTE}, {_TRENDS_CTE},
bronze_signals AS (SELECT * FROM cpi UNION ALL SELECT * FROM fuel UNION ALL SELECT * FROM trends)"""
LOAD_SIGNALS_BRONZE_SQL = f"WITH {_BRONZE_SIGNALS_CTE} SELECT * FROM bronze_signals"


def signals_to_silver(spark: SparkSession, data_dir: str, bronze: DataFrame | None = None) -> DataFrame:
    """Signals aligned to provinces in a separate silver table: national rows copied to each major province.

    The feeds are loaded first, unless the ``bronze`` table of a load is given.
    """
    lake = lakehouse(spark, data_dir)
    bronze = load_signals_bronze(spark, data_dir) if bronze is None else bronze
    return lake.write_snapshot(signals.broadcast_national(bronze), "silver", "signals")


_SILVER_SIGNALS_CTE = f"""{_BRONZE_SIGNALS_CTE},
silver_signals AS (
  SELECT * FROM bronze_signals WHERE geo IS NOT NULL AND geo <> 'Canada'
  UNION ALL
  SELECT ref_date, p.geo, naics_code, signal_name, signal_value, source, pulled_at
  FROM bronze_signals, (SELECT unnest([{_MAJORS}]) AS geo) p WHERE bronze_signals.geo = 'Canada'
)"""
SIGNALS_TO_SILVER_SQL = f"WITH {_SILVER_SIGNALS_CTE} SELECT * FROM silver_signals"


def pivot_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver signals widened to one column per known signal name."""
    return signals.pivot_signals(signals_to_silver(spark, data_dir))


_PIVOT_CTE = f"""{_SILVER_SIGNALS_CTE},
wide AS (
  SELECT ref_date, geo, naics_code,
    {', '.join(f"avg(signal_value) FILTER (WHERE signal_name = '{n}') AS {n}" for n in SIGNAL_NAMES)}
  FROM silver_signals GROUP BY ref_date, geo, naics_code
)"""
PIVOT_SIGNALS_SQL = f"WITH {_PIVOT_CTE} SELECT * FROM wide"


def features_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold feature table with each signal widened, joined and lagged one row."""
    gold = silver_to_feature_table(spark, data_dir)
    wide = signals.pivot_signals(signals_to_silver(spark, data_dir))
    return signals.lag_signals(signals.attach_signals(gold, wide))


def feature_table_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold table of features plus lagged signals, written beside the unchanged feature table."""
    lake = lakehouse(spark, data_dir)
    return lake.write_snapshot(features_with_signals(spark, data_dir), "gold", "features_with_signals")


_SW = "PARTITION BY naics_code, geo ORDER BY ref_date"
_WITH_SIGNALS_CTE = f"""{_GOLD_CTE}, {_PIVOT_CTE},
with_signals AS (
  SELECT g.*, {', '.join(f"lag(w.{n}, 1) OVER ({_SW}) AS {n}_lag1" for n in SIGNAL_NAMES)}
  FROM gold g LEFT JOIN wide w USING (ref_date, geo, naics_code)
)"""
FEATURE_TABLE_WITH_SIGNALS_SQL = f"WITH {_WITH_SIGNALS_CTE} SELECT * FROM with_signals"


def signal_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, first and last month present, of each lagged signal column."""
    return profile.null_profile(features_with_signals(spark, data_dir), LAG_COLUMNS)


SIGNAL_NULL_PROFILE_SQL = f"WITH {_WITH_SIGNALS_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS signal, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"min(ref_date) FILTER (WHERE {c} IS NOT NULL) AS first_date, max(ref_date) FILTER (WHERE {c} IS NOT NULL) AS last_date "
    f"FROM with_signals" for c in LAG_COLUMNS
)


def signal_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each lagged signal with sales over complete rows, highest first."""
    return profile.target_correlation(features_with_signals(spark, data_dir), "value", LAG_COLUMNS)


_COMPLETE = " AND ".join(["value IS NOT NULL"] + [f"{c} IS NOT NULL" for c in LAG_COLUMNS])
SIGNAL_TARGET_CORRELATION_SQL = f"""WITH {_WITH_SIGNALS_CTE},
complete AS (SELECT * FROM with_signals WHERE {_COMPLETE}),
corr AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS signal, CASE WHEN stddev_samp({c}) > 0 AND stddev_samp(value) > 0 "
    f"THEN covar_samp({c}, value) / (stddev_samp({c}) * stddev_samp(value)) END AS correlation FROM complete"
    for c in LAG_COLUMNS)})
SELECT signal, correlation, CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, signal) AS INTEGER) AS rank FROM corr"""
