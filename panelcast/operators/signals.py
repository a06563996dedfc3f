"""External signals: conforming feeds to one long layout, aligning, widening and lagging.

The long layout is ``(ref_date, geo, naics_code, signal_name, signal_value,
source, pulled_at)``. Lookups from fixed lists (product groups, cities,
keywords) are literal map expressions evaluated in place, so conforming a
feed never shuffles it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import (
    FUEL_CITY_PROVINCES,
    FUEL_SIGNAL,
    FUEL_SOURCE,
    FUEL_TYPE_MATCH,
    MAJOR_PROVINCES,
    NATIONAL_GEO,
    PRICE_GROUP_CODES,
    PRICE_INDEX_SIGNAL,
    PRICE_INDEX_SOURCE,
    SIGNAL_NAMES,
    SIGNAL_SINCE,
    TARGET_CATEGORIES,
    TREND_KEYWORD_CODES,
    TRENDS_PREFIX,
    TRENDS_SOURCE,
)
from panelcast.functions import parse_number, parse_period, slug_name
from panelcast.operators.panel import SERIES_KEY

SIGNAL_COLUMNS = ("ref_date", "geo", "naics_code", "signal_name", "signal_value", "source", "pulled_at")
SIGNAL_KEY = ("ref_date", "geo", "naics_code")


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Value of ``key`` in a literal mapping; null when absent."""
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[key]


def conform_signal(df: DataFrame, value_col: str, name: str | Column, source: str | Column,
                   pulled_at: Column) -> DataFrame:
    """Cast a signal feed to the seven-column long layout, adding constant name and source.

    Columns may be typed or landed text; text that is not a date, number or
    time gives null.
    """
    types = dict(df.dtypes)

    def typed(col: str | Column, parse, to: str) -> Column:
        return parse(F.col(col)) if types.get(col) == "string" else F.col(col).cast(to)

    name_col = name if isinstance(name, Column) else F.lit(name)
    source_col = source if isinstance(source, Column) else F.lit(source)
    return df.select(
        typed("ref_date", lambda c: parse_period(c, trim=False), "date").alias("ref_date"),
        F.col("geo").cast("string").alias("geo"),
        F.col("naics_code").cast("string").alias("naics_code"),
        name_col.cast("string").alias("signal_name"),
        typed(value_col, parse_number, "double").alias("signal_value"),
        source_col.cast("string").alias("source"),
        pulled_at.cast("timestamp").alias("pulled_at"),
    )


def conform_price_index(raw: DataFrame, pulled_at: Column, products: Mapping[str, str] = PRICE_GROUP_CODES,
                        geos: Sequence[str] = MAJOR_PROVINCES, since: str = SIGNAL_SINCE) -> DataFrame:
    """Provincial category signals from the price index: mapped groups, major provinces, from ``since``."""
    rows = raw.select(
        parse_period(F.col("ref_date")).alias("ref_date"), "geo",
        lookup(products, F.col("product_group")).alias("naics_code"), "value",
    ).filter(F.col("naics_code").isNotNull() & F.col("geo").isin(*geos)
             & (F.col("ref_date") >= F.lit(since).cast("date")))
    return conform_signal(rows, "value", PRICE_INDEX_SIGNAL, PRICE_INDEX_SOURCE, pulled_at)


def fan_out_categories(df: DataFrame, categories: Sequence[str] = TARGET_CATEGORIES) -> DataFrame:
    """Copy each row that has no category to every category."""
    return df.withColumn("naics_code", F.explode(F.array(*[F.lit(c) for c in categories])))


def regional_price_mean(raw: DataFrame, pulled_at: Column, cities: Mapping[str, str] = FUEL_CITY_PROVINCES,
                        product: str = FUEL_TYPE_MATCH, since: str = SIGNAL_SINCE,
                        categories: Sequence[str] = TARGET_CATEGORIES) -> DataFrame:
    """Unweighted mean pump price of mapped cities per province and month, copied to every category."""
    rows = raw.select(
        parse_period(F.col("ref_date")).alias("ref_date"),
        lookup(cities, F.col("geo")).alias("province"), "value", "fuel_type",
    ).filter(F.contains(F.col("fuel_type"), F.lit(product)) & F.col("province").isNotNull()
             & (F.col("ref_date") >= F.lit(since).cast("date")))
    means = rows.groupBy("ref_date", F.col("province").alias("geo")).agg(F.avg("value").alias("value"))
    return conform_signal(fan_out_categories(means, categories), "value", FUEL_SIGNAL, FUEL_SOURCE, pulled_at)


def conform_search_trends(raw: DataFrame, pulled_at: Column, terms: Mapping[str, str] = TREND_KEYWORD_CODES,
                          national: str = NATIONAL_GEO) -> DataFrame:
    """National signal rows named ``trends_<keyword>`` for the mapped keywords (long-form input)."""
    rows = raw.select(
        "ref_date", F.lit(national).alias("geo"),
        lookup(terms, F.col("keyword")).alias("naics_code"),
        slug_name(F.col("keyword"), TRENDS_PREFIX).alias("signal_name"),
        F.col("interest").cast("double").alias("value"),
    ).filter(F.col("naics_code").isNotNull())
    return conform_signal(rows, "value", F.col("signal_name"), TRENDS_SOURCE, pulled_at)


def broadcast_national(signals: DataFrame, geos: Sequence[str] = MAJOR_PROVINCES,
                       national: str = NATIONAL_GEO) -> DataFrame:
    """Copy national rows to each province and keep provincial rows; null places drop."""
    provincial = signals.filter(F.col("geo").isNotNull() & (F.col("geo") != national))
    copied = signals.filter(F.col("geo") == national).withColumn(
        "geo", F.explode(F.array(*[F.lit(g) for g in geos]))
    )
    return provincial.unionByName(copied.select(*signals.columns))


def pivot_signals(signals: DataFrame, names: Sequence[str] = SIGNAL_NAMES, keys: Sequence[str] = SIGNAL_KEY) -> DataFrame:
    """One column per known signal name: the mean of its non-null values per key.

    The names are given, so no discovery job runs; each column is a
    conditional average in one grouped aggregate with map-side combining.
    """
    return signals.groupBy(*keys).agg(*[
        F.avg(F.when(F.col("signal_name") == n, F.col("signal_value"))).alias(n) for n in names
    ])


def attach_signals(features: DataFrame, wide: DataFrame, keys: Sequence[str] = SIGNAL_KEY) -> DataFrame:
    """Left equi-join of wide signals to feature rows; every feature row stays once."""
    return features.join(wide, list(keys), "left")


def lag_signals(df: DataFrame, names: Sequence[str] = SIGNAL_NAMES, keys: Sequence[str] = SERIES_KEY,
                time_col: str = "ref_date") -> DataFrame:
    """Replace each signal column with ``<name>_lag1``, its value one row earlier in the series."""
    w = Window.partitionBy(*keys).orderBy(time_col)
    others = [c for c in df.columns if c not in names]
    return df.select(*others, *[F.lag(n, 1).over(w).alias(f"{n}_lag1") for n in names])
