"""Conforming raw downloads to the landed retail layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.constants import ECOMMERCE_CODE, ECOMMERCE_SOURCE, INDUSTRY_SOURCE, NATIONAL_GEO
from panelcast.functions import extract_code, parse_period

LANDED_COLUMNS = (
    "ref_date",
    "geo",
    "naics_code",
    "naics_description",
    "value",
    "status",
    "source_table",
    "pulled_at",
)


def is_subnational(geo: Column, national: str = NATIONAL_GEO) -> Column:
    """Provinces, territories and other areas: not the national total and not a city.

    A city is written ``Name (code), Province``, so any comma marks one. A null
    place passes. Comparison is exact.
    """
    return geo.isNull() | ((geo != F.lit(national)) & ~F.contains(geo, F.lit(",")))


def filter_subnational(df: DataFrame, geo_col: str = "geo", national: str = NATIONAL_GEO) -> DataFrame:
    """Drop the national total and city rows; keep every other row unchanged."""
    return df.filter(is_subnational(F.col(geo_col), national))


def retail_code(label: Column, source: Column, ecommerce_source: str = ECOMMERCE_SOURCE,
                ecommerce_code: str = ECOMMERCE_CODE) -> Column:
    """Industry code of a raw row: constant for the e-commerce source, else from the label."""
    return F.when(source == ecommerce_source, F.lit(ecommerce_code)).otherwise(extract_code(label))


def union_sources(primary: DataFrame, optional: DataFrame | None, code: str = ECOMMERCE_CODE) -> DataFrame:
    """Stack two source tables by column name.

    The optional source has no industry column: it gets the constant ``code``
    and a null label. When it is absent the result is the primary alone.
    """
    primary = primary.withColumn("naics_code", extract_code(F.col("naics_label")))
    if optional is None:
        return primary
    optional = optional.withColumn("naics_label", F.lit(None).cast("string")).withColumn("naics_code", F.lit(code))
    return primary.unionByName(optional, allowMissingColumns=True)


def union_retail_sources(feed: DataFrame) -> DataFrame:
    """Split a raw feed into its two source tables and stack them with codes."""
    cols = ["ref_date", "geo", "naics_label", "value", "status", "source_table"]
    primary = feed.filter(F.col("source_table") == INDUSTRY_SOURCE).select(*cols)
    optional = feed.filter(F.col("source_table") == ECOMMERCE_SOURCE).select(*[c for c in cols if c != "naics_label"])
    out = union_sources(primary, optional)
    return out.select("ref_date", "geo", "naics_label", "naics_code", "value", "status", "source_table")


def conform_retail(raw: DataFrame, pulled_at: Column, label_col: str | None = None) -> DataFrame:
    """Conform raw retail download rows to the eight landed columns.

    The industry label column is the first whose name contains ``NAICS`` (any
    case) unless given. National and city rows drop, codes are derived, rows
    with no code drop, and the source table and pull time are stamped.
    """
    if label_col is None:
        matches = [c for c in raw.columns if "naics" in c.lower()]
        if not matches:
            raise ValueError("no industry label column: none of the columns names NAICS")
        label_col = matches[0]
    code = retail_code(F.col(label_col), F.col("source_table"))
    out = filter_subnational(raw).select(
        parse_period(F.col("ref_date")).alias("ref_date"),
        F.col("geo"),
        code.alias("naics_code"),
        F.col(label_col).alias("naics_description"),
        F.col("value").cast("double").alias("value"),
        F.col("status"),
        F.col("source_table"),
        pulled_at.cast("timestamp").alias("pulled_at"),
    )
    return out.filter(F.col("naics_code").isNotNull())
