"""Lag, rolling and calendar features for a monthly panel, without leakage.

Every window is partitioned by the series key and ordered by date, so the
shuffle is by series and each feature only looks at earlier rows. All
features of one spec are declared in a single ``select`` so Catalyst plans a
single exchange, sort and Window node for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import FEATURES, LAGS, MAJOR_PROVINCES, ROLLING_SIZES, TARGET_CATEGORIES
from panelcast.functions import ordinal_encode
from panelcast.operators.panel import SERIES_KEY
from panelcast.session import shared_dir


#: Encoding tables of up to this many rows are sent to every executor, so that the panel itself is not exchanged to join them.
BROADCAST_ROWS = 500_000


def _window(keys: Sequence[str], time_col: str) -> Window:
    return Window.partitionBy(*keys).orderBy(time_col)


def lag_name(k: int) -> str:
    return f"lag_{k}m"


def rolling_name(n: int) -> str:
    return f"rolling_{n}m_avg"


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive months differ by exactly 1."""
    return F.year(d) * 12 + F.month(d) - 1


def lag_columns(lags: Sequence[int] = LAGS, value_col: str = "value", keys: Sequence[str] = SERIES_KEY,
                time_col: str = "ref_date", calendar: bool = False) -> list[Column]:
    """The value k rows (or, with ``calendar``, exactly k months) earlier in the series."""
    if not calendar:
        w = _window(keys, time_col)
        return [F.lag(value_col, k).over(w).alias(lag_name(k)) for k in lags]
    w = Window.partitionBy(*keys).orderBy(month_index(F.col(time_col)))
    # A range frame of exactly one month index: null when that month is absent.
    return [F.max(value_col).over(w.rangeBetween(-k, -k)).alias(lag_name(k)) for k in lags]


def rolling_columns(sizes: Sequence[int] = ROLLING_SIZES, value_col: str = "value",
                    keys: Sequence[str] = SERIES_KEY, time_col: str = "ref_date") -> list[Column]:
    """Mean of the previous n rows, excluding the current one, rounded half up to 2 places.

    Nulls are skipped and short frames allowed. The mean is taken over a
    fixed-scale decimal so the rounding is exact rather than subject to
    binary floating-point error; a value of more than 20 whole digits is an error.
    """
    w = _window(keys, time_col)
    dec = F.col(value_col).cast("decimal(28,8)")
    return [F.round(F.avg(dec).over(w.rowsBetween(-n, -1)), 2).cast("double").alias(rolling_name(n)) for n in sizes]


def lag_features(df: DataFrame, lags: Sequence[int] = LAGS, calendar: bool = False,
                 keys: Sequence[str] = SERIES_KEY, time_col: str = "ref_date") -> DataFrame:
    """Add ``lag_<k>m`` columns; every input row is kept."""
    return df.select("*", *lag_columns(lags, keys=keys, time_col=time_col, calendar=calendar))


def rolling_features(df: DataFrame, sizes: Sequence[int] = ROLLING_SIZES,
                     keys: Sequence[str] = SERIES_KEY, time_col: str = "ref_date") -> DataFrame:
    """Add ``rolling_<n>m_avg`` columns; every input row is kept."""
    return df.select("*", *rolling_columns(sizes, keys=keys, time_col=time_col))


def window_features(df: DataFrame, keys: Sequence[str] = SERIES_KEY, time_col: str = "ref_date") -> DataFrame:
    """Lags and trailing means in one select over one window spec."""
    return df.select(
        "*", *lag_columns(LAGS, keys=keys, time_col=time_col), *rolling_columns(ROLLING_SIZES, keys=keys, time_col=time_col)
    )


def drop_warmup(df: DataFrame, col: str = "lag_12m") -> DataFrame:
    """Drop each series' warm-up rows: those whose longest lag is null or NaN."""
    return df.filter(F.col(col).isNotNull() & ~F.isnan(col))


def calendar_month(d: Column) -> Column:
    return F.month(d).cast("int")


def encoded_features(panel: DataFrame, categories: Sequence[str] = TARGET_CATEGORIES,
                     geos: Sequence[str] = MAJOR_PROVINCES, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Lags, trailing means, month and the two ordinal encodings of every row, over fixed category and place lists."""
    return window_features(panel, keys).withColumns({
        "month": calendar_month(F.col("ref_date")),
        "naics_encoded": ordinal_encode(F.col("naics_code"), categories),
        "geo_encoded": ordinal_encode(F.col("geo"), geos),
    })


def build_feature_table(panel: DataFrame, categories: Sequence[str] = TARGET_CATEGORIES,
                        geos: Sequence[str] = MAJOR_PROVINCES, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """The ten-feature table over fixed category and place lists.

    Lags and means see the full history, then the twelve-row warm-up drops.
    """
    return drop_warmup(encoded_features(panel, categories, geos, keys))


def rank_encoding(df: DataFrame, col: str, out_col: str) -> DataFrame:
    """Rank from 1 of each distinct value of ``col`` in ascending code-point order.

    The distinct values are dealt to tasks by range and numbered in each; the
    counts of the ranges before are added. So no task holds all of them, however many there are.
    The table is marked for a broadcast join if it has at most ``BROADCAST_ROWS`` rows.
    """
    spark = df.sparkSession
    shared_dir(spark)
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = distinct.repartitionByRange(col).sortWithinPartitions(col).select(
        col, F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_id")).checkpoint()
    # One small record per range comes to the driver, whatever the number of values.
    ranges = sorted(tuple(r) for r in numbered.groupBy("_range").agg(F.min("_id"), F.count(F.lit(1))).collect())
    ends = accumulate((n for _, _, n in ranges), initial=0)
    shifts = spark.createDataFrame([(part, end - first + 1) for (part, first, _), end in zip(ranges, ends)], "_range int, _shift long")
    ranks = numbered.join(F.broadcast(shifts), "_range").select(col, (F.col("_id") + F.col("_shift")).cast("int").alias(out_col))
    return F.broadcast(ranks) if sum(n for _, _, n in ranges) <= BROADCAST_ROWS else ranks


def build_panel_feature_table(panel: DataFrame, materialize: bool = True) -> DataFrame:
    """The ten-feature table for every series of an open-ended panel.

    The encodings rank the distinct codes and places of the whole panel. The
    encoding tables hold one row per code or place; they are broadcast unless
    they are large, as adaptive execution would learn their size only after it
    had begun to exchange the whole panel. The windowed panel feeds
    the features and both encodings, so with ``materialize`` it is computed
    once and checkpointed to the shared checkpoint folder, an eager job that
    also cuts the lineage.
    """
    windowed = window_features(panel)
    if materialize:
        shared_dir(panel.sparkSession)
        windowed = windowed.checkpoint()
    feats = drop_warmup(windowed).withColumn("month", calendar_month(F.col("ref_date")))
    codes = rank_encoding(windowed, "naics_code", "naics_encoded")
    places = rank_encoding(windowed, "geo", "geo_encoded")
    return feats.join(codes, "naics_code", "left").join(places, "geo", "left")


def complete_rows(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every listed column present: neither null nor NaN."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.filter(cond)


def time_holdout_split(df: DataFrame, months: int = 12, time_col: str = "ref_date") -> DataFrame:
    """Add the cutoff (latest date minus ``months``) and a ``train``/``test`` split.

    The latest date is a one-row aggregate joined back as a broadcast, so the
    fact rows never leave their partitions.
    """
    latest = df.agg(F.add_months(F.max(time_col), -months).alias("cutoff"))
    return df.crossJoin(F.broadcast(latest)).withColumn(
        "split", F.when(F.col(time_col) <= F.col("cutoff"), F.lit("train")).otherwise(F.lit("test"))
    )


def filter_period(df: DataFrame, start: str, end: str | None = None, time_col: str = "ref_date") -> DataFrame:
    """Rows dated within an inclusive range; a missing end means no upper bound."""
    cond = F.col(time_col) >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (F.col(time_col) <= F.lit(end).cast("date"))
    return df.filter(cond)
