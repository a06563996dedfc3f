"""Building one clean value per series and month, and code-hierarchy views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import SUPPRESSED_STATUS
from panelcast.functions import branch, parse_month_start
from panelcast.operators.conform import retail_code

PANEL_KEY = ("naics_code", "geo", "ref_date")
SERIES_KEY = ("naics_code", "geo")
#: Feed rows that one task cleans at once.
ROWS_PER_TASK = 250_000
#: Up to this many targets, Spark writes an exchange row by row; with more, each scan task first sorts all its rows in memory.
MAX_TASKS = 200


def unique_per_key(df: DataFrame, key: Sequence[str], identity: Sequence[str], keep: Sequence[str],
                   cluster_by: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """One row per key whose rows are all exact copies; keys with conflicting rows drop.

    Rows are copies when they agree in all ``identity`` columns. Two hashes
    stand for these, so long labels are not exchanged. The least and greatest
    hashes of a key are equal only if its rows are copies, so one aggregate
    over sorted rows decides it, and memory does not depend on the number of
    keys.

    With ``cluster_by`` (a prefix of the key, such as the series), the rows
    are dealt by it to ``tasks`` tasks first. The aggregate and a later window
    over those columns then run on that one exchange and that one sort.
    """
    # Hashes skip nulls, hence the flags.
    whole = [F.col(c) for c in identity] + [F.col(c).isNull() for c in identity]
    hashes = [F.xxhash64(F.lit(seed), *whole).alias(f"_row_{seed}") for seed in (1, 2)]
    rows = df.select(*key, *keep, *hashes)
    if cluster_by:
        rows = rows.repartition(*([tasks] if tasks else []), *cluster_by)
    agg = rows.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in keep],
        *[(F.min(f"_row_{seed}") == F.max(f"_row_{seed}")).alias(f"_same_{seed}") for seed in (1, 2)])
    return agg.filter("_same_1 AND _same_2").select(*key, *keep)


def retail_panel(feed: DataFrame, denied: Sequence[str] = SUPPRESSED_STATUS) -> DataFrame:
    """Clean monthly panel of every industry code and place of a raw feed.

    Period text must read as the first of a month. The code is the
    e-commerce constant or comes from the label; null codes, places and values
    drop, as do suppressed flags. Exact copies count once; a key whose rows
    still differ drops whole.
    """
    raw_cols = feed.columns
    typed = feed.select(
        *[F.col(c).alias(f"_raw_{c}") for c in raw_cols],
        retail_code(F.col("naics_label"), F.col("source_table")).alias("naics_code"),
        parse_month_start(F.col("ref_date")).alias("_date"),
    )
    usable = typed.filter(
        F.col("_date").isNotNull()
        & F.col("naics_code").isNotNull()
        & F.col("_raw_geo").isNotNull()
        & F.col("_raw_value").isNotNull()
        & (F.col("_raw_status").isNull() | ~F.col("_raw_status").isin(*denied))
    ).withColumnRenamed("_date", "ref_date").withColumn("geo", F.col("_raw_geo"))
    one = unique_per_key(usable, PANEL_KEY, [f"_raw_{c}" for c in raw_cols], ["_raw_value", "_raw_status"],
                         cluster_by=SERIES_KEY, tasks=min(feed.count() // ROWS_PER_TASK + 1, MAX_TASKS))
    return one.select(
        "naics_code", "geo", "ref_date",
        F.col("_raw_value").alias("value"), F.col("_raw_status").alias("status"),
    )


def deepest_code_per_branch(df: DataFrame, n: int = 3) -> DataFrame:
    """Per place, month and ``n``-character branch, the row with the deepest code.

    Among equal lengths the greatest code wins, then the greatest value
    (nulls last). A null place is its own group. ``max_by`` over a struct
    ordering key keeps this one aggregate with map-side combining, instead of
    sorting whole groups.
    """
    rows = df.filter(F.col("ref_date").isNotNull()).withColumn("branch", branch(F.col("naics_code"), n))
    order = F.struct(
        F.length("naics_code").alias("l"),
        F.col("naics_code").alias("c"),
        F.col("value").isNotNull().alias("has_value"),
        F.col("value").alias("v"),
    )
    best = rows.groupBy("geo", "ref_date", "branch").agg(
        F.max(F.struct(order.alias("o"), F.col("naics_code"), F.col("value"))).alias("best")
    )
    return best.select("geo", "ref_date", "branch", F.col("best.naics_code").alias("naics_code"),
                       F.col("best.value").alias("value"))


def rollup_code_prefix(df: DataFrame, n: int = 3) -> DataFrame:
    """Sum of values per place, month and ``n``-character code prefix.

    Parents and children both add into the prefix, so the input should hold
    one level of the hierarchy for a true total. An all-null group sums to 0.
    """
    rows = df.filter(F.col("ref_date").isNotNull()).withColumn(f"naics_{n}", branch(F.col("naics_code"), n))
    return rows.groupBy("geo", "ref_date", f"naics_{n}").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum")
    )


def latest_per_series(df: DataFrame, keys: Sequence[str] = SERIES_KEY, time_col: str = "ref_date") -> DataFrame:
    """The whole newest row of every series.

    ``max_by`` over the row struct keeps values from one row and aggregates
    with map-side combining, so a long series never sorts in one task.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(time_col)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
