"""Typing and quality rules for landed retail rows.

Rules are named boolean Columns. A drop rule keeps a row only when it is
true (null counts as broken). A fail rule aborts the update when any row
breaks it, and is checked with its own aggregate over the unfiltered input so
a later filter can never hide the offending rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.constants import KNOWN_PLACES, MAJOR_PROVINCES, SUPPRESSED_STATUS, TARGET_CATEGORIES, USABLE_STATUS
from panelcast.functions import parse_number, parse_period, parse_timestamp

BRONZE_COLUMNS = (
    "ref_date",
    "geo",
    "naics_code",
    "naics_description",
    "value",
    "status",
    "source_table",
    "pulled_at",
)
SILVER_COLUMNS = ("ref_date", "geo", "naics_code", "naics_description", "value", "status")


class QualityRuleViolation(RuntimeError):
    """Raised when a fail rule is broken; nothing has been written."""


def cast_bronze(df: DataFrame) -> DataFrame:
    """Cast landed text to typed bronze columns; unreadable text becomes null.

    Dates read ``yyyy-MM-dd`` or ``yyyy-MM`` without padding; values read plain or scientific
    number text; pull times read ``yyyy-MM-dd HH:mm:ss``. Codes stay text.
    """
    casts = {
        "ref_date": parse_period(F.col("ref_date"), trim=False),
        "value": parse_number(F.col("value")),
        "pulled_at": parse_timestamp(F.col("pulled_at")),
    }
    return df.select(*[casts[c].alias(c) if c in casts else F.col(c) for c in df.columns])


def allowed_status(status: Column, allowed: Sequence[str] = USABLE_STATUS) -> Column:
    """Allow-list status rule: null or one of the listed grades."""
    return status.isNull() | status.isin(*allowed)


def not_suppressed(status: Column, denied: Sequence[str] = SUPPRESSED_STATUS) -> Column:
    """Deny-list status rule: null or any flag other than the listed ones."""
    return status.isNull() | ~status.isin(*denied)


def clean_panel(df: DataFrame, categories: Sequence[str] = TARGET_CATEGORIES,
                geos: Sequence[str] = MAJOR_PROVINCES, allowed: Sequence[str] = USABLE_STATUS,
                columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Allow-list cleaning: target categories, major provinces, usable status; six columns unless named otherwise."""
    keep = F.col("naics_code").isin(*categories) & F.col("geo").isin(*geos) & allowed_status(F.col("status"), allowed)
    return df.filter(keep).select(*columns)


def drop_suppressed(df: DataFrame, denied: Sequence[str] = SUPPRESSED_STATUS) -> DataFrame:
    """Deny-list form of the status rule; every other flag and null stay."""
    return df.filter(not_suppressed(F.col("status"), denied))


def bronze_drop_rules(places: Sequence[str] = KNOWN_PLACES) -> dict[str, Column]:
    """The drop rules of the bronze gate, by name."""
    return {
        "valid_date": F.col("ref_date").isNotNull(),
        "positive_or_suppressed": (F.col("value") > 0) | F.col("status").isNotNull(),
        "known_geography": F.col("geo").isin(*places),
    }


def silver_drop_rules(categories: Sequence[str] = TARGET_CATEGORIES,
                      geos: Sequence[str] = MAJOR_PROVINCES,
                      denied: Sequence[str] = SUPPRESSED_STATUS) -> dict[str, Column]:
    """The drop rules of the streaming silver view, by name."""
    return {
        "target_categories": F.col("naics_code").isin(*categories),
        "major_provinces": F.col("geo").isin(*geos),
        "not_suppressed": not_suppressed(F.col("status"), denied),
    }


def future_date_rule(as_of: Column, date: Column | None = None) -> dict[str, Column]:
    """The fail rule: no row dated after ``as_of``; a null date passes. ``date`` is ``ref_date`` unless given."""
    date = F.col("ref_date") if date is None else date
    return {"no_future_dates": date.isNull() | (date <= as_of)}


def passes(rules: Mapping[str, Column]) -> Column:
    """True when every rule is true; a null rule counts as broken."""
    out = F.lit(True)
    for rule in rules.values():
        out = out & F.coalesce(rule, F.lit(False))
    return out


def expect_or_drop(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Keep the rows passing every rule."""
    return df.filter(passes(rules))


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Per rule: rows breaking it (each rule on the whole input) and rows passing all.

    One scan computes every count; the result is unpivoted to one row per rule.
    """
    aggs = [F.count_if(~F.coalesce(r, F.lit(False))).alias(f"broken_{i}") for i, r in enumerate(rules.values())]
    aggs.append(F.count_if(passes(rules)).alias("kept"))
    counts = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"broken_{i}").alias("broken"))
        for i, name in enumerate(rules)
    ])).alias("r")
    return counts.select(stack, "kept").select("r.rule", "r.broken", "kept")


@dataclass(frozen=True)
class FailCheck:
    """Outcome of a fail-rule check."""

    rule: str
    broken: int

    @property
    def abort(self) -> bool:
        return self.broken > 0


def fail_rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row of broken-row counts per fail rule, over the unfiltered input."""
    return rule_counts(df, rules).select("rule", "broken")


def expect_or_fail(df: DataFrame, rules: Mapping[str, Column]) -> list[FailCheck]:
    """Check fail rules with one aggregate and raise when any is broken.

    Run this on the unfiltered input before any write. Only the per-rule
    counts reach the driver.
    """
    checks = [FailCheck(r["rule"], int(r["broken"])) for r in fail_rule_counts(df, rules).collect()]
    broken = [c for c in checks if c.abort]
    if broken:
        detail = ", ".join(f"{c.rule} ({c.broken} rows)" for c in broken)
        raise QualityRuleViolation(f"fail rule broken, update aborted: {detail}")
    return checks


def newest_revision(df: DataFrame, key: Sequence[str] = ("ref_date", "geo", "naics_code")) -> DataFrame:
    """Merge pulls so each key keeps its newest revision.

    Exact copies count once. Among rows of a key (null parts equal), the
    newest ``pulled_at`` wins, then the newest ``landed_at``, then the greatest
    value with nulls last. ``max`` over an ordering struct is a fixed-size
    aggregate, so a key repeated across many pulls never gathers its rows in
    one task.
    """
    others = [c for c in df.columns if c not in key]
    order = F.struct(
        F.col("pulled_at").isNotNull().alias("_p0"), F.col("pulled_at").alias("_p"),
        F.col("landed_at").isNotNull().alias("_l0"), F.col("landed_at").alias("_l"),
        F.col("value").isNotNull().alias("_v0"), F.col("value").alias("_v"),
        *[F.col(c).alias(f"_o_{c}") for c in others],
    )
    best = df.groupBy(*key).agg(F.max(order).alias("_best"))
    return best.select(*key, *[F.col(f"_best._o_{c}").alias(c) for c in others])
