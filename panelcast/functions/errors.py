"""Forecast error, band and tier arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.constants import HIGH_CONFIDENCE_BELOW, MODERATE_CONFIDENCE_BELOW, REVIEW_FROM


def round_half_up(col: Column, scale: int) -> Column:
    """Round half up at ``scale`` decimals (Spark rounds the decimal form)."""
    return F.round(col, scale)


def abs_pct_error(actual: Column, predicted: Column) -> Column:
    """``|actual - predicted| / |actual|`` as a fraction; null when actual is 0 or null."""
    return F.try_divide(F.abs(actual - predicted), F.abs(actual))


def abs_error(actual: Column, predicted: Column) -> Column:
    """Absolute error rounded half up to 2 decimals."""
    return round_half_up(F.abs(actual - predicted), 2)


def pct_error(actual: Column, predicted: Column) -> Column:
    """Percent error: the rounded absolute error over ``|actual|`` times 100, to 4 decimals.

    Null when the actual is 0 or null; a zero error gives 0.
    """
    return round_half_up(F.try_divide(abs_error(actual, predicted), F.abs(actual)) * 100, 4)


def error_band(prediction: Column, mape: Column) -> tuple[Column, Column]:
    """Low and high ends of the heuristic band ``prediction * (1 -/+ mape)``."""
    return prediction * (F.lit(1.0) - mape), prediction * (F.lit(1.0) + mape)


def confidence_tier(mape: Column) -> Column:
    """``high`` below 4%, ``moderate`` below 6%, otherwise ``low``."""
    return (
        F.when(mape < HIGH_CONFIDENCE_BELOW, F.lit("high"))
        .when(mape < MODERATE_CONFIDENCE_BELOW, F.lit("moderate"))
        .otherwise(F.lit("low"))
    )


def review_flag(mape: Column) -> Column:
    """True when the error is high enough to need a human review (7% and up)."""
    return mape >= REVIEW_FROM


def to_billions(thousands: Column, scale: int = 3) -> Column:
    """Thousands of dollars to billions, rounded half up."""
    return round_half_up(thousands / F.lit(1e6), scale)


def billions_text(thousands: Column) -> Column:
    """Display text such as ``$2.00B`` for an amount in thousands."""
    return F.concat(F.lit("$"), F.format_string("%.2f", F.round(thousands / F.lit(1e6), 2)), F.lit("B"))


def error_pct_text(mape: Column) -> Column:
    """Display text such as ``±5.0%`` for a MAPE fraction."""
    return F.concat(F.lit("±"), F.format_string("%.1f", F.round(mape * 100, 1)), F.lit("%"))
