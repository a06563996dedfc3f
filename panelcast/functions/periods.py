"""Parsing of period, number and time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.text import strip_space

# Characters treated as white space at the ends of period text.
WHITE_SPACE = " \t\n\r\f\u000b"

# A plain decimal or scientific number, optionally signed.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_period(text: Column, trim: bool = True) -> Column:
    """Parse period text to a date.

    ``yyyy-MM`` gives the first of that month and ``yyyy-MM-dd`` that day, for
    real calendar dates only. Anything else (``2019-13``, ``2020/04``, words,
    empty text, null) gives null. With ``trim`` surrounding white space is
    removed first. The strict date pattern rejects anything but two-digit
    months and days, so the text length alone tells the two forms apart.
    """
    t = F.btrim(text, F.lit(WHITE_SPACE)) if trim else text
    return (
        F.when(F.length(t) == 7, F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
        .when(F.length(t) == 10, F.try_to_date(t, "yyyy-MM-dd"))
    )


def parse_month_start(text: Column) -> Column:
    """Parse period text and keep it only when it is the first of a month."""
    d = parse_period(text)
    return F.when(F.dayofmonth(d) == 1, d)


def parse_number(text: Column) -> Column:
    """Number text to double: plain or scientific notation; anything else null."""
    t = strip_space(text)
    return F.when(F.regexp_like(t, F.lit(_NUMBER)), t.try_cast("double"))


def parse_timestamp(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp text in ``fmt`` to a timestamp, null when unreadable."""
    return F.try_to_timestamp(text, F.lit(fmt))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_start(d: Column) -> Column:
    """The first day of the month of a date."""
    return F.trunc(d, "month")
