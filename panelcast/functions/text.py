"""Text helpers used by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space at either end of a string.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def contains_any(text: Column, phrases) -> Column:
    """True when ``text`` contains any of ``phrases`` as a plain substring.

    A chain of ``contains`` tests on literals, which whole-stage code
    generation compiles; a null text gives null, so callers coalesce.
    """
    out = F.lit(False)
    for p in phrases:
        out = out | F.contains(text, F.lit(p))
    return out


def slug_name(text: Column, prefix: str = "", lower: bool = False, max_len: int | None = None) -> Column:
    """Prefix plus the text with each space replaced by an underscore.

    With ``lower`` the name is lower-cased and with ``max_len`` it is cut to
    that many characters, as done for metric names.
    """
    out = F.concat(F.lit(prefix), F.replace(text, F.lit(" "), F.lit("_")))
    if lower:
        out = F.lower(out)
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out


def extract_billions(text: Column) -> Column:
    """The first dollar amount written in billions, as a double.

    The amount is the number right after the first ``$`` that is followed by
    digits with an optional decimal part, optional white space and then
    ``billion`` or a ``B`` that ends a word, in any case. ``$582 million`` and
    ``$1,200 billion`` give null.
    """
    pattern = r"(?iU)\$([0-9]+\.?[0-9]*)\s*(?:billion|b\b)"
    found = F.regexp_extract(text, pattern, 1)
    return F.when(found != "", found.try_cast("double"))
