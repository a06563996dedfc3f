"""Industry-code and encoding functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.constants import CODE_VINTAGE


def extract_code(label: Column) -> Column:
    """Derive an industry code from its label.

    In order: a null label gives null; a label holding ``44-45`` (the
    all-retail total) gives ``44``; then 3 to 5 ASCII digits in square
    brackets, such as ``[4451]``; then the first 3 to 5 of the digits that open
    the label (``445110 six`` gives ``44511``); otherwise null.
    """
    bracketed = F.nullif(F.regexp_extract(label, r"\[([0-9]{3,5})\]", 1), F.lit(""))
    leading = F.nullif(F.regexp_extract(label, r"^([0-9]{3,5})", 1), F.lit(""))
    return (
        F.when(label.isNull(), F.lit(None).cast("string"))
        .when(F.contains(label, F.lit("44-45")), F.lit("44"))
        .otherwise(F.coalesce(bracketed, leading))
    )


def remap_code(code: Column, mapping: Mapping[str, str] = CODE_VINTAGE) -> Column:
    """Map whole codes through ``mapping``; other codes and null pass unchanged."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when(code == old, F.lit(new)) if expr is None else expr.when(code == old, F.lit(new)))
    return code if expr is None else expr.otherwise(code)


def ordinal_encode(col: Column, order: Sequence[str]) -> Column:
    """Position from 1 of ``col`` in a fixed list; an unknown value gives null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), col)
    return F.nullif(pos, F.lit(0)).cast("int")


def branch(code: Column, n: int = 3) -> Column:
    """The first ``n`` characters of a code: its branch in the hierarchy."""
    return F.substring(code, 1, n)
