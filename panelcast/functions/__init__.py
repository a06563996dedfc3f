"""Column-level scalar functions."""

from panelcast.functions.codes import branch, extract_code, ordinal_encode, remap_code
from panelcast.functions.errors import (
    abs_error,
    abs_pct_error,
    billions_text,
    confidence_tier,
    error_band,
    error_pct_text,
    pct_error,
    review_flag,
    round_half_up,
    to_billions,
)
from panelcast.functions.periods import (
    month_start,
    parse_month_start,
    parse_number,
    parse_period,
    parse_timestamp,
    utc_date,
)
from panelcast.functions.text import contains_any, extract_billions, slug_name, strip_space

__all__ = [
    "abs_error",
    "abs_pct_error",
    "billions_text",
    "branch",
    "confidence_tier",
    "contains_any",
    "error_band",
    "error_pct_text",
    "extract_code",
    "month_start",
    "ordinal_encode",
    "parse_month_start",
    "parse_number",
    "parse_period",
    "parse_timestamp",
    "pct_error",
    "remap_code",
    "review_flag",
    "round_half_up",
    "slug_name",
    "strip_space",
    "to_billions",
    "utc_date",
]
