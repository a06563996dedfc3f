"""SQL fragments shared by the SQL statements of what the jobs return.

Those statements say, in plain SQL over the input tables registered
under their own names, what a job returns; the tests run them on DuckDB and
compare. These fragments are the SQL forms of the scalar functions in
:mod:`panelcast.functions`.
"""


def strip_space(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def parse_period(expr: str, trim: bool = True) -> str:
    t = strip_space(expr) if trim else expr
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}') THEN try_cast({t} || '-01' AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({t} AS DATE) END)"
    )


def extract_code(expr: str) -> str:
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL WHEN contains({expr}, '44-45') THEN '44' "
        f"ELSE coalesce(nullif(regexp_extract({expr}, '\\[([0-9]{{3,5}})\\]', 1), ''), "
        f"nullif(regexp_extract({expr}, '^([0-9]{{3,5}})', 1), '')) END)"
    )


def retail_code(label: str, source: str) -> str:
    return f"(CASE WHEN {source} = '20100057' THEN '454' ELSE {extract_code(label)} END)"


def parse_number(expr: str) -> str:
    t = strip_space(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({t} AS DOUBLE) END)"
    )


def round_half_up(expr: str, scale: int) -> str:
    """Half-up rounding of the decimal form of a double, as Spark does."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {scale}) AS DOUBLE)"


def rolling_mean(value: str, window: str, n: int) -> str:
    """Exact half-up mean to 2 places of the previous ``n`` rows, in integer units of 1e-4."""
    frame = f"{window} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"
    s = f"sum(CAST(round(CAST({value} AS DECIMAL(24,4)) * 10000) AS HUGEINT)) OVER ({frame})"
    c = f"count({value}) OVER ({frame})"
    return (
        f"(CASE WHEN {c} > 0 THEN sign({s}) * ((2 * abs({s}) + 100 * {c}) // (200 * {c})) / 100.0 END)"
    )


def panel_cte() -> str:
    """``panel``: one clean value per (naics_code, geo, ref_date) of the raw feed."""
    d = parse_period("ref_date")
    return f"""
panel_typed AS (
  SELECT *, {d} AS _d, {retail_code('naics_label', 'source_table')} AS _code FROM retail_feed
),
panel_usable AS (
  SELECT DISTINCT ref_date, geo, geo_uid, naics_label, value, status, source_table, uom, scalar_factor, _d, _code
  FROM panel_typed
  WHERE _d IS NOT NULL AND day(_d) = 1 AND _code IS NOT NULL AND geo IS NOT NULL AND value IS NOT NULL
    AND (status IS NULL OR status NOT IN ('x', 'F', '..'))
),
panel AS (
  SELECT _code AS naics_code, geo, _d AS ref_date, any_value(value) AS value, any_value(status) AS status
  FROM panel_usable GROUP BY _code, geo, _d HAVING count(*) = 1
)"""
