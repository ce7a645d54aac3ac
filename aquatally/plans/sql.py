"""DuckDB SQL fragments shared by each package's ``sql`` module.

The queries join and aggregate at row level, following the business rules literally, and share no code with
the Spark plans. That makes them an independent check on the plans' optimizations.
"""

from collections.abc import Iterable


def masked(value: str) -> str:
    """Build SQL that replaces non-finite values and no-data codes with null."""
    return (
        f"(CASE WHEN isfinite({value}) AND {value} NOT IN (999, 888) THEN {value} END)"
    )


def finite_or_null(value: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def padded(code: str, length: int = 12) -> str:
    """Build SQL that left-pads a code with zeros, without truncating longer codes."""
    return f"(repeat('0', greatest({length} - length({code}), 0)) || {code})"


def round_half_even(value: str) -> str:
    """Build SQL that rounds half to even at four decimal places."""
    return f"(round_even(({value}) * 10000, 0) / 10000)"


def number(text: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or yields null if it is invalid."""
    is_decimal = (
        rf"regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
    )
    return f"(CASE WHEN {is_decimal} THEN {finite_or_null(f'TRY_CAST({text} AS DOUBLE)')} END)"


def repeat_per_year(template: str, years: Iterable[int] = range(2000, 2021)) -> str:
    """Build a select list by substituting each year for YYYY in the template."""
    return ", ".join(template.replace("YYYY", str(year)) for year in years)


DAYS_IN_MONTH = "(CASE WHEN month BETWEEN 1 AND 12 THEN day(last_day(make_date(year, month, 1)))::INT END)"
DAYS_IN_YEAR = "dayofyear(make_date(year, 12, 31))"
IN_REPORT_MONTHS = "year BETWEEN 2000 AND 2020 AND month BETWEEN 1 AND 12"
IN_CALENDAR_MONTHS = "year BETWEEN 1900 AND 2999 AND month BETWEEN 1 AND 12"
NORMALIZED_HUC12 = padded(r"regexp_replace(huc12, '\.0$', '')")


def readings(
    first_year: int = 2000, last_year: int = 2020, source: str = "huc_monthly"
) -> str:
    """Build the CTEs over provisional readings: used, rates (monthly means), volumes (annual) and calendar."""
    return f"""
used AS (
    FROM {source}
    WHERE dataset IS NOT NULL AND huc12 IS NOT NULL
      AND year BETWEEN {first_year} AND {last_year} AND month BETWEEN 1 AND 12),
rates AS (
    SELECT dataset, huc12, year, month, {DAYS_IN_MONTH} AS days, avg({masked("rate_mgd")}) AS rate
    FROM used GROUP BY dataset, huc12, year, month HAVING rate IS NOT NULL),
volumes AS (
    SELECT dataset, huc12, year, sum(rate * days) AS mgal, count(*)::INT AS months, sum(days) AS own_days
    FROM rates GROUP BY ALL),
calendar AS (
    SELECT dataset, year, sum({DAYS_IN_MONTH}) AS covered_days, arg_min({DAYS_IN_MONTH}, month) AS first_days
    FROM (SELECT DISTINCT dataset, year, month FROM used) GROUP BY dataset, year)"""


def matrices(first_year: int = 2000, last_year: int = 2020) -> str:
    """Build the CTEs that parse matrix_lines, including headers, data_lines, kept, cells and column_years."""
    return rf"""
split AS (
    SELECT file_name, dataset, line_no,
           [regexp_replace(regexp_replace(c, '["'']', '', 'g'), '^\s+|\s+$', '', 'g')
            FOR c IN string_split(line, ',')] AS texts
    FROM matrix_lines),
headers AS (
    SELECT file_name, dataset,
           [CASE WHEN lower(c) IN ('year', 'month') THEN lower(c) ELSE {padded("lower(c)")} END
            FOR c IN texts] AS names,
           CASE WHEN NOT list_has_all(names, ['year', 'month']) THEN 'missing_column'
                WHEN list_unique(names) < len(names) THEN 'repeated_name' ELSE 'ok' END AS status
    FROM split WHERE line_no = 1),
dated_lines AS (
    SELECT *, texts[list_position(names, 'year')] AS year_text,
           texts[list_position(names, 'month')] AS month_text
    FROM split JOIN headers USING (file_name, dataset) WHERE line_no <> 1 AND status = 'ok'),
data_lines AS (
    SELECT *, len(texts) <> len(names) AS ragged, {number("year_text")} AS y, {number("month_text")} AS m,
           coalesce(y = floor(y) AND y BETWEEN {first_year} AND {last_year}
                    AND m = floor(m) AND m BETWEEN 1 AND 12, false) AS dated
    FROM dated_lines),
kept AS (SELECT *, y::INT AS year, m::INT AS month FROM data_lines WHERE dated AND NOT ragged),
cells AS (
    SELECT *, {number("text")} AS parsed, {masked("parsed")} AS rate
    FROM (SELECT file_name, dataset, line_no, year, month, {DAYS_IN_MONTH} AS days,
                 unnest(names) AS huc12, unnest(texts) AS text
          FROM kept)
    WHERE huc12 NOT IN ('year', 'month')),
column_years AS (
    SELECT file_name, dataset, huc12, year, sum(coalesce(rate, 0) * days) AS mgal,
           sum(days)::BIGINT AS covered_days, arg_min(days, line_no) AS first_days
    FROM cells GROUP BY ALL)"""


READINGS_CTE = readings()
MATRICES_CTE = matrices()

CURRENT_READINGS_CTE = f"""
current_readings AS (
    SELECT dataset, huc12, year, month, {masked("rate_mgd")} AS rate_mgd, reading_id, received_at
    FROM huc_monthly
    WHERE dataset IS NOT NULL AND huc12 IS NOT NULL AND {IN_CALENDAR_MONTHS}
    QUALIFY row_number() OVER (
        PARTITION BY dataset, huc12, year, month ORDER BY received_at DESC, reading_id DESC) = 1)"""

STATE_CROSSWALK_CTE = f"""
state_pieces AS (
    SELECT huc12, stusps, coalesce({finite_or_null("frac2")}, 0) AS fraction
    FROM huc_state WHERE stusps IS NOT NULL)"""

COUNTY_CROSSWALK_CTE = f"""
county_pieces AS (
    SELECT {padded("huc12")} AS huc12, {padded("county_geoid", 5)} AS county_geoid, county_name,
           right(label, 4)::INT AS year, {masked("area")} AS fraction
    FROM huc_county UNPIVOT INCLUDE NULLS (area FOR label IN ({repeat_per_year("frac_area_YYYY")})))"""

SUPPLY_CROSSWALK_CTE = f"""
supply_pieces AS (
    SELECT wsa_agidf, state_name AS state, name AS county, coalesce({finite_or_null("fraction")}, 0) AS fraction
    FROM wsa_county WHERE name IS NOT NULL AND state_name IS NOT NULL)"""

PLANT_SUMS = f"""coalesce(sum({masked("cu_mgd")}), 0) AS cu_mgd, coalesce(sum({masked("wd_mgd")}), 0) AS wd_mgd"""
ORIGINAL_WITHDRAWAL = f"""({masked("pop")} * {masked("est_per_capita")} / 1000000)"""
CORRECTED_WITHDRAWAL = (
    f"""({finite_or_null("pop")} * {masked("est_per_capita")} / 1000000)"""
)
