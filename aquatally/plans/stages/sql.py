"""DuckDB reference queries that compute each stage job's expected output from the input tables."""

from aquatally.plans.ingest.sql import DELIVERY_TEXT_CTE, SCAN_WIDE_CSV
from aquatally.plans.reports.sql import (
    COUNTY_SUPPLY_CONSUMPTION_CORRECTED,
    COUNTY_SUPPLY_WITHDRAWAL_CORRECTED,
    COUNTY_THERMOELECTRIC_CORRECTED,
)
from aquatally.plans.sql import (
    CORRECTED_WITHDRAWAL,
    COUNTY_CROSSWALK_CTE,
    DAYS_IN_MONTH,
    IN_CALENDAR_MONTHS,
    MATRICES_CTE,
    ORIGINAL_WITHDRAWAL,
    PLANT_SUMS,
    READINGS_CTE,
    STATE_CROSSWALK_CTE,
    SUPPLY_CROSSWALK_CTE,
    NORMALIZED_HUC12,
    finite_or_null,
    masked,
    number,
    repeat_per_year,
    readings,
    round_half_even,
)

MATRIX_COLUMN_NAMES = r"""
SELECT *, lower(regexp_replace(regexp_replace(written, '["'']', '', 'g'), '^\s+|\s+$', '', 'g')) AS name
FROM (SELECT file_name, dataset, (generate_subscripts(texts, 1) - 1)::INT AS position, unnest(texts) AS written
      FROM (SELECT *, string_split(line, ',') AS texts FROM matrix_lines WHERE line_no = 1))"""

SERVICE_AREA_PIECES = "SELECT row_ord, wsa_agidf, name AS county, state_name AS state, fraction FROM wsa_county"

PLANT_MEASURES = "SELECT row_ord, county, state, year, cu_mgd, wd_mgd FROM plant_annual"

MASKED_PLANT_MEASURES = f"""
SELECT row_ord, county, state, year, {masked("cu_mgd")} AS cu_mgd, {masked("wd_mgd")} AS wd_mgd
FROM plant_annual"""

ZEROED_IRRIGATION_FRACTIONS = f"""
SELECT huc12, county_geoid, county_name,
       {repeat_per_year("if(frac_area_YYYY IN (999, 888), 0, frac_area_YYYY) AS frac_area_YYYY")}
FROM huc_county"""

VOLUMES_SINCE_FIRST_REPORT_YEAR = "FROM huc_volume WHERE year BETWEEN 2000 AND 2999"

READINGS_IN_REPORT_YEARS = (
    "SELECT * EXCLUDE (received_at) FROM huc_monthly WHERE year BETWEEN 2000 AND 2020"
)

WATERSHED_CODE_SPELLINGS = f"""
SELECT written, row_count, {NORMALIZED_HUC12} AS huc12
FROM (SELECT huc12, huc12 AS written, count(*) AS row_count FROM huc_volume GROUP BY huc12)"""

UNQUOTED_PLANT_NAMES = """
SELECT row_ord, translate(plant_name, '"''', '') AS plant_name, translate(county, '"''', '') AS county
FROM plant_annual"""

MATRIX_CELL_KINDS = f"""
SELECT dataset, unparsed, count(*) AS cells, count(rate_mgd) AS rates, sum(rate_mgd) AS total_mgd
FROM ({SCAN_WIDE_CSV}) GROUP BY ALL"""

TYPED_DELIVERY_KEYS = f"""
WITH {DELIVERY_TEXT_CTE}
SELECT file_path, line_no, plant_code, written_year, CASE WHEN y = floor(y) THEN TRY_CAST(y AS INT) END AS year
FROM (SELECT *, year AS written_year, {number("year")} AS y FROM delivered_text)"""

DELIVERED_MONTHS = f"""
WITH {readings(1900, 2999)}
SELECT dataset, make_date(year, month, 1) AS month_start, count(*) AS readings FROM used GROUP BY ALL"""

COVERED_MONTH_LENGTHS = f"""
WITH {readings(1900, 2999)} SELECT DISTINCT dataset, year, month, {DAYS_IN_MONTH} AS days FROM used"""

SERVICE_AREA_MONTHLY_RATES = f"""
SELECT wsa_agidf, year, month, {masked("ps_cu_m3_mtot")} / 3785.41178 / {DAYS_IN_MONTH} AS cu_mgd
FROM wsa_monthly WHERE wsa_agidf IS NOT NULL AND {IN_CALENDAR_MONTHS}"""

WATERSHED_MONTHLY_VOLUMES = f"""
WITH {READINGS_CTE} SELECT dataset, huc12, year, month, rate AS rate_mgd, rate * days AS mgal FROM rates"""


def _apportion_by_county_sql(value: str, alias: str) -> str:
    return f"""
WITH {SUPPLY_CROSSWALK_CTE}
SELECT wsa_agidf, state, county, year, sum({value} * fraction) AS {alias}
FROM wsa_annual JOIN supply_pieces ON sys_id = wsa_agidf WHERE year BETWEEN 2000 AND 2020 GROUP BY ALL"""


WITHDRAWAL_BY_PIECE = _apportion_by_county_sql(CORRECTED_WITHDRAWAL, "wd_mgd")

POPULATION_BY_PIECE = _apportion_by_county_sql(finite_or_null("pop"), "population")

SERVICE_AREA_GALLONS = f"""
SELECT sys_id, year, {finite_or_null("pop")} * {masked("est_per_capita")} AS wd_gpd, wd_gpd / 1000000 AS wd_mgd
FROM wsa_annual"""

ROUNDED_READINGS = f"""
WITH {READINGS_CTE}
SELECT reading_id, dataset, huc12, rate_mgd, {round_half_even("rate_mgd")} AS rounded_mgd
FROM used WHERE {masked("rate_mgd")} IS NOT NULL"""

DAY_WEIGHTED_COLUMN_RATES = f"""
WITH {MATRICES_CTE}
SELECT file_name, dataset, huc12, year, mgal, covered_days, mgal / covered_days AS mgd FROM column_years"""

FIRST_MONTH_COLUMN_RATES = f"""
WITH {MATRICES_CTE}
SELECT file_name, dataset, huc12, year, mgal, first_days AS first_month_days, mgal / 12 / first_days AS mgd
FROM column_years WHERE dataset IN ('ir_wd_tot', 'ir_cu')"""

WATERSHED_STATE_PAIRS = f"""
WITH {READINGS_CTE}, {STATE_CROSSWALK_CTE}
SELECT huc12, stusps, weight, dataset, year, mgal
FROM (SELECT huc12, stusps, sum(fraction) AS weight FROM state_pieces WHERE huc12 IS NOT NULL GROUP BY ALL)
LEFT JOIN volumes USING (huc12)"""

WATERSHED_COUNTY_PAIRS = f"""
WITH {READINGS_CTE}, {COUNTY_CROSSWALK_CTE}
SELECT dataset, huc12, county_geoid, year, mgal, coalesce(sum(fraction), 0) AS weight
FROM volumes JOIN county_pieces USING (huc12, year)
WHERE dataset IN ('ir_wd_tot', 'ir_cu') AND county_geoid IS NOT NULL GROUP BY ALL"""

PLANT_SUMS_BY_NAME = f"""
SELECT county, year, {PLANT_SUMS} FROM plant_annual
WHERE county IS NOT NULL AND year BETWEEN 2008 AND 2020 GROUP BY county, year"""

PLANT_COUNTY_PAIRS = f"""
SELECT sums.*, county_geoid, stusps FROM ({PLANT_SUMS_BY_NAME}) sums JOIN counties ON county = name"""


def _annual_area_withdrawals_sql(withdrawal_expr: str) -> str:
    return f"""
SELECT sys_id AS wsa_agidf, year, count(*) AS reports, sum({withdrawal_expr}) AS wd_mgd
FROM wsa_annual WHERE year BETWEEN 2000 AND 2020 GROUP BY ALL"""


SERVICE_AREA_COUNTY_PAIRS = f"""
WITH {SUPPLY_CROSSWALK_CTE}
SELECT wsa_agidf, state, county, year, wd_mgd, sum(fraction) AS weight
FROM ({_annual_area_withdrawals_sql(CORRECTED_WITHDRAWAL)}) JOIN supply_pieces USING (wsa_agidf) GROUP BY ALL"""

REJOINED_SERVICE_AREA_PAIRS = f"""
SELECT wsa_agidf, name, state_name, fraction, count(*) AS copies, year, reports, wd_mgd
FROM wsa_county JOIN ({_annual_area_withdrawals_sql(ORIGINAL_WITHDRAWAL)}) USING (wsa_agidf) GROUP BY ALL"""

STATE_VOLUMES = f"""
WITH {READINGS_CTE}, {STATE_CROSSWALK_CTE}
SELECT dataset, stusps, year, sum(rate * days * fraction) AS mgal
FROM rates JOIN state_pieces USING (huc12) GROUP BY ALL"""

COUNTY_IRRIGATION_VOLUMES = f"""
SELECT dataset, county_geoid, year, sum(mgal * weight) AS mgal FROM ({WATERSHED_COUNTY_PAIRS}) GROUP BY ALL"""

FIRST_PLANT_STATES = """
SELECT county, year, first(state ORDER BY row_ord) FILTER (state IS NOT NULL) AS state FROM plant_annual
WHERE county IS NOT NULL AND year BETWEEN 2008 AND 2020 GROUP BY county, year"""

WATERSHED_MONTH_MATRIX = f"""
WITH means AS (
    SELECT year, month, {NORMALIZED_HUC12} AS code, avg(ps_cu_m3_mtot / 3785.41178 / {DAYS_IN_MONTH}) AS rate
    FROM huc_volume WHERE huc12 IS NOT NULL AND {IN_CALENDAR_MONTHS} AND isfinite(ps_cu_m3_mtot) GROUP BY ALL)
SELECT year, month, left(code, 8) AS tile, list(code ORDER BY code) AS huc12s, list(rate ORDER BY code) AS rates_mgd
FROM (SELECT *, unnest((SELECT list(DISTINCT code) FROM means)) AS code FROM (SELECT DISTINCT year, month FROM means))
LEFT JOIN means USING (year, month, code) GROUP BY ALL"""

WATERSHED_MONTH_MEANS = f"""
WITH means AS (
    SELECT year, month, {NORMALIZED_HUC12} AS code, avg({masked("ps_cu_m3_mtot")} / 3785.41178 / {DAYS_IN_MONTH}) AS rate
    FROM huc_volume WHERE huc12 IS NOT NULL AND year BETWEEN 1900 AND 2999 AND month BETWEEN 1 AND 12 GROUP BY ALL)
SELECT year, month, left(code, -4) AS block, map_from_entries(list((code, rate) ORDER BY code)) AS means
FROM means GROUP BY ALL"""

IRRIGATION_MATRIX_ROWS = f"""
WITH {MATRICES_CTE}
SELECT dataset, year, month, huc12, rate AS rate_mgd FROM cells WHERE dataset IN ('ir_wd_tot', 'ir_cu')"""

MATRIX_COLUMN_TABLE = f"""
SELECT file_name, dataset, huc12, {repeat_per_year(f"max({round_half_even('mgd')}) FILTER (year = YYYY) AS yearYYYY")}
FROM ({DAY_WEIGHTED_COLUMN_RATES}) GROUP BY file_name, dataset, huc12"""

STATE_VOLUME_TABLE = f"""
SELECT dataset, stusps, {repeat_per_year("max(mgal) FILTER (year = YYYY) AS mgalYYYY")}
FROM ({STATE_VOLUMES}) GROUP BY dataset, stusps"""

_PLANT_YEARS = f"""{repeat_per_year("max(cu_mgd) FILTER (year = YYYY) AS cumgdYYYY", range(2008, 2021))},
{repeat_per_year("max(wd_mgd) FILTER (year = YYYY) AS wdmgdYYYY", range(2008, 2021))}"""

PLANT_SUM_TABLE = (
    f"SELECT county, {_PLANT_YEARS} FROM ({PLANT_SUMS_BY_NAME}) GROUP BY county"
)

SERVICE_AREA_WITHDRAWAL_TABLE = f"""
SELECT wsa_agidf, {repeat_per_year("max(wd_mgd) FILTER (year = YYYY) AS wdgpd_YYYY")}
FROM ({_annual_area_withdrawals_sql(ORIGINAL_WITHDRAWAL)}) WHERE wsa_agidf IS NOT NULL GROUP BY wsa_agidf"""

_WITHDRAWAL_TABLE = f"""
SELECT state, county, {repeat_per_year("max(wd_mgd) FILTER (year = YYYY) AS wdgpd_YYYY")}
FROM ({COUNTY_SUPPLY_WITHDRAWAL_CORRECTED}) GROUP BY state, county"""

COUNTY_SUPPLY_TABLE = f"""
FROM ({_WITHDRAWAL_TABLE})
LEFT JOIN (SELECT state, county, {repeat_per_year("max(cu_mgd) FILTER (year = YYYY) AS cumgdYYYY")}
           FROM ({COUNTY_SUPPLY_CONSUMPTION_CORRECTED}) GROUP BY state, county) USING (state, county)"""

SORTED_PLANT_SUMS = f"{PLANT_SUMS_BY_NAME} ORDER BY year, county"

COUNTY_PLANT_MAP = f"""
FROM (SELECT 'te' AS dataset, stusps AS state, name AS county, county_geoid, state_name,
             hex(geometry) AS geometry_hex, crs
      FROM counties)
LEFT JOIN (SELECT state, county, {_PLANT_YEARS} FROM ({COUNTY_THERMOELECTRIC_CORRECTED})
           GROUP BY state, county) USING (state, county)"""

WRITTEN_PLANT_SUMS = PLANT_SUM_TABLE

WRITTEN_SUPPLY_MAP = f"""
FROM (SELECT 'ps_wd' AS dataset, state_name AS state, name AS county, county_geoid, stusps,
             hex(geometry) AS geometry_hex, crs
      FROM counties)
LEFT JOIN ({_WITHDRAWAL_TABLE}) USING (state, county)"""
