"""DuckDB reference queries that compute each non-shapefile ingest job's expected output from the input tables."""

from aquatally.plans.sql import (
    COUNTY_CROSSWALK_CTE,
    CURRENT_READINGS_CTE,
    READINGS_CTE,
    STATE_CROSSWALK_CTE,
    masked,
    matrices,
    number,
    readings,
    round_half_even,
)

SCAN_WIDE_CSV = f"""
WITH {matrices(1900, 2999)}
SELECT file_name, line_no, huc12, dataset, year, month, rate AS rate_mgd,
       CASE WHEN parsed IS NULL THEN nullif(text, '') END AS unparsed
FROM cells"""

MATRIX_FILE_VALIDATION = f"""
WITH {matrices(1900, 2999)},
files AS (SELECT file_name, dataset, count(*) FILTER (line_no <> 1) AS n FROM matrix_lines GROUP BY ALL),
counts AS (
    SELECT file_name, dataset, len(any_value(h.names)) - 2 AS watersheds,
           count(*) FILTER (ragged) AS ragged_lines, count(*) FILTER (NOT ragged AND NOT dated) AS bad_period_lines,
           count(good) - count(DISTINCT good) AS repeated_months,
           coalesce(max(good) - min(good) + 1 - count(DISTINCT good), 0)::BIGINT AS absent_months
    FROM headers h
    LEFT JOIN (SELECT *, CASE WHEN dated AND NOT ragged THEN y * 12 + m END AS good FROM data_lines)
    USING (file_name, dataset)
    WHERE h.status = 'ok' GROUP BY file_name, dataset)
SELECT file_name, dataset, coalesce(status, 'missing_column') AS status, n AS data_lines, watersheds,
       ragged_lines, bad_period_lines, repeated_months, absent_months
FROM files LEFT JOIN headers USING (file_name, dataset) LEFT JOIN counts USING (file_name, dataset)"""

EXPORT_WATERSHED_MATRIX = f"""
WITH {READINGS_CTE},
placed AS (
    SELECT *, dense_rank() OVER (file ORDER BY huc12) AS place,
           (dense_rank() OVER (file ORDER BY year, month) + 1)::INT AS line_no,
           count(DISTINCT huc12) OVER file AS watersheds
    FROM (SELECT *, left(huc12, 2) AS region FROM rates) WINDOW file AS (PARTITION BY dataset, region))
SELECT dataset, region, year, month, line_no, watersheds, count(*) AS filled_cells, sum(rate) AS total_mgd,
       sum(rate * place) AS placed_mgd
FROM placed GROUP BY ALL"""

_PLANT_COLUMNS = [
    "plant_code",
    "plant_name",
    "county",
    "state",
    "year",
    "cooling_type",
    "cu_mgd",
    "wd_mgd",
]

# Splitting a line on quotes gives alternating unquoted and quoted segments; only unquoted commas are delimiters.
DELIVERY_TEXT_CTE = rf"""
delivery_lines AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line
    FROM (SELECT file_path, string_split(ltrim(decode(content), chr(65279)), chr(10)) AS lines
          FROM source_files WHERE starts_with(file_path, 'plants/'))),
delivery_fields AS (
    SELECT *, string_split(array_to_string(list_transform(string_split(line, '"'),
                  lambda part, i: if(i % 2 = 1, replace(part, ',', chr(31)), part)), '"'), chr(31)) AS fields
    FROM delivery_lines),
delivery_headers AS (
    SELECT file_path, [lower(trim(regexp_replace(f, '["'']', '', 'g'))) FOR f IN fields] AS names
    FROM delivery_fields WHERE line_no = 1),
delivered_text AS (
    SELECT file_path, line_no,
           {", ".join(f"nullif(texts[list_position(names, '{name}')], '') AS {name}" for name in _PLANT_COLUMNS)}
    FROM (SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS texts
          FROM delivery_fields)
    JOIN delivery_headers USING (file_path)
    WHERE line_no > 1 AND list_has_all(names, {_PLANT_COLUMNS}) AND list_unique(names) = len(names)
      AND len(fields) = len(names) AND len(string_split(line, '"')) % 2 = 1)"""

SCAN_RECORD_CSV = f"""
WITH {DELIVERY_TEXT_CTE}
SELECT file_path, line_no, plant_code, plant_name, county, state,
       CASE WHEN y = floor(y) AND y BETWEEN 1900 AND 2999 THEN y::INT END AS year, cooling_type,
       {masked("cu")} AS cu_mgd, {masked("wd")} AS wd_mgd
FROM (SELECT *, {number("year")} AS y, {number("cu_mgd")} AS cu, {number("wd_mgd")} AS wd FROM delivered_text)"""

PLANT_DELIVERY_MERGE = f"""
WITH delivered AS (
    FROM ({SCAN_RECORD_CSV}) WHERE plant_code <> '' AND year BETWEEN 2000 AND 2999
    QUALIFY row_number() OVER (PARTITION BY plant_code, year ORDER BY file_path DESC, line_no DESC) = 1),
stored AS (
    FROM plant_annual WHERE plant_code <> '' AND year BETWEEN 2000 AND 2999
    QUALIFY row_number() OVER (PARTITION BY plant_code, year ORDER BY row_ord DESC) = 1)
SELECT plant_code, year, d.county, d.state, d.cu_mgd, d.wd_mgd,
       if(row_ord IS NULL, 'inserted', 'updated') AS outcome
FROM delivered d LEFT JOIN stored USING (plant_code, year)
UNION ALL
SELECT plant_code, year, nullif(county, ''), nullif(state, ''), {masked("cu_mgd")}, {masked("wd_mgd")}, 'kept'
FROM stored ANTI JOIN delivered USING (plant_code, year)"""

UNPIVOT_CROSSWALK_YEARS = f"""
WITH {COUNTY_CROSSWALK_CTE}
SELECT huc12, county_geoid, year, count(*) AS pieces, count(*) - count(fraction) AS masked,
       coalesce(sum(fraction), 0) AS weight
FROM county_pieces WHERE huc12 IS NOT NULL AND county_geoid IS NOT NULL GROUP BY huc12, county_geoid, year"""

MONTHLY_RATES_UPSERT = f"WITH {CURRENT_READINGS_CTE} FROM current_readings"


def _state_report_sql(source: str) -> str:
    return f"""
WITH {readings(source=source)}, {STATE_CROSSWALK_CTE}
SELECT dataset, stusps, year, sum({round_half_even("mgal / covered_days")} * fraction) AS mgd
FROM volumes JOIN calendar USING (dataset, year) JOIN state_pieces USING (huc12) GROUP BY ALL"""


STATE_REPORT_INCREMENTAL_REFRESH = f"""
WITH early AS (FROM huc_monthly WHERE received_at < TIMESTAMPTZ '2020-07-01 00:00:00+00')
SELECT dataset, stusps, year, first.mgd AS old_mgd, rebuilt.mgd
FROM ({_state_report_sql("huc_monthly")}) rebuilt
LEFT JOIN ({_state_report_sql("early")}) first USING (dataset, stusps, year)"""
