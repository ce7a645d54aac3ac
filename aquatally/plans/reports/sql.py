"""DuckDB SQL equivalents of the report jobs, written against the input tables."""

from aquatally.plans.sql import (
    CORRECTED_WITHDRAWAL,
    COUNTY_CROSSWALK_CTE,
    DAYS_IN_MONTH,
    IN_REPORT_MONTHS,
    MATRICES_CTE,
    ORIGINAL_WITHDRAWAL,
    PLANT_SUMS,
    READINGS_CTE,
    STATE_CROSSWALK_CTE,
    SUPPLY_CROSSWALK_CTE,
    NORMALIZED_HUC12,
    finite_or_null,
    masked,
    repeat_per_year,
    round_half_even,
)

_VOLUME = masked("ps_cu_m3_mtot")

# Totals for every crosswalk state in each dataset and year. Requires a table or CTE named annual.
_STATE_TOTALS = f"""{STATE_CROSSWALK_CTE},
totals AS (
    SELECT dataset, stusps, year, coalesce(mgd, 0) AS mgd
    FROM (SELECT *, unnest((SELECT list(DISTINCT stusps) FROM state_pieces)) AS stusps
          FROM (SELECT DISTINCT dataset, year FROM annual))
    LEFT JOIN (SELECT dataset, stusps, year, sum(rate * fraction) AS mgd
               FROM annual JOIN state_pieces USING (huc12) GROUP BY ALL) USING (dataset, stusps, year))"""
_STATE_YEARS = repeat_per_year("max(mgd) FILTER (year = YYYY) AS yearYYYY")

STATE_ANNUAL_FROM_RATES = f"""
WITH {MATRICES_CTE},
annual AS (
    SELECT dataset, huc12, year, {round_half_even("mgal / covered_days")} AS rate
    FROM (SELECT DISTINCT dataset, year FROM kept) LEFT JOIN column_years USING (dataset, year)),
{_STATE_TOTALS}
SELECT dataset, stusps, {_STATE_YEARS} FROM totals GROUP BY dataset, stusps"""

STATE_ANNUAL_FROM_VOLUMES = f"""
WITH means AS (
    SELECT {NORMALIZED_HUC12} AS code, year, month, avg(ps_cu_m3_mtot / 3785.41178 / {DAYS_IN_MONTH}) AS mean
    FROM huc_volume WHERE huc12 IS NOT NULL AND {IN_REPORT_MONTHS} AND isfinite(ps_cu_m3_mtot)
    GROUP BY code, year, month),
calendar AS (SELECT year, sum({DAYS_IN_MONTH}) AS days FROM (SELECT DISTINCT year, month FROM means) GROUP BY year),
annual AS (
    SELECT 'ps_cu' AS dataset, code AS huc12, year, {round_half_even("mgal / days")} AS rate
    FROM (SELECT code, year, sum(coalesce({masked("mean")}, 0) * {DAYS_IN_MONTH}) AS mgal FROM means GROUP BY code, year)
    JOIN calendar USING (year)),
{_STATE_TOTALS}
SELECT stusps, {_STATE_YEARS} FROM totals GROUP BY stusps"""

STATE_ANNUAL_FROM_VOLUMES_CORRECTED = f"""
WITH means AS (
    SELECT {NORMALIZED_HUC12} AS code, year, month, avg({_VOLUME}) AS mean
    FROM huc_volume WHERE huc12 IS NOT NULL AND {IN_REPORT_MONTHS} GROUP BY code, year, month),
calendar AS (SELECT year, sum({DAYS_IN_MONTH}) AS days FROM (SELECT DISTINCT year, month FROM means) GROUP BY year),
annual AS (
    SELECT 'ps_cu' AS dataset, code AS huc12, year, {round_half_even("m3 / 3785.41178 / days")} AS rate
    FROM (SELECT code, year, coalesce(sum(mean), 0) AS m3 FROM means GROUP BY ALL) JOIN calendar USING (year)),
{_STATE_TOTALS}
SELECT stusps, year, mgd FROM totals"""

STATE_MAP_LAYER = f"""
WITH {READINGS_CTE},
annual AS (
    SELECT dataset, huc12, year, {round_half_even("mgal / covered_days")} AS rate
    FROM calendar LEFT JOIN volumes USING (dataset, year)),
{_STATE_TOTALS}
SELECT dataset, stusps, state_name, hex(geometry) AS geometry_hex, crs, {repeat_per_year("yearYYYY")}
FROM (SELECT *, unnest((SELECT list(DISTINCT dataset) FROM used)) AS dataset FROM states)
LEFT JOIN (SELECT dataset, stusps, {_STATE_YEARS} FROM totals GROUP BY dataset, stusps) USING (dataset, stusps)"""

COUNTY_THERMOELECTRIC = f"""
WITH totals AS (
    SELECT name, year, {PLANT_SUMS}
    FROM plant_annual JOIN counties ON regexp_replace(county, '["'',]', '', 'g') = name
    WHERE year BETWEEN 2008 AND 2020 GROUP BY name, year)
SELECT name AS county,
       {repeat_per_year("max(cu_mgd) FILTER (year = YYYY) AS cumgdYYYY", range(2008, 2021))},
       {repeat_per_year("max(wd_mgd) FILTER (year = YYYY) AS wdmgdYYYY", range(2008, 2021))}
FROM totals GROUP BY name"""

COUNTY_THERMOELECTRIC_CORRECTED = f"""
SELECT state, county, year, count(*) AS plant_rows, {PLANT_SUMS}
FROM plant_annual SEMI JOIN counties ON state = stusps AND county = name
WHERE year BETWEEN 2008 AND 2020 GROUP BY state, county, year"""

_FIRST_STATE = (
    "first(state_name ORDER BY row_ord) FILTER (state_name IS NOT NULL) AS state"
)

COUNTY_SUPPLY_WITHDRAWAL = f"""
WITH totals AS (
    SELECT name AS county, year, {_FIRST_STATE},
           coalesce(sum({ORIGINAL_WITHDRAWAL} * {finite_or_null("fraction")}), 0) AS mgd
    FROM wsa_annual JOIN wsa_county ON sys_id = wsa_agidf
    WHERE year BETWEEN 2000 AND 2020 AND name IS NOT NULL GROUP BY name, year)
SELECT county, state, {repeat_per_year("max(mgd) FILTER (year = YYYY) AS wdgpd_YYYY")}
FROM totals GROUP BY county, state"""

COUNTY_SUPPLY_WITHDRAWAL_CORRECTED = f"""
WITH {SUPPLY_CROSSWALK_CTE}
SELECT state, county, year, coalesce(sum({CORRECTED_WITHDRAWAL} * fraction), 0) AS wd_mgd
FROM wsa_annual JOIN supply_pieces ON sys_id = wsa_agidf
WHERE year BETWEEN 2000 AND 2020 GROUP BY state, county, year"""

COUNTY_SUPPLY_CONSUMPTION = f"""
WITH totals AS (
    SELECT name AS county, year, {_FIRST_STATE},
           coalesce(sum({_VOLUME} / 3785.41178 / {DAYS_IN_MONTH}), 0) / 1000000 AS mgd
    FROM wsa_monthly JOIN wsa_county USING (wsa_agidf)
    WHERE {IN_REPORT_MONTHS} AND name IS NOT NULL GROUP BY name, year)
SELECT county, state, {repeat_per_year("max(mgd) FILTER (year = YYYY) AS cumgdYYYY")}
FROM totals GROUP BY county, state"""

COUNTY_SUPPLY_CONSUMPTION_CORRECTED = f"""
WITH {SUPPLY_CROSSWALK_CTE},
used AS (FROM wsa_monthly WHERE {IN_REPORT_MONTHS}),
calendar AS (SELECT year, sum({DAYS_IN_MONTH}) AS days FROM (SELECT DISTINCT year, month FROM used) GROUP BY year)
SELECT state, county, year, coalesce(sum({_VOLUME} * fraction), 0) / 3785.41178 / days AS cu_mgd
FROM used JOIN supply_pieces USING (wsa_agidf) JOIN calendar USING (year)
GROUP BY state, county, year, days"""

COUNTY_MAP_LAYER = f"""
SELECT county_geoid, state, name AS county, hex(geometry) AS geometry_hex, crs, {repeat_per_year("wdgpd_YYYY")}
FROM counties LEFT JOIN ({COUNTY_SUPPLY_WITHDRAWAL}) report ON name = report.county"""

COUNTY_IRRIGATION = f"""
WITH {MATRICES_CTE}, {COUNTY_CROSSWALK_CTE},
matches AS (
    SELECT dataset, county_geoid, regexp_replace(county_name, '["'',]', '', 'g') AS county, year,
           mgal / 12 / first_days * fraction AS mgd
    FROM (SELECT file_name, dataset, unnest(names) AS huc12 FROM headers WHERE status = 'ok')
    JOIN county_pieces USING (huc12)
    LEFT JOIN column_years USING (file_name, dataset, huc12, year)
    WHERE dataset IN ('ir_wd_tot', 'ir_cu') AND county_geoid IS NOT NULL AND county_name IS NOT NULL)
SELECT dataset, county_geoid, county, {repeat_per_year("coalesce(sum(mgd) FILTER (year = YYYY), 0) AS wdmgdYYYY")}
FROM matches GROUP BY dataset, county_geoid, county"""

COUNTY_IRRIGATION_CORRECTED = f"""
WITH {MATRICES_CTE}, {COUNTY_CROSSWALK_CTE}
SELECT dataset, county_geoid, year, coalesce(sum(mgal / covered_days * fraction), 0) AS mgd
FROM column_years JOIN county_pieces USING (huc12, year)
WHERE dataset IN ('ir_wd_tot', 'ir_cu') AND county_geoid IS NOT NULL GROUP BY ALL"""

STATE_BATCH_ROLLUP = f"""
WITH reports AS (
    FROM ({STATE_ANNUAL_FROM_RATES}) WHERE dataset <> 'ps_cu'
    UNION ALL BY NAME SELECT 'ps_cu' AS dataset, * FROM ({STATE_ANNUAL_FROM_VOLUMES})),
numbered AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY stusps)::INT AS row_no FROM reports)
SELECT dataset, stusps, label, row_no, mgd FROM numbered UNPIVOT (mgd FOR label IN ({repeat_per_year("yearYYYY")}))"""

_COUNTY_CELLS = f"""
reports AS (
    SELECT 'te' AS dataset, * FROM ({COUNTY_THERMOELECTRIC})
    UNION ALL BY NAME SELECT 'ps_wd' AS dataset, * FROM ({COUNTY_SUPPLY_WITHDRAWAL})
    UNION ALL BY NAME SELECT 'ps_cu' AS dataset, * FROM ({COUNTY_SUPPLY_CONSUMPTION})
    UNION ALL BY NAME FROM ({COUNTY_IRRIGATION})),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY dataset ORDER BY county_geoid, county, state NULLS LAST)::INT AS row_no
    FROM reports),
report_cells AS (FROM numbered UNPIVOT (mgd FOR label IN ({repeat_per_year("cumgdYYYY, wdmgdYYYY, wdgpd_YYYY")})))"""

COUNTY_BATCH_ROLLUP = f"""
WITH {_COUNTY_CELLS},
withheld AS (
    WITH {MATRICES_CTE}
    SELECT dataset FROM kept WHERE dataset IN ('ir_wd_tot', 'ir_cu')
    GROUP BY dataset HAVING count(DISTINCT year) < 21)
SELECT dataset, row_no, label, county_geoid, county, state, mgd,
       (SELECT count(*) FROM counties WHERE name = county) AS map_rows
FROM report_cells ANTI JOIN withheld USING (dataset)"""

COUNTY_BATCH_ROLLUP_CORRECTED = f"""
WITH report_cells AS (
    SELECT 'te' AS dataset, county, state, unnest(['cumgd' || year, 'wdmgd' || year]) AS label,
           unnest([cu_mgd, wd_mgd]) AS mgd
    FROM ({COUNTY_THERMOELECTRIC_CORRECTED})
    UNION ALL BY NAME
    SELECT 'ps_wd' AS dataset, county, state, 'wdgpd_' || year AS label, wd_mgd AS mgd
    FROM ({COUNTY_SUPPLY_WITHDRAWAL_CORRECTED})
    UNION ALL BY NAME
    SELECT 'ps_cu' AS dataset, county, state, 'cumgd' || year AS label, cu_mgd AS mgd
    FROM ({COUNTY_SUPPLY_CONSUMPTION_CORRECTED})
    UNION ALL BY NAME
    SELECT dataset, county_geoid, 'wdmgd' || year AS label, mgd FROM ({COUNTY_IRRIGATION_CORRECTED}))
SELECT dataset, dense_rank() OVER (PARTITION BY dataset ORDER BY county_geoid, county, state)::INT AS row_no,
       label, county_geoid, county, state, mgd,
       (SELECT count(*) FROM counties
        WHERE counties.county_geoid = report_cells.county_geoid
           OR name = county AND if(dataset = 'te', stusps, state_name) = state) AS map_rows
FROM report_cells"""

BATCH_ROLLUP = f"""
SELECT level, dataset, max(row_no) AS report_rows, count(*) AS cells, sum(mgd) AS cell_sum
FROM (SELECT 'state' AS level, dataset, row_no, mgd FROM ({STATE_BATCH_ROLLUP})
      UNION ALL SELECT 'county', dataset, row_no, mgd FROM ({COUNTY_BATCH_ROLLUP}))
GROUP BY ALL"""

_CORRECTED_MEASURES = f"""
corrected AS (
    SELECT state, county, year, unnest(['te_cu', 'te_wd']) AS measure, unnest([cu_mgd, wd_mgd]) AS mgd
    FROM ({COUNTY_THERMOELECTRIC_CORRECTED})
    UNION ALL BY NAME
    SELECT state, county, year, 'ps_wd' AS measure, wd_mgd AS mgd FROM ({COUNTY_SUPPLY_WITHDRAWAL_CORRECTED})
    UNION ALL BY NAME
    SELECT state, county, year, 'ps_cu' AS measure, cu_mgd AS mgd FROM ({COUNTY_SUPPLY_CONSUMPTION_CORRECTED})
    UNION ALL BY NAME
    SELECT county_geoid AS given_id, year, dataset AS measure, mgd FROM ({COUNTY_IRRIGATION_CORRECTED}))"""

COUNTY_WATER_BUDGET = f"""
WITH {_CORRECTED_MEASURES},
located AS (
    SELECT *, CASE left(measure, 2)
        WHEN 'te' THEN (SELECT min(county_geoid) FROM counties WHERE name = county AND stusps = state)
        WHEN 'ps' THEN (SELECT min(county_geoid) FROM counties WHERE name = county AND state_name = state)
        ELSE (SELECT min(county_geoid) FROM counties WHERE county_geoid = given_id) END AS id
    FROM corrected)
SELECT id AS county_geoid, year,
       sum(mgd) FILTER (measure = 'te_wd') AS te_wd_mgd,
       sum(mgd) FILTER (measure = 'ps_wd') AS ps_wd_mgd,
       sum(mgd) FILTER (measure = 'ir_wd_tot') AS ir_wd_mgd,
       sum(mgd) FILTER (measure = 'te_cu') AS te_cu_mgd,
       sum(mgd) FILTER (measure = 'ps_cu') AS ps_cu_mgd,
       sum(mgd) FILTER (measure = 'ir_cu') AS ir_cu_mgd,
       coalesce(sum(mgd) FILTER (measure LIKE '%wd%'), 0) AS total_wd_mgd,
       coalesce(sum(mgd) FILTER (measure LIKE '%cu'), 0) AS total_cu_mgd
FROM located WHERE id IS NOT NULL GROUP BY id, year"""

ORIGINAL_VS_CORRECTED_TOTALS = f"""
WITH {_COUNTY_CELLS}, {_CORRECTED_MEASURES}
SELECT measure, year, original_mgd, corrected_mgd, original_mgd / nullif(corrected_mgd, 0) AS ratio
FROM (SELECT if(dataset = 'te', 'te_' || left(label, 2), dataset) AS measure, right(label, 4)::INT AS year,
             sum(mgd) AS original_mgd
      FROM report_cells GROUP BY ALL)
FULL JOIN (SELECT measure, year, sum(mgd) AS corrected_mgd FROM corrected GROUP BY ALL) USING (measure, year)"""
