"""DuckDB reference queries over the input tables for the analysis jobs that return exact results."""

from aquatally.plans.sql import (
    CORRECTED_WITHDRAWAL,
    DAYS_IN_MONTH,
    IN_CALENDAR_MONTHS,
    IN_REPORT_MONTHS,
    READINGS_CTE,
    STATE_CROSSWALK_CTE,
    SUPPLY_CROSSWALK_CTE,
    NORMALIZED_HUC12,
    DAYS_IN_YEAR,
    finite_or_null,
    masked,
    repeat_per_year,
    readings,
    round_half_even,
)

_STATE_RATES = f"""{READINGS_CTE}, {STATE_CROSSWALK_CTE},
state_rates AS (
    SELECT dataset, stusps, year, sum(rate * days * fraction) / covered_days AS mgd
    FROM rates JOIN state_pieces USING (huc12) JOIN calendar USING (dataset, year)
    GROUP BY dataset, stusps, year, covered_days)"""

STATE_SECTOR_BUDGET = f"""
WITH {_STATE_RATES}
SELECT stusps, year, coalesce(sum(mgd) FILTER (dataset LIKE 'ir%'), 0) AS irrigation_mgd,
       coalesce(sum(mgd) FILTER (dataset LIKE 'ps%'), 0) AS supply_mgd,
       coalesce(sum(mgd) FILTER (dataset LIKE 'te%'), 0) AS thermoelectric_mgd, sum(mgd) AS total_mgd,
       coalesce(sum(mgd) FILTER (dataset LIKE '%gw'), 0) / nullif(sum(mgd), 0) AS groundwater_share
FROM state_rates WHERE regexp_full_match(dataset, '(ir|ps|te)_wd_(gw|sw)') GROUP BY stusps, year"""

STATE_ANNUAL_CHANGE = f"""
WITH {_STATE_RATES}
SELECT *,
       mgd / (SELECT nullif(max(o.mgd), 0) FROM state_rates o
              WHERE o.dataset = s.dataset AND o.stusps = s.stusps AND o.year = s.year - 1) AS previous_ratio,
       (SELECT avg(o.mgd) FROM state_rates o
        WHERE o.dataset = s.dataset AND o.stusps = s.stusps AND s.year - o.year BETWEEN 0 AND 4) AS mean5_mgd,
       mgd / nullif(sum(mgd) OVER (PARTITION BY dataset, year), 0) AS national_share
FROM state_rates s"""

STATE_WATER_YEAR_VOLUMES = f"""
WITH {readings(1900, 2999)}, {STATE_CROSSWALK_CTE},
state_months AS (
    SELECT dataset, stusps, if(month >= 10, year + 1, year) AS water_year,
           if(month >= 10, month - 9, month + 3) AS water_month, sum(rate * days * fraction) AS mgal
    FROM rates JOIN state_pieces USING (huc12) GROUP BY ALL)
SELECT *, sum(mgal) OVER (PARTITION BY dataset, stusps, water_year ORDER BY water_month) AS running_mgal
FROM state_months"""

TOP_WATERSHEDS_BY_STATE = f"""
WITH {READINGS_CTE}, {STATE_CROSSWALK_CTE},
shares AS (
    SELECT dataset, stusps, year, huc12, sum(rate * days * fraction) AS mgal
    FROM rates JOIN state_pieces USING (huc12) GROUP BY ALL HAVING mgal > 0)
SELECT dataset, stusps, year, row_number() OVER (state ORDER BY mgal DESC, huc12)::INT AS place, huc12, mgal,
       mgal / sum(mgal) OVER state AS state_share
FROM shares WINDOW state AS (PARTITION BY dataset, stusps, year) QUALIFY place <= 5"""

VOLUMES_TO_MONTHLY_RATES = f"""
SELECT code AS huc12, month_start, days, count(*) AS reports, count(rate) AS usable, avg(rate) AS mean_mgd,
       min(rate) AS min_mgd, max(rate) AS max_mgd
FROM (SELECT {NORMALIZED_HUC12} AS code, make_date(year, month, 1) AS month_start, {DAYS_IN_MONTH} AS days,
             {masked("ps_cu_m3_mtot")} / 3785.41178 / days AS rate
      FROM huc_volume WHERE huc12 IS NOT NULL AND {IN_CALENDAR_MONTHS})
GROUP BY code, month_start, days"""

WATERSHED_ANNUAL_RATES = f"""
WITH {readings(2000, 2021)},
annual AS (
    SELECT dataset, huc12, year, {round_half_even("coalesce(mgal, 0) / covered_days")} AS mgd
    FROM (SELECT DISTINCT dataset, huc12 FROM used) JOIN calendar USING (dataset)
    LEFT JOIN volumes USING (dataset, huc12, year))
SELECT dataset, huc12, {repeat_per_year("max(mgd) FILTER (year = YYYY) AS yearYYYY", range(2000, 2022))}
FROM annual GROUP BY dataset, huc12"""

ANNUALIZATION_METHOD_GAP = f"""
WITH {READINGS_CTE}
SELECT dataset, huc12, year, months, mgal, mgal / covered_days AS day_weighted_mgd,
       mgal / 12 / first_days AS first_month_mgd, mgal / own_days AS reported_days_mgd
FROM volumes JOIN calendar USING (dataset, year)"""

HYDROLOGIC_UNIT_ROLLUP = f"""
WITH {READINGS_CTE}
SELECT dataset, year, digits, left(huc12, digits) AS unit, count(DISTINCT huc12) AS watersheds,
       sum(mgal) AS mgal, sum(mgal) / covered_days AS mgd
FROM (SELECT *, unnest([0, 2, 4, 6, 8, 10]) AS digits FROM volumes) JOIN calendar USING (dataset, year)
GROUP BY dataset, year, digits, unit, covered_days"""

WATERSHED_SEASONALITY = f"""
WITH {READINGS_CTE}
SELECT dataset, huc12, first(month ORDER BY normal DESC, month) AS peak_month, max(normal) AS peak_mgd,
       max(normal) / avg(normal) AS peaking_factor,
       sum(normal) FILTER (month IN (6, 7, 8)) / sum(normal) AS summer_share,
       (count(*) FILTER (normal > 0))::INT AS active_months
FROM (SELECT dataset, huc12, month, avg(rate) AS normal FROM rates GROUP BY ALL)
GROUP BY dataset, huc12 HAVING count(*) = 12 AND sum(normal) > 0"""

WATERSHED_TRENDS = f"""
WITH {READINGS_CTE},
complete AS (
    SELECT dataset, huc12, year, mgal / own_days AS mgd, count(*) OVER (PARTITION BY dataset, huc12) AS n
    FROM volumes WHERE months = 12),
changes AS (
    SELECT dataset, huc12, a.n, if(abs(b.mgd - a.mgd) < 1e-9, 0, b.mgd - a.mgd) AS change,
           b.year - a.year AS apart
    FROM complete a JOIN complete b USING (dataset, huc12) WHERE a.year < b.year AND a.n >= 5)
SELECT dataset, huc12, n::INT AS complete_years, sum(sign(change))::INT AS kendall_s,
       median(change / apart) AS sen_slope
FROM changes GROUP BY dataset, huc12, n"""

WATERSHED_USE_CONCENTRATION = f"""
WITH {READINGS_CTE},
ranked AS (
    SELECT *, row_number() OVER down AS place, sum(mgal) OVER down AS reached,
           sum(mgal) OVER (PARTITION BY dataset, year) AS whole
    FROM volumes WHERE mgal > 0 WINDOW down AS (PARTITION BY dataset, year ORDER BY mgal DESC, huc12))
SELECT dataset, year, count(*) AS watersheds, sum(mgal) AS total_mgal,
       min(place) FILTER (reached >= 0.5 * whole) AS watersheds_50,
       min(place) FILTER (reached >= 0.9 * whole) AS watersheds_90,
       sum(reached - place * mgal) / (count(*) * sum(mgal)) AS gini
FROM ranked GROUP BY dataset, year"""

COUNTY_POPULATION_SERVED = f"""
WITH {SUPPLY_CROSSWALK_CTE},
pairs AS (
    SELECT *, coalesce({finite_or_null("pop")} * fraction, 0) AS people, {masked("est_per_capita")} AS gallons
    FROM wsa_annual JOIN supply_pieces ON sys_id = wsa_agidf WHERE year BETWEEN 2000 AND 2020)
SELECT state, county, year, count(DISTINCT sys_id) AS service_areas, sum(people) AS population,
       sum(people * gallons) FILTER (people > 0)
       / sum(people) FILTER (people > 0 AND gallons IS NOT NULL) AS gallons_per_person
FROM pairs GROUP BY state, county, year"""

_AREAS = f"""
withdrawals AS (
    SELECT sys_id AS wsa_agidf, year, sum({CORRECTED_WITHDRAWAL}) AS annual_mgd FROM wsa_annual
    WHERE sys_id IS NOT NULL AND year BETWEEN 2000 AND 2020 GROUP BY ALL HAVING annual_mgd IS NOT NULL),
reports AS (
    SELECT wsa_agidf, year, month, {masked("ps_cu_m3_mtot")} AS volume FROM wsa_monthly
    WHERE wsa_agidf IS NOT NULL AND {IN_REPORT_MONTHS} AND volume IS NOT NULL)"""

SUPPLY_CONSUMPTIVE_FRACTION = f"""
WITH {_AREAS},
consumption AS (
    SELECT wsa_agidf, year, count(*)::INT AS n, sum(m3) / 3785.41178 / sum({DAYS_IN_MONTH}) AS cu_mgd
    FROM (SELECT wsa_agidf, year, month, sum(volume) AS m3 FROM reports GROUP BY ALL) GROUP BY wsa_agidf, year)
SELECT wsa_agidf, year, coalesce(n, 0) AS months, annual_mgd AS wd_mgd, cu_mgd,
       CASE WHEN n = 12 AND annual_mgd > 0 THEN cu_mgd / annual_mgd END AS consumed_share
FROM withdrawals FULL JOIN consumption USING (wsa_agidf, year)"""

SUPPLY_MONTHLY_DISAGGREGATION = f"""
WITH {_AREAS},
shares AS (
    SELECT *, count(m3) OVER area = 12 AS patterned, m3 / sum(m3) OVER area AS part
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM withdrawals)
    LEFT JOIN (SELECT wsa_agidf, year, month, sum(volume) AS m3 FROM reports WHERE volume > 0 GROUP BY ALL)
    USING (wsa_agidf, year, month)
    WINDOW area AS (PARTITION BY wsa_agidf, year))
SELECT wsa_agidf, year, month, if(patterned, 'consumption', 'days') AS basis,
       annual_mgd * {DAYS_IN_YEAR} * if(patterned, part, {DAYS_IN_MONTH} / {DAYS_IN_YEAR}) / {DAYS_IN_MONTH} AS wd_mgd
FROM shares"""
