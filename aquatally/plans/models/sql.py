"""DuckDB reference queries over the input tables for the iterative jobs that have an exact result."""

from aquatally.plans.sql import (
    COUNTY_CROSSWALK_CTE,
    READINGS_CTE,
    STATE_CROSSWALK_CTE,
    padded,
)

# Connected components by minimum-label propagation: each county ID propagates through counties with larger IDs.
WATERSHED_COUNTY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT {padded("huc12")} AS huc12, {padded("county_geoid", 5)} AS county
    FROM huc_county WHERE huc12 IS NOT NULL AND county_geoid IS NOT NULL),
neighbours AS (SELECT DISTINCT a.county, b.county AS other FROM links a JOIN links b USING (huc12)),
reached AS (
    SELECT county, county AS origin FROM links
    UNION SELECT other, origin FROM reached JOIN neighbours USING (county) WHERE origin < other),
grouped AS (
    SELECT huc12, county, min(origin) AS group_id FROM links JOIN reached USING (county) GROUP BY ALL)
SELECT DISTINCT huc12, group_id, count(DISTINCT county) OVER (PARTITION BY group_id) AS group_counties,
       count(DISTINCT huc12) OVER (PARTITION BY group_id) AS group_watersheds
FROM grouped"""

BALANCE_IRRIGATION_ALLOCATION = f"""
WITH RECURSIVE {READINGS_CTE}, {STATE_CROSSWALK_CTE}, {COUNTY_CROSSWALK_CTE},
pieces AS (
    SELECT huc12, year, county_geoid, stusps, mgal, mgal * fraction AS start
    FROM volumes JOIN county_pieces USING (huc12, year) JOIN counties USING (county_geoid)
    WHERE dataset = 'ir_wd_tot' AND mgal > 0 AND fraction > 0),
targets AS (
    SELECT stusps, year, sum(mgal * fraction) AS target
    FROM (SELECT DISTINCT huc12, year, mgal FROM pieces) JOIN state_pieces USING (huc12)
    WHERE fraction > 0 GROUP BY ALL),
fitted AS (
    SELECT 0 AS pass, huc12, year, county_geoid, stusps, mgal, start, target, start AS amount
    FROM pieces LEFT JOIN targets USING (stusps, year)
    UNION ALL
    SELECT pass + 1, huc12, year, county_geoid, stusps, mgal, start, target,
           scaled * mgal / sum(scaled) OVER (PARTITION BY huc12, year)
    FROM (SELECT *, amount * coalesce(target / sum(amount) OVER (PARTITION BY stusps, year), 1) AS scaled
          FROM fitted WHERE pass < 20))
SELECT county_geoid, year, sum(start) AS start_mgal, sum(amount) AS balanced_mgal
FROM fitted WHERE pass = 20 GROUP BY ALL"""
