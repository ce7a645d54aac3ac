"""DuckDB reference queries that compute each audit job's expected output from the input tables."""

from aquatally.plans.sql import (
    COUNTY_CROSSWALK_CTE,
    DAYS_IN_MONTH,
    MATRICES_CTE,
    ORIGINAL_WITHDRAWAL,
    PLANT_SUMS,
    READINGS_CTE,
    STATE_CROSSWALK_CTE,
    NORMALIZED_HUC12,
    finite_or_null,
    masked,
    padded,
    round_half_even,
)

CROSSWALK_FRACTION_AUDIT = f"""
WITH {COUNTY_CROSSWALK_CTE},
fractions AS (
    SELECT 'huc_county' AS crosswalk, huc12 AS unit, year, fraction FROM county_pieces
    UNION ALL SELECT 'huc_state', huc12, 0, {finite_or_null("frac2")} FROM huc_state
    UNION ALL SELECT 'wsa_county', wsa_agidf, 0, {finite_or_null("fraction")} FROM wsa_county)
SELECT crosswalk, unit, year, count(*) AS pieces, count(*) - count(fraction) AS missing,
       coalesce(sum(fraction), 0) AS fraction_sum,
       CASE WHEN fraction_sum < 0.999 THEN 'under' WHEN fraction_sum > 1.001 THEN 'over'
            WHEN missing > 0 THEN 'incomplete' END AS status
FROM fractions WHERE unit IS NOT NULL GROUP BY crosswalk, unit, year HAVING status IS NOT NULL"""


def _unmatched_units_sql(
    source: str,
    source_key: str,
    crosswalk: str,
    crosswalk_key: str,
    where: str = "true",
) -> str:
    return f"""
SELECT '{source}' AS source, '{crosswalk}' AS crosswalk, unit,
       if(pieces IS NULL, 'data_only', 'crosswalk_only') AS side, coalesce(facts, pieces) AS row_count
FROM (SELECT {source_key} AS unit, count(*) AS facts FROM {source} WHERE {where} GROUP BY ALL)
FULL JOIN (SELECT {crosswalk_key} AS unit, count(*) AS pieces FROM {crosswalk} GROUP BY ALL) USING (unit)
WHERE unit IS NOT NULL AND (facts IS NULL OR pieces IS NULL)"""


CROSSWALK_UNMATCHED_UNITS = "\nUNION ALL".join(
    [
        _unmatched_units_sql("huc_monthly", "huc12", "huc_state", "huc12"),
        _unmatched_units_sql("huc_volume", NORMALIZED_HUC12, "huc_state", "huc12"),
        _unmatched_units_sql(
            "huc_monthly",
            "huc12",
            "huc_county",
            padded("huc12"),
            "dataset IN ('ir_wd_tot', 'ir_cu')",
        ),
        _unmatched_units_sql("wsa_annual", "sys_id", "wsa_county", "wsa_agidf"),
        _unmatched_units_sql("wsa_monthly", "wsa_agidf", "wsa_county", "wsa_agidf"),
    ]
)

CROSSWALK_YEAR_DRIFT = f"""
WITH {COUNTY_CROSSWALK_CTE},
weights AS (
    SELECT huc12, county_geoid, year, coalesce(sum(fraction), 0) AS weight
    FROM county_pieces WHERE huc12 IS NOT NULL AND county_geoid IS NOT NULL GROUP BY ALL),
changes AS (SELECT *, lag(weight) OVER (PARTITION BY huc12, county_geoid ORDER BY year) AS before FROM weights)
SELECT huc12, year, if(sum(abs(weight - before)) / 2 < 1e-9, 0, sum(abs(weight - before)) / 2) AS shift,
       first(county_geoid ORDER BY weight DESC, county_geoid) FILTER (weight > 0) AS main_county,
       first(county_geoid ORDER BY before DESC, county_geoid) FILTER (before > 0) AS previous_main_county
FROM changes WHERE year > 2000 GROUP BY huc12, year"""

APPORTIONMENT_MASS_BALANCE = f"""
WITH {READINGS_CTE},
inputs AS (
    SELECT dataset, year, sum(mgal) AS input_mgal, coalesce(sum(mgal) FILTER (unmapped), 0) AS unmapped_mgal,
           count(*) FILTER (unmapped) AS unmapped_watersheds
    FROM (SELECT *, NOT EXISTS (FROM huc_state s WHERE s.huc12 = v.huc12) AS unmapped FROM volumes v)
    GROUP BY dataset, year),
outputs AS (
    SELECT dataset, year,
           coalesce(sum(mgal * {finite_or_null("frac2")}) FILTER (stusps IS NOT NULL), 0) AS assigned_mgal,
           coalesce(sum(mgal * {finite_or_null("frac2")}) FILTER (stusps IS NULL), 0) AS stateless_mgal
    FROM volumes LEFT JOIN huc_state USING (huc12) GROUP BY dataset, year)
SELECT dataset, year, input_mgal, assigned_mgal, stateless_mgal, unmapped_mgal, unmapped_watersheds,
       assigned_mgal / nullif(input_mgal, 0) AS assigned_share
FROM inputs JOIN outputs USING (dataset, year)"""

STATE_APPORTIONMENT_BOUNDS = f"""
WITH {READINGS_CTE}, {STATE_CROSSWALK_CTE},
touches AS (
    SELECT huc12, stusps, sum(fraction) AS weight, count(*) OVER (PARTITION BY huc12) AS touched
    FROM state_pieces WHERE fraction > 0 GROUP BY huc12, stusps)
SELECT dataset, stusps, year, coalesce(sum(mgal) FILTER (touched = 1), 0) AS low_mgal,
       sum(mgal * weight) AS apportioned_mgal, sum(mgal) AS high_mgal,
       count(*) FILTER (touched > 1) AS border_watersheds
FROM volumes JOIN touches USING (huc12) WHERE mgal > 0 GROUP BY dataset, stusps, year"""

STATE_COUNTY_RECONCILIATION = f"""
WITH {READINGS_CTE}, {STATE_CROSSWALK_CTE}, {COUNTY_CROSSWALK_CTE},
irrigation AS (FROM volumes WHERE dataset = 'ir_wd_tot')
SELECT stusps, year, direct_mgal, county_mgal, county_mgal / nullif(direct_mgal, 0) AS ratio
FROM (SELECT stusps, year, sum(mgal * fraction) AS direct_mgal
      FROM irrigation JOIN state_pieces USING (huc12) GROUP BY ALL)
FULL JOIN (SELECT stusps, year, sum(mgal * coalesce(fraction, 0)) AS county_mgal
           FROM irrigation JOIN county_pieces USING (huc12, year) JOIN counties USING (county_geoid)
           GROUP BY ALL) USING (stusps, year)"""

JOIN_NATURAL_FANOUT = f"""
WITH joined AS (
    SELECT *, coalesce({ORIGINAL_WITHDRAWAL} * {finite_or_null("fraction")}, 0) AS mgd
    FROM wsa_county JOIN wsa_annual ON sys_id = wsa_agidf WHERE year BETWEEN 2000 AND 2020),
rejoined AS (
    SELECT j.* FROM joined j JOIN wsa_county w
    ON j.wsa_agidf = w.wsa_agidf AND j.name = w.name AND j.state_name IS NOT DISTINCT FROM w.state_name
       AND j.fraction IS NOT DISTINCT FROM w.fraction)
SELECT name AS county, year, a.n AS joined_rows, b.n AS rejoined_rows, a.mgd AS joined_mgd, b.mgd AS rejoined_mgd
FROM (SELECT name, year, count(*) AS n, sum(mgd) AS mgd FROM joined GROUP BY ALL) a
JOIN (SELECT name, year, count(*) AS n, sum(mgd) AS mgd FROM rejoined GROUP BY ALL) b USING (name, year)"""


def _normalized_name_sql(column: str) -> str:
    trimmed = f"regexp_replace(trim(lower({column}), ' '), ' county$', '')"
    return rf"regexp_replace({trimmed}, '[^\p{{L}}\p{{N}}]', '', 'g')"


# DuckDB's levenshtein counts bytes rather than characters, so check for single-character edits explicitly.
PLANT_COUNTY_RESOLUTION = f"""
WITH compared AS (
    SELECT row_ord, county_geoid, {_normalized_name_sql("county")} AS a, {_normalized_name_sql("name")} AS b, county = name AS exact
    FROM plant_annual JOIN counties ON state = stusps),
tiers AS (
    SELECT row_ord, county_geoid,
           CASE WHEN exact THEN 1 WHEN a = b THEN 2 WHEN abs(length(a) - length(b)) > 1 THEN NULL
                WHEN list_bool_or([
                    left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
                                                 OR substr(a, i + 1) = substr(b, i + 2))
                    FOR i IN range(length(a) + 1)]) THEN 3 END AS tier
    FROM compared),
best AS (FROM tiers WHERE tier IS NOT NULL QUALIFY tier = min(tier) OVER (PARTITION BY row_ord))
SELECT row_ord, coalesce(['exact', 'plain', 'near'][min(tier)], 'none') AS match_kind,
       count(tier) AS candidates, if(count(tier) = 1, min(county_geoid), NULL) AS county_geoid
FROM plant_annual LEFT JOIN best USING (row_ord) GROUP BY row_ord"""

COUNTY_NAME_POOLING = f"""
WITH pooled AS (
    SELECT county, year, if(regexp_matches(county, '["'',]'), 'lost', 'pooled') AS effect, namesakes,
           count(*) AS plant_rows, count(DISTINCT state) AS plant_states,
           first(state ORDER BY row_ord) FILTER (state IS NOT NULL) AS first_state,
           coalesce(sum({masked("wd_mgd")}), 0) AS wd_mgd
    FROM plant_annual JOIN (SELECT name, count(*) AS namesakes FROM counties GROUP BY name) ON county = name
    WHERE year BETWEEN 2008 AND 2020 GROUP BY county, year, namesakes)
SELECT *, if(effect = 'lost', 0, namesakes * wd_mgd) AS name_matched_mgd
FROM pooled WHERE effect = 'lost' OR namesakes > 1"""

NO_DATA_PROFILE = f"""
WITH measured AS (
    SELECT 'huc_monthly' AS source, 'rate_mgd' AS measure, dataset, year, rate_mgd AS v FROM huc_monthly
    UNION ALL SELECT 'huc_volume', 'ps_cu_m3_mtot', NULL, year, ps_cu_m3_mtot FROM huc_volume
    UNION ALL SELECT 'wsa_monthly', 'ps_cu_m3_mtot', NULL, year, ps_cu_m3_mtot FROM wsa_monthly
    UNION ALL SELECT 'wsa_annual', 'pop', NULL, year, pop FROM wsa_annual
    UNION ALL SELECT 'wsa_annual', 'est_per_capita', NULL, year, est_per_capita FROM wsa_annual
    UNION ALL SELECT 'plant_annual', 'cu_mgd', NULL, year, cu_mgd FROM plant_annual
    UNION ALL SELECT 'plant_annual', 'wd_mgd', NULL, year, wd_mgd FROM plant_annual)
SELECT source, measure, dataset, year, count(*) AS row_count, count(*) - count({finite_or_null("v")}) AS missing,
       count(*) FILTER (v = 999) AS code_999, count(*) FILTER (v = 888) AS code_888,
       count(*) FILTER (v = 0) AS zeros, count(*) FILTER (isfinite(v) AND v < 0) AS negatives,
       min({masked("v")}) AS min_value, max({masked("v")}) AS max_value
FROM measured GROUP BY source, measure, dataset, year"""

SERIES_GAPS = f"""
WITH {READINGS_CTE},
steps AS (
    SELECT dataset, huc12, make_date(year, month, 1) AS this,
           lag(this) OVER (PARTITION BY dataset, huc12 ORDER BY year, month) AS previous
    FROM rates),
gaps AS (
    SELECT dataset, huc12, (previous + INTERVAL 1 MONTH)::DATE AS gap_start,
           (this - INTERVAL 1 MONTH)::DATE AS gap_end, (datediff('month', previous, this) - 1)::INT AS months
    FROM steps)
SELECT *, (SELECT count(DISTINCT (year, month)) FROM used u
           WHERE u.dataset = g.dataset AND u.huc12 = g.huc12
             AND make_date(year, month, 1) BETWEEN gap_start AND gap_end)::INT AS masked_months
FROM gaps g WHERE months > 0"""

MONTHLY_RATE_OUTLIERS = f"""
WITH {READINGS_CTE},
centred AS (SELECT *, median(rate) OVER (PARTITION BY dataset, huc12, month) AS median_mgd FROM rates),
spread AS (
    SELECT *, median(abs(rate - median_mgd)) OVER same AS mad_mgd, count(*) OVER same AS n
    FROM centred WINDOW same AS (PARTITION BY dataset, huc12, month))
SELECT dataset, huc12, year, month, rate AS rate_mgd, median_mgd, mad_mgd,
       0.6745 * (rate - median_mgd) / mad_mgd AS score
FROM spread WHERE n >= 8 AND mad_mgd > 1e-9 AND abs(score) > 3.5"""

SOURCE_TOTAL_RECONCILIATION = f"""
WITH {READINGS_CTE},
parts AS (
    SELECT left(dataset, 2) AS sector, huc12, year, month, count(*) AS n,
           max(rate) FILTER (dataset LIKE '%gw') AS gw_mgd, max(rate) FILTER (dataset LIKE '%sw') AS sw_mgd,
           max(rate) FILTER (dataset LIKE '%tot') AS total_mgd
    FROM rates WHERE regexp_full_match(dataset, '(ir|ps)_wd_(gw|sw|tot)') GROUP BY sector, huc12, year, month)
SELECT sector, huc12, year, month, if(n < 3, 'incomplete', 'mismatch') AS finding, gw_mgd, sw_mgd, total_mgd
FROM parts WHERE n < 3 OR abs(total_mgd - (gw_mgd + sw_mgd)) > 0.0001 + 0.01 * abs(total_mgd)"""

PROVISIONAL_VS_PUBLISHED = f"""
WITH {READINGS_CTE}, {MATRICES_CTE},
published AS (SELECT dataset, huc12, year, month, avg(rate) AS final FROM cells WHERE rate IS NOT NULL GROUP BY ALL)
SELECT dataset, year, count(final - rate) AS in_both, count(*) FILTER (rate IS NULL) AS published_only,
       count(*) FILTER (final IS NULL) AS provisional_only,
       avg(final) FILTER (rate IS NOT NULL) AS published_mgd,
       avg(rate) FILTER (final IS NOT NULL) AS provisional_mgd, avg(abs(final - rate)) AS mean_abs_gap_mgd
FROM published FULL JOIN rates USING (dataset, huc12, year, month) GROUP BY dataset, year"""

REVISION_IMPACT = f"""
WITH {READINGS_CTE},
versions AS (
    SELECT dataset, year, {DAYS_IN_MONTH} AS days, count(DISTINCT reading_id) > 1 AS revised,
           first({masked("rate_mgd")} ORDER BY received_at, reading_id) AS first_rate,
           last({masked("rate_mgd")} ORDER BY received_at, reading_id) AS current_rate
    FROM used GROUP BY dataset, huc12, year, month)
SELECT dataset, year, count(*) AS watershed_months, count(*) FILTER (revised) AS revised_months,
       count(*) FILTER (first_rate IS NOT NULL AND current_rate IS NULL) AS withdrawn_months,
       coalesce(sum(first_rate * days), 0) AS first_mgal, coalesce(sum(current_rate * days), 0) AS current_mgal
FROM versions GROUP BY dataset, year"""

MATRIX_REPEATED_WATERSHEDS = f"""
WITH {MATRICES_CTE}
SELECT dataset, huc12, year, count(DISTINCT file_name) AS files, sum({round_half_even("mgal / covered_days")}) AS reported_mgd,
       reported_mgd * (files - 1) / files AS excess_mgd
FROM column_years GROUP BY dataset, huc12, year HAVING files > 1"""

IRRIGATION_COUNTY_CONFLICTS = f"""
SELECT id AS county_geoid, county_name, count(*) AS pieces, name AS layer_name,
       if(name IS NULL, 'unknown_id', if(county_name IS NULL, 'missing_name', 'other_name')) AS finding
FROM (SELECT {padded("county_geoid", 5)} AS id, county_name FROM huc_county) LEFT JOIN counties ON id = county_geoid
WHERE id IS NOT NULL AND (county_name = name) IS NOT TRUE GROUP BY id, county_name, name"""

THERMOELECTRIC_RECONCILIATION = f"""
WITH {MATRICES_CTE}, {STATE_CROSSWALK_CTE},
by_plant AS (
    SELECT stusps, year, unnest(['cu', 'wd']) AS use, unnest([cu_mgd, wd_mgd]) AS plant_mgd
    FROM (SELECT state AS stusps, year, {PLANT_SUMS} FROM plant_annual
          WHERE state IS NOT NULL AND year BETWEEN 2008 AND 2020 GROUP BY state, year)),
by_watershed AS (
    SELECT stusps, year, dataset[4:5] AS use, sum({round_half_even("mgal / covered_days")} * fraction) AS watershed_mgd
    FROM column_years JOIN state_pieces USING (huc12)
    WHERE regexp_full_match(dataset, 'te_(cu|wd)_(gw|sw)') AND year >= 2008 GROUP BY ALL)
SELECT *, plant_mgd / nullif(watershed_mgd, 0) AS ratio
FROM by_plant FULL JOIN by_watershed USING (stusps, year, use)"""

STATE_REPORT_COVERAGE = f"""
WITH {MATRICES_CTE}, {STATE_CROSSWALK_CTE},
weights AS (
    SELECT stusps, huc12, sum(if(huc12 IS NULL, 0, greatest(fraction, 0))) AS weight FROM state_pieces GROUP BY ALL),
covered AS (SELECT DISTINCT dataset, year, month, {DAYS_IN_MONTH} AS days FROM kept),
expected AS (SELECT *, unnest((SELECT list(covered) FROM covered), recursive := true) FROM weights),
found AS (SELECT dataset, huc12, year, month, count(rate) > 0 AS reported FROM cells GROUP BY ALL)
SELECT dataset, stusps, year, count(DISTINCT huc12) AS watersheds,
       count(DISTINCT huc12) FILTER (reported) AS reporting_watersheds,
       sum(if(reported, weight * days, 0)) / nullif(sum(weight * days), 0) AS reported_share,
       sum(if(NOT reported, weight * days, 0)) / nullif(sum(weight * days), 0) AS masked_share
FROM expected LEFT JOIN found USING (dataset, huc12, year, month) GROUP BY dataset, stusps, year"""
