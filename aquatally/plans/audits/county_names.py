"""Auditing and resolution of county names in plant records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from aquatally.functions.aggregates import first_label, total
from aquatally.functions.numbers import mask_no_data
from aquatally.functions.periods import PLANT_YEARS, within
from aquatally.functions.text import plain_county_name, strip_quotes_and_commas
from aquatally.operators.joins import salted_lookup
from aquatally.plans.crosswalks import STATE_COUNTY_KEY
from aquatally.plans.reports.thermoelectric import count_counties_by_name
from aquatally.sources.tables import load_tables


def resolve_counties(plants: DataFrame, counties: DataFrame) -> DataFrame:
    """Return (row_ord, match_kind, candidates, county_geoid) for every plant row.

    Names are matched within their state in three tiers: verbatim (exact), normalized (plain), then at edit
    distance 1 (near). The first matching tier is used, and the county ID is set only if the match is unique.

    Each distinct spelling is resolved once and compared only with counties that share a blocking key.
    """
    normalized_name = plain_county_name(col("county")).alias("plain")
    distinct_names = (
        plants.select(*STATE_COUNTY_KEY)
        .dropna()
        .distinct()
        .select("*", normalized_name)
    )
    county_lookup = counties.select(
        col("stusps").alias("state"),
        "county_geoid",
        "name",
        plain_county_name(col("name")).alias("plain_name"),
    )
    match_tiers = {
        "exact": expr("county = name"),
        "plain": expr("plain = plain_name"),
        "near": expr("levenshtein(plain, plain_name, 1) = 1"),
    }
    candidates = (
        distinct_names.withColumn("key", _fuzzy_join_keys("plain"))
        .join(
            county_lookup.withColumn("key", _fuzzy_join_keys("plain_name")),
            ["state", "key"],
        )
        .drop("key")
        .distinct()
    )

    def aggregate_matches(kind: str, condition: Column) -> Column:
        count = count_if(condition)
        unique_id = when(count == 1, F.max(when(condition, col("county_geoid"))))
        result = struct(
            lit(kind).alias("match_kind"),
            count.alias("candidates"),
            unique_id.alias("county_geoid"),
        )
        return when(count > 0, result)

    best_match = coalesce(
        *(aggregate_matches(kind, condition) for kind, condition in match_tiers.items())
    )
    resolved = candidates.groupBy(*STATE_COUNTY_KEY).agg(best_match.alias("best"))
    return (
        salted_lookup(plants, resolved, STATE_COUNTY_KEY, "row_ord")
        .select("row_ord", "best.*")
        .fillna({"match_kind": "none", "candidates": 0})
    )


def _fuzzy_join_keys(name_col: str) -> Column:
    """Explode a name into blocking keys: hashes of the name and of each single-character deletion.

    Two names that differ by at most one insertion, deletion or substitution share at least one key.
    """
    variant = f"left({name_col}, at) || substring({name_col}, at + 2)"
    return explode(
        expr(
            f"array_distinct(transform(sequence(0, length({name_col})), at -> xxhash64({variant})))"
        )
    )


def find_county_name_collisions(
    plants: DataFrame, counties: DataFrame, years: range = PLANT_YEARS
) -> DataFrame:
    """Find county-years that are merged and overcounted, or dropped, when joining on county name alone.

    Returns the plants' actual withdrawal alongside the value the original report shows for that name.
    """
    by_state = (
        plants.filter(within("year", years))
        .groupBy("county", "year", "state")
        .agg(
            F.count("*").alias("plant_rows"),
            F.min("row_ord").alias("row_ord"),
            total(mask_no_data(col("wd_mgd"))).alias("wd_mgd"),
        )
    )
    is_dropped = strip_quotes_and_commas(col("county")) != col("county")
    flagged_names = count_counties_by_name(counties).withColumn(
        "effect", when(is_dropped, "lost").when(col("namesakes") > 1, "pooled")
    )
    return (
        by_state.join(flagged_names.filter("effect IS NOT NULL"), "county")
        .groupBy("county", "year", "effect", "namesakes")
        .agg(
            F.sum("plant_rows").alias("plant_rows"),
            F.count("state").alias("plant_states"),
            first_label(col("state"), col("row_ord")).alias("first_state"),
            F.sum("wd_mgd").alias("wd_mgd"),
        )
        .withColumn(
            "name_matched_mgd", expr("if(effect = 'lost', 0D, namesakes * wd_mgd)")
        )
    )


def plant_county_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each plant row's county name to an ID, tolerating case differences, suffixes and typos."""
    return resolve_counties(*load_tables(spark, data_dir, "plant_annual", "counties"))


def county_name_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """List county names whose plants are merged, duplicated or dropped under the original rules."""
    return find_county_name_collisions(
        *load_tables(spark, data_dir, "plant_annual", "counties")
    )
