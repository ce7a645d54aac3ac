"""Regional stages: join source units to regions and aggregate the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from aquatally.functions.aggregates import first_label
from aquatally.functions.periods import PLANT_YEARS
from aquatally.operators.apportion import apportion, join_by_year, sum_by_region
from aquatally.operators.joins import natural_join
from aquatally.operators.screening import validate_annual
from aquatally.plans.crosswalks import (
    STATE_COUNTY_KEY,
    prepare_county_layer,
    irrigation_weights,
    compute_state_weights,
    compute_supply_weights,
)
from aquatally.plans.readings import (
    IRRIGATION_DATASETS,
    SERIES_KEY,
    filter_by_datasets,
    compute_watershed_volumes,
)
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.supply import compute_service_area_withdrawals
from aquatally.plans.reports.thermoelectric import PLANT_MEASURES, mask_plant_measures
from aquatally.sources.tables import load_table, load_tables


def watershed_state_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the state crosswalk to annual watershed volumes; unmatched rows have null volumes."""
    readings, huc_state = load_tables(spark, data_dir, "huc_monthly", "huc_state")
    joined_df = compute_state_weights(huc_state).join(
        compute_watershed_volumes(readings), "huc12", "left"
    )
    return joined_df.select("huc12", "stusps", "weight", "dataset", "year", "mgal")


def watershed_county_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join annual irrigation volumes to county weights on watershed and year."""
    readings, huc_county = load_tables(spark, data_dir, "huc_monthly", "huc_county")
    volumes = compute_watershed_volumes(
        filter_by_datasets(readings, *IRRIGATION_DATASETS)
    )
    joined_df = join_by_year(volumes, irrigation_weights(huc_county), "huc12")
    return joined_df.select(*SERIES_KEY, "county_geoid", "year", "mgal", "weight")


def plant_county_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join annual plant totals to counties by name, fanning out to every county that shares the name."""
    counties = prepare_county_layer(load_table(spark, data_dir, "counties")).select(
        "county", "county_geoid", "stusps"
    )
    return plant_sums_by_name(spark, data_dir).join(counties, "county")


def service_area_county_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join annual service-area withdrawals to their county weights."""
    wsa_annual, wsa_county = load_tables(spark, data_dir, "wsa_annual", "wsa_county")
    joined_df = compute_service_area_withdrawals(wsa_annual, Rules.CORRECTED).join(
        compute_supply_weights(wsa_county), "wsa_agidf"
    )
    return joined_df.select("wsa_agidf", *STATE_COUNTY_KEY, "year", "wd_mgd", "weight")


def rejoined_service_area_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join annual withdrawals to the service-area layer, then natural join back to add duplicate counts."""
    wsa_annual, wsa_county = load_tables(spark, data_dir, "wsa_annual", "wsa_county")
    layer_counts = wsa_county.groupBy(
        "wsa_agidf", "name", "state_name", "fraction"
    ).agg(count("*").alias("copies"))
    joined_df = layer_counts.drop("copies").join(
        compute_service_area_withdrawals(wsa_annual, Rules.ORIGINAL), "wsa_agidf"
    )
    return natural_join(layer_counts, joined_df)


def state_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion annual volumes to states using fixed weights."""
    matched_df = watershed_state_pairs(spark, data_dir).filter("dataset IS NOT NULL")
    return apportion(matched_df, ["dataset", "stusps", "year"], "mgal")


def county_irrigation_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion annual irrigation volumes to counties using each year's weights."""
    return apportion(
        watershed_county_pairs(spark, data_dir),
        ["dataset", "county_geoid", "year"],
        "mgal",
    )


def plant_sums_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum plant consumption and withdrawal by raw county name and year."""
    return sum_by_region(
        mask_plant_measures(_load_valid_plants(spark, data_dir)),
        ["county"],
        PLANT_MEASURES,
    )


def first_plant_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null state in plant record order, per county name and year."""
    state = first_label(col("state"), col("row_ord")).alias("state")
    return _load_valid_plants(spark, data_dir).groupBy("county", "year").agg(state)


def _load_valid_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_annual(
        load_table(spark, data_dir, "plant_annual"), ["county"], PLANT_YEARS
    ).kept
