"""Apportionment audits: volume lost and sensitivity to crosswalk fractions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from aquatally.functions.aggregates import total
from aquatally.functions.numbers import finite_or_null
from aquatally.operators.reshape import union_by_name
from aquatally.plans.crosswalks import (
    irrigation_weights,
    prepare_service_area_layer,
    compute_state_weights,
)
from aquatally.plans.readings import (
    IRRIGATION_WITHDRAWAL,
    filter_by_datasets,
    compute_watershed_volumes,
)
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.supply import compute_service_area_withdrawals
from aquatally.sources.tables import load_tables


def compute_mass_balance(readings: DataFrame, huc_state: DataFrame) -> DataFrame:
    """Break down volume per dataset and year: assigned to a state, mapped to a null state, or not in the crosswalk.

    The three components sum to the input if every mapped watershed's fractions sum to 1.
    """
    fraction = finite_or_null(col("frac2"))
    mgal = col("mgal")
    is_unmapped = isnull("assigned")
    shares = huc_state.groupBy("huc12").agg(
        total(when(isnotnull("stusps"), fraction)).alias("assigned"),
        total(when(isnull("stusps"), fraction)).alias("stateless"),
    )
    return (
        compute_watershed_volumes(readings)
        .join(shares, "huc12", "left")
        .groupBy("dataset", "year")
        .agg(
            F.sum(mgal).alias("input_mgal"),
            total(mgal * col("assigned")).alias("assigned_mgal"),
            total(mgal * col("stateless")).alias("stateless_mgal"),
            total(when(is_unmapped, mgal)).alias("unmapped_mgal"),
            count_if(is_unmapped).alias("unmapped_watersheds"),
        )
        .withColumn("assigned_share", try_divide("assigned_mgal", "input_mgal"))
    )


def compute_state_volume_bounds(readings: DataFrame, huc_state: DataFrame) -> DataFrame:
    """Compute state volumes with border watersheds excluded (low), weighted (apportioned) and fully included (high).

    Only positive volumes and fractions count. Invalid fractions can put the apportioned volume outside the bounds.
    """
    mgal = col("mgal")
    on_border = col("on_border")
    weights = compute_state_weights(
        huc_state.filter(finite_or_null(col("frac2")) > 0)
    ).withColumn("on_border", count("*").over(Window.partitionBy("huc12")) > 1)
    return (
        compute_watershed_volumes(readings)
        .filter(mgal > 0)
        .join(weights, "huc12")
        .groupBy("dataset", "stusps", "year")
        .agg(
            total(when(~on_border, mgal)).alias("low_mgal"),
            F.sum(mgal * col("weight")).alias("apportioned_mgal"),
            F.sum(mgal).alias("high_mgal"),
            count_if(on_border).alias("border_watersheds"),
        )
    )


def reconcile_state_county_totals(
    readings: DataFrame,
    huc_state: DataFrame,
    huc_county: DataFrame,
    counties: DataFrame,
) -> DataFrame:
    """Compare each state's irrigation withdrawal from the state crosswalk with the sum over its counties.

    The crosswalks are unioned so the readings are scanned and joined once. A total with no crosswalk match is null.
    """
    state_weights = compute_state_weights(huc_state).select("huc12", "stusps", "weight")
    county_weights = (
        irrigation_weights(huc_county)
        .join(counties, "county_geoid")
        .select("huc12", "stusps", "weights")
    )
    return (
        compute_watershed_volumes(filter_by_datasets(readings, IRRIGATION_WITHDRAWAL))
        .join(union_by_name([state_weights, county_weights]), "huc12")
        .groupBy("stusps", "year")
        .agg(
            expr("sum(mgal * weight) AS direct_mgal"),
            expr("sum(mgal * weights[year]) AS county_mgal"),
        )
        .withColumn("ratio", try_divide("county_mgal", "direct_mgal"))
    )


def measure_fanout(wsa_annual: DataFrame, wsa_county: DataFrame) -> DataFrame:
    """Compute county withdrawals before and after rejoining the service area layer on all its columns.

    The second join fans out n duplicate layer rows to n squared. The effect is derived from duplicate
    counts, so the extra rows are never materialized.
    """
    layer_counts = (
        prepare_service_area_layer(wsa_county)
        .dropna(subset=["wsa_agidf", "county"])
        .groupBy("wsa_agidf", "county", "state", "fraction")
        .agg(count("*").alias("copies"))
    )
    copies = col("copies")
    joined_rows = col("reports") * copies
    joined_mgd = col("wd_mgd") * finite_or_null(col("fraction")) * copies
    return (
        compute_service_area_withdrawals(wsa_annual, Rules.ORIGINAL)
        .join(layer_counts, "wsa_agidf")
        .groupBy("county", "year")
        .agg(
            F.sum(joined_rows).alias("joined_rows"),
            F.sum(joined_rows * copies).alias("rejoined_rows"),
            total(joined_mgd).alias("joined_mgd"),
            total(joined_mgd * copies).alias("rejoined_mgd"),
        )
    )


def apportionment_mass_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much watershed volume is assigned to states, and how much is lost or overcounted."""
    return compute_mass_balance(
        *load_tables(spark, data_dir, "huc_monthly", "huc_state")
    )


def state_apportionment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each state total's sensitivity to the area fractions of its border watersheds."""
    return compute_state_volume_bounds(
        *load_tables(spark, data_dir, "huc_monthly", "huc_state")
    )


def state_county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's irrigation withdrawal with the sum over its counties."""
    return reconcile_state_county_totals(
        *load_tables(
            spark, data_dir, "huc_monthly", "huc_state", "huc_county", "counties"
        )
    )


def join_natural_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate service area layer rows inflate county withdrawals in a natural join."""
    return measure_fanout(*load_tables(spark, data_dir, "wsa_annual", "wsa_county"))
