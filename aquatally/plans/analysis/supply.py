"""Public supply analyses: population served, consumptive fraction and monthly withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    signum,
    try_divide,
    when,
)

from aquatally.functions.aggregates import total
from aquatally.functions.numbers import finite_or_null, has_data, mask_no_data
from aquatally.functions.periods import (
    MONTHS,
    REPORT_YEARS,
    days_in_month,
    days_in_year,
)
from aquatally.functions.units import volume_to_rate
from aquatally.operators.annualize import count_non_null_months, reported_days
from aquatally.operators.reshape import sums_by_slot
from aquatally.operators.screening import validate_annual, validate_monthly
from aquatally.plans.crosswalks import STATE_COUNTY_KEY, prepare_service_area_layer
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.supply import compute_service_area_withdrawals
from aquatally.sources.tables import load_tables

AREA_YEAR = ["wsa_agidf", "year"]


def apportion_population(wsa_annual: DataFrame, wsa_county: DataFrame) -> DataFrame:
    """Compute service area count, population served and population-weighted per capita use per county and year.

    Per capita use includes only overlaps with a positive apportioned population. Both sides are pre-aggregated
    by sign, which identifies those overlaps while avoiding join fan-out from duplicate rows.
    """
    pop = finite_or_null(col("pop"))
    fraction = finite_or_null(col("fraction"))
    per_capita = mask_no_data(col("est_per_capita"))
    service_areas = (
        validate_annual(wsa_annual, ["sys_id"], REPORT_YEARS)
        .kept.groupBy(
            col("sys_id").alias("wsa_agidf"), "year", signum(pop).alias("pop_sign")
        )
        .agg(
            F.sum(pop).alias("pop"),
            F.sum(when(per_capita.isNotNull(), pop)).alias("pop_with_use"),
            F.sum(pop * per_capita).alias("gallons"),
        )
    )
    county_weights = (
        prepare_service_area_layer(wsa_county)
        .dropna(subset=["wsa_agidf", *STATE_COUNTY_KEY])
        .groupBy("wsa_agidf", *STATE_COUNTY_KEY, signum(fraction).alias("weight_sign"))
        .agg(F.sum(fraction).alias("weight"))
    )
    positive_pop_weight = expr("if(pop_sign * weight_sign > 0, weight, NULL)")
    return (
        service_areas.join(county_weights, "wsa_agidf")
        .groupBy(*STATE_COUNTY_KEY, "year")
        .agg(
            count_distinct("wsa_agidf").alias("service_areas"),
            total(col("pop") * col("weight")).alias("population"),
            try_divide(
                F.sum(col("gallons") * positive_pop_weight),
                F.sum(col("pop_with_use") * positive_pop_weight),
            ).alias("gallons_per_person"),
        )
    )


def compute_consumptive_fraction(
    wsa_annual: DataFrame, wsa_monthly: DataFrame
) -> DataFrame:
    """Compute each service area's annual withdrawal and consumption rates, and their ratio for complete years."""
    consumption = _monthly_consumption(wsa_monthly).select(
        *AREA_YEAR,
        "months",
        volume_to_rate(col("m3"), reported_days("monthly")).alias("cu_mgd"),
    )
    return (
        _non_null_withdrawals(wsa_annual)
        .join(consumption, AREA_YEAR, "full")
        .selectExpr(
            *AREA_YEAR,
            "coalesce(months, 0) AS months",
            "wd_mgd",
            "cu_mgd",
            f"if(months = {len(MONTHS)} AND wd_mgd > 0, cu_mgd / wd_mgd, NULL) AS consumed_share",
        )
    )


def disaggregate_withdrawals(
    wsa_annual: DataFrame, wsa_monthly: DataFrame
) -> DataFrame:
    """Disaggregate each service area's annual withdrawal into twelve monthly rates, preserving total volume.

    Volume is allocated in proportion to consumption if it is positive in all twelve months, otherwise by day count.
    """
    profiles = _monthly_consumption(wsa_monthly.filter("ps_cu_m3_mtot > 0")).filter(
        col("months") == len(MONTHS)
    )
    annual_rate = col("wd_mgd")
    monthly_share = expr("element_at(monthly, month) / m3")
    return (
        _non_null_withdrawals(wsa_annual)
        .join(profiles, AREA_YEAR, "left")
        .withColumn("month", explode(sequence(lit(MONTHS[0]), lit(MONTHS[-1]))))
        .select(
            *AREA_YEAR,
            "month",
            expr("if(m3 IS NULL, 'days', 'consumption') AS basis"),
            coalesce(
                annual_rate * days_in_year() * monthly_share / days_in_month(),
                annual_rate,
            ).alias("wd_mgd"),
        )
    )


def _non_null_withdrawals(wsa_annual: DataFrame) -> DataFrame:
    return compute_service_area_withdrawals(wsa_annual, Rules.CORRECTED).filter(
        "wd_mgd IS NOT NULL"
    )


def _monthly_consumption(wsa_monthly: DataFrame) -> DataFrame:
    """Return ``monthly`` volumes, their non-null count (``months``) and sum (``m3``) per service area and year."""
    volume_col = "ps_cu_m3_mtot"
    return (
        validate_monthly(wsa_monthly, ["wsa_agidf"], REPORT_YEARS)
        .kept.filter(has_data(col(volume_col)))
        .groupBy(*AREA_YEAR)
        .agg(
            sums_by_slot("month", MONTHS, volume_col).alias("monthly"),
            F.sum(volume_col).alias("m3"),
        )
        .withColumn("months", count_non_null_months("monthly"))
    )


def county_population_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion the population served to counties and compute each county's per capita use."""
    return apportion_population(
        *load_tables(spark, data_dir, "wsa_annual", "wsa_county")
    )


def supply_consumptive_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each service area's withdrawal that is consumed rather than returned."""
    return compute_consumptive_fraction(
        *load_tables(spark, data_dir, "wsa_annual", "wsa_monthly")
    )


def supply_monthly_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each service area's annual withdrawal into months using its consumption profile."""
    return disaggregate_withdrawals(
        *load_tables(spark, data_dir, "wsa_annual", "wsa_monthly")
    )
