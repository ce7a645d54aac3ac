"""Calendar and unit conversion stages, from source estimates to annual rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from aquatally.functions.numbers import finite_or_null, mask_no_data, round_half_even
from aquatally.functions.periods import (
    CALENDAR_YEARS,
    REPORT_YEARS,
    days_in_month,
    month_start,
)
from aquatally.functions.units import (
    per_capita_withdrawal,
    rate_to_volume,
    to_millions,
    volume_to_rate,
)
from aquatally.operators.annualize import day_weighted_rate, first_month_rate
from aquatally.operators.screening import validate_annual, validate_monthly
from aquatally.plans.crosswalks import STATE_COUNTY_KEY, compute_supply_weights
from aquatally.plans.readings import (
    SERIES_KEY,
    compute_monthly_rates,
    get_readings_with_rate,
    validate_readings,
)
from aquatally.plans.reports.irrigation import scan_irrigation
from aquatally.plans.reports.state import compute_matrix_volumes
from aquatally.sources.matrices import FILE_KEY, scan_matrices
from aquatally.sources.tables import TableCatalog, load_table, load_tables


def delivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings per dataset and month start date."""
    readings = validate_readings(
        load_table(spark, data_dir, "huc_monthly"), CALENDAR_YEARS
    ).kept
    return readings.groupBy("dataset", month_start().alias("month_start")).agg(
        count("*").alias("readings")
    )


def covered_month_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days in each month a dataset covers; their yearly sum is the annual rate's denominator."""
    readings = validate_readings(
        load_table(spark, data_dir, "huc_monthly"), CALENDAR_YEARS
    ).kept
    return (
        readings.select("dataset", "year", "month")
        .distinct()
        .withColumn("days", days_in_month())
    )


def service_area_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monthly service-area volumes to rates in mgd."""
    volumes = validate_monthly(
        load_table(spark, data_dir, "wsa_monthly"), ["wsa_agidf"], CALENDAR_YEARS
    ).kept
    rate = volume_to_rate(mask_no_data(col("ps_cu_m3_mtot")), days_in_month())
    return volumes.select("wsa_agidf", "year", "month", rate.alias("cu_mgd"))


def watershed_monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watershed's mean monthly rate and the equivalent volume in million gallons."""
    rates = compute_monthly_rates(load_table(spark, data_dir, "huc_monthly"))
    return rates.withColumn("mgal", rate_to_volume(col("rate_mgd"), days_in_month()))


def withdrawal_by_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each service area's annual withdrawal to its counties."""
    return _pieces(spark, data_dir).selectExpr(
        "wsa_agidf", *STATE_COUNTY_KEY, "year", "wd_mgd * weight AS wd_mgd"
    )


def population_by_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each service area's annual population served to its counties."""
    return _pieces(spark, data_dir).selectExpr(
        "wsa_agidf", *STATE_COUNTY_KEY, "year", "pop * weight AS population"
    )


def service_area_gallons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each annual service-area record's withdrawal in gallons per day and in mgd."""
    withdrawal_gpd = finite_or_null(col("pop")) * mask_no_data(col("est_per_capita"))
    records = load_table(spark, data_dir, "wsa_annual")
    return records.select(
        "sys_id",
        "year",
        withdrawal_gpd.alias("wd_gpd"),
        to_millions(withdrawal_gpd).alias("wd_mgd"),
    )


def rounded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provisional reading's rate, both raw and rounded to the published precision."""
    readings = get_readings_with_rate(load_table(spark, data_dir, "huc_monthly"))
    rounded_rate = round_half_even(col("rate_mgd")).alias("rounded_mgd")
    return readings.select("reading_id", *SERIES_KEY, "rate_mgd", rounded_rate)


def day_weighted_column_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix column's annual volume, covered days and rate, before the state reports round it."""
    volumes = compute_matrix_volumes(
        scan_matrices(load_table(spark, data_dir, "matrix_lines"), REPORT_YEARS)
    )
    return volumes.select(
        *FILE_KEY,
        "huc12",
        "year",
        "mgal",
        "covered_days",
        day_weighted_rate().alias("mgd")
    )


def first_month_column_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each irrigation column's annual volume and its rate using the original county formula."""
    volumes = compute_matrix_volumes(scan_irrigation(TableCatalog(spark, data_dir)))
    return volumes.select(
        *FILE_KEY,
        "huc12",
        "year",
        "mgal",
        "first_month_days",
        first_month_rate().alias("mgd")
    )


def _pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    wsa_annual, wsa_county = load_tables(spark, data_dir, "wsa_annual", "wsa_county")
    population = finite_or_null(col("pop"))
    withdrawal = per_capita_withdrawal(population, mask_no_data(col("est_per_capita")))
    return (
        validate_annual(wsa_annual, ["sys_id"], REPORT_YEARS)
        .kept.groupBy(col("sys_id").alias("wsa_agidf"), "year")
        .agg(F.sum(population).alias("pop"), F.sum(withdrawal).alias("wd_mgd"))
        .join(compute_supply_weights(wsa_county), "wsa_agidf")
    )
