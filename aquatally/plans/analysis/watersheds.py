"""Watershed-level analyses before apportionment: monthly rates, annual rates and hydrologic unit rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    left,
    lit,
    map_from_entries,
    struct,
    transform_values,
)

from aquatally.functions.numbers import mask_no_data, or_zero, round_half_even
from aquatally.functions.periods import (
    CALENDAR_YEARS,
    REPORT_YEARS,
    days_in_month,
    month_start,
)
from aquatally.functions.text import watershed_code
from aquatally.functions.units import volume_to_rate
from aquatally.operators.annualize import (
    compute_annual_volumes,
    build_coverage_calendar,
    day_weighted_rate,
    first_month_rate,
    reported_days,
)
from aquatally.operators.reshape import year_labels
from aquatally.operators.screening import validate_monthly
from aquatally.plans.readings import (
    SERIES_KEY,
    get_valid_readings,
    compute_watershed_volumes,
    with_calendar_coverage,
)
from aquatally.sources.tables import load_table

# Provisional readings extend into the year after the last report year.
PROVISIONAL_YEARS = range(REPORT_YEARS.start, REPORT_YEARS.stop + 1)
# Code length at each level of the hydrologic unit hierarchy; 0 is the national level.
UNIT_DIGITS = (0, 2, 4, 6, 8, 10)


def summarize_monthly_volumes(huc_volume: DataFrame) -> DataFrame:
    """Convert reported volumes to mgd and return the mean, minimum and maximum per watershed and month."""
    volumes = validate_monthly(huc_volume, ["huc12"], CALENDAR_YEARS).kept
    rate = col("rate_mgd")
    return (
        volumes.withColumn("huc12", watershed_code(col("huc12")))
        .withColumns({"month_start": month_start(), "days": days_in_month()})
        .withColumn(
            "rate_mgd", volume_to_rate(mask_no_data(col("ps_cu_m3_mtot")), col("days"))
        )
        .groupBy("huc12", "month_start", "days")
        .agg(
            count("*").alias("reports"),
            count(rate).alias("usable"),
            avg(rate).alias("mean_mgd"),
            F.min(rate).alias("min_mgd"),
            F.max(rate).alias("max_mgd"),
        )
    )


def tabulate_annual_rates(
    readings: DataFrame, years: range = PROVISIONAL_YEARS
) -> DataFrame:
    """Pivot each watershed's rounded day-weighted rates into one column per year.

    The value is 0 if the watershed has no rate for that year, and null if the year is absent from the whole dataset.
    """
    valid_readings = get_valid_readings(readings, years)
    volumes = (
        compute_annual_volumes(valid_readings, SERIES_KEY, "rate_mgd")
        .groupBy(*SERIES_KEY)
        .agg(map_from_entries(collect_list(struct("year", "mgal"))).alias("volumes"))
    )
    calendars = (
        build_coverage_calendar(valid_readings, ["dataset"])
        .groupBy("dataset")
        .agg(
            map_from_entries(collect_list(struct("year", "covered_days"))).alias(
                "calendar"
            )
        )
    )
    rates = transform_values(
        "calendar",
        lambda year, days: round_half_even(or_zero(col("volumes")[year]) / days),
    )
    return (
        volumes.join(calendars, "dataset")
        .withColumn("rates", rates)
        .selectExpr(
            *SERIES_KEY,
            *(
                f"rates[{year}] AS {label}"
                for year, label in year_labels("year{}", years).items()
            ),
        )
    )


def compare_annualizations(readings: DataFrame) -> DataFrame:
    """Annualize watershed rates three ways: state formula, original county formula and reported days only."""
    return with_calendar_coverage(compute_watershed_volumes(readings), readings).select(
        *SERIES_KEY,
        "year",
        "months",
        "mgal",
        day_weighted_rate().alias("day_weighted_mgd"),
        first_month_rate().alias("first_month_mgd"),
        (col("mgal") / reported_days("monthly")).alias("reported_days_mgd"),
    )


def roll_up_units(readings: DataFrame) -> DataFrame:
    """Aggregate annual use for every hydrologic unit by grouping on watershed code prefixes.

    Every level sums to the same total. Map-side partial aggregation limits skew from the few large units.
    """
    units = (
        compute_watershed_volumes(readings)
        .withColumn("digits", explode(lit(list(UNIT_DIGITS))))
        .groupBy("dataset", "year", "digits", left("huc12", "digits").alias("unit"))
        .agg(count("*").alias("watersheds"), F.sum("mgal").alias("mgal"))
    )
    return with_calendar_coverage(units, readings).select(
        *units.columns, day_weighted_rate().alias("mgd")
    )


def volumes_to_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monthly cubic metres to daily rates per watershed, with the range across duplicate reports."""
    return summarize_monthly_volumes(load_table(spark, data_dir, "huc_volume"))


def watershed_annual_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watershed's day-weighted annual rate, with one column per year."""
    return tabulate_annual_rates(load_table(spark, data_dir, "huc_monthly"))


def annualization_method_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the annualization methods for each watershed."""
    return compare_annualizations(load_table(spark, data_dir, "huc_monthly"))


def hydrologic_unit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual use through the watershed hierarchy, from ten-digit units to the national level."""
    return roll_up_units(load_table(spark, data_dir, "huc_monthly"))
