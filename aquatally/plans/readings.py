"""Validate the provisional monthly rates (huc_monthly) and aggregate them to the grains the jobs use.

Duplicate and revised readings for a month are averaged, ignoring those without data. Heavily duplicated
watersheds are aggregated map-side, before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aquatally.functions.numbers import mask_no_data, round_half_even
from aquatally.functions.periods import REPORT_YEARS
from aquatally.operators.annualize import (
    compute_annual_volumes,
    day_weighted_rate,
    explode_months,
    join_calendar,
)
from aquatally.operators.screening import RowValidator, validate_monthly

SERIES_KEY = ("dataset", "huc12")
IRRIGATION_WITHDRAWAL = "ir_wd_tot"
IRRIGATION_CONSUMPTION = "ir_cu"
IRRIGATION_DATASETS = (IRRIGATION_WITHDRAWAL, IRRIGATION_CONSUMPTION)


def filter_by_datasets(df: DataFrame, *datasets: str) -> DataFrame:
    """Return the rows that belong to the given datasets."""
    return df.filter(col("dataset").isin(*datasets))


def validate_readings(readings: DataFrame, years: range = REPORT_YEARS) -> RowValidator:
    """Validate that each reading has a dataset, a watershed and a valid month within ``years``."""
    return validate_monthly(readings, SERIES_KEY, years)


def get_valid_readings(readings: DataFrame, years: range = REPORT_YEARS) -> DataFrame:
    """Return readings with a valid key, with no-data values of rate_mgd replaced by null."""
    return validate_readings(readings, years).kept.withColumn(
        "rate_mgd", mask_no_data(col("rate_mgd"))
    )


def get_readings_with_rate(
    readings: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return valid readings with a non-null rate."""
    return get_valid_readings(readings, years).filter("rate_mgd IS NOT NULL")


def compute_watershed_volumes(
    readings: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return (dataset, huc12, year, monthly, months, mgal) for each watershed-year with a rate."""
    return compute_annual_volumes(
        get_readings_with_rate(readings, years), SERIES_KEY, "rate_mgd"
    )


def compute_monthly_rates(
    readings: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return (dataset, huc12, year, month, rate_mgd) for each watershed-month with a rate."""
    return explode_months(
        compute_watershed_volumes(readings, years).drop("months", "mgal"),
        "monthly",
        "rate_mgd",
    )


def with_calendar_coverage(
    annual_df: DataFrame, readings: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Add covered_days and first_month_days for each row's dataset and year.

    A month is covered if the dataset has a valid reading for it, even one without data.
    """
    return join_calendar(
        annual_df, validate_readings(readings, years).kept, ["dataset"]
    )


def compute_rounded_annual_rates(
    readings: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return (dataset, huc12, year, months, mgd) for each watershed-year with a valid reading.

    The rate is day-weighted and rounded as in the published reports. It is 0 when ``months`` is 0.
    """
    volumes = compute_annual_volumes(
        get_valid_readings(readings, years), SERIES_KEY, "rate_mgd"
    )
    return with_calendar_coverage(volumes, readings, years).select(
        *SERIES_KEY, "year", "months", round_half_even(day_weighted_rate()).alias("mgd")
    )
