"""State-level analyses of the provisional monthly rates. Unlike the reports, results are not rounded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, desc, try_divide, when

from aquatally.functions.aggregates import total
from aquatally.functions.periods import (
    CALENDAR_YEARS,
    days_in_month,
    water_month,
    water_year,
)
from aquatally.functions.units import rate_to_volume
from aquatally.operators.annualize import day_weighted_rate, explode_months
from aquatally.operators.apportion import apportion
from aquatally.operators.ranking import top_n_per_group
from aquatally.plans.crosswalks import compute_state_weights
from aquatally.plans.readings import (
    filter_by_datasets,
    compute_watershed_volumes,
    with_calendar_coverage,
)
from aquatally.sources.tables import load_tables

STATE_YEAR = ("dataset", "stusps", "year")
SECTOR_WITHDRAWALS = {
    "irrigation_mgd": ("ir_wd_gw", "ir_wd_sw"),
    "supply_mgd": ("ps_wd_gw", "ps_wd_sw"),
    "thermoelectric_mgd": ("te_wd_gw", "te_wd_sw"),
}


def state_rates(readings: DataFrame, huc_state: DataFrame) -> DataFrame:
    """Return (dataset, stusps, year, mgd) for each state that overlaps a watershed with rate data."""
    volumes = apportion(
        compute_watershed_volumes(readings).join(
            compute_state_weights(huc_state), "huc12"
        ),
        STATE_YEAR,
        "mgal",
    )
    return with_calendar_coverage(volumes, readings).select(
        *STATE_YEAR, day_weighted_rate().alias("mgd")
    )


def build_sector_budget(readings: DataFrame, huc_state: DataFrame) -> DataFrame:
    """Compute withdrawal by sector, total withdrawal and groundwater share per state and year."""
    datasets = [
        dataset
        for sector_datasets in SECTOR_WITHDRAWALS.values()
        for dataset in sector_datasets
    ]
    dataset = col("dataset")

    def sum_mgd_if(condition: Column) -> Column:
        return total(when(condition, col("mgd")))

    return (
        state_rates(filter_by_datasets(readings, *datasets), huc_state)
        .groupBy("stusps", "year")
        .agg(
            *(
                sum_mgd_if(dataset.isin(*names)).alias(sector)
                for sector, names in SECTOR_WITHDRAWALS.items()
            ),
            F.sum("mgd").alias("total_mgd"),
            try_divide(sum_mgd_if(dataset.endswith("_gw")), F.sum("mgd")).alias(
                "groundwater_share"
            ),
        )
    )


def compute_annual_change(readings: DataFrame, huc_state: DataFrame) -> DataFrame:
    """Return annual state rates with their year-over-year ratio, five-year rolling mean and national share."""
    state_window = Window.partitionBy("dataset", "stusps").orderBy("year")
    return state_rates(readings, huc_state).withColumns(
        {
            "previous_ratio": try_divide(
                "mgd", F.max("mgd").over(state_window.rangeBetween(-1, -1))
            ),
            "mean5_mgd": avg("mgd").over(state_window.rangeBetween(-4, 0)),
            "national_share": try_divide(
                "mgd", F.sum("mgd").over(Window.partitionBy("dataset", "year"))
            ),
        }
    )


def accumulate_water_years(readings: DataFrame, huc_state: DataFrame) -> DataFrame:
    """Compute each state's monthly volume and running total for the water year, which starts in October."""
    volumes = compute_watershed_volumes(readings, CALENDAR_YEARS).join(
        compute_state_weights(huc_state), "huc12"
    )
    year, month = col("year"), col("month")
    water_year_window = Window.partitionBy("dataset", "stusps", "water_year").orderBy(
        "water_month"
    )
    return (
        apportion(
            explode_months(volumes, "monthly", "mgd"), [*STATE_YEAR, "month"], "mgd"
        )
        .select(
            "dataset",
            "stusps",
            water_year(year, month).alias("water_year"),
            water_month(month).alias("water_month"),
            rate_to_volume(col("mgd"), days_in_month()).alias("mgal"),
        )
        .withColumn("running_mgal", F.sum("mgal").over(water_year_window))
    )


def rank_watersheds(
    readings: DataFrame, huc_state: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top watersheds by volume per state and year, with their shares. Only positive volumes count."""
    contributions = (
        compute_watershed_volumes(readings)
        .join(compute_state_weights(huc_state), "huc12")
        .selectExpr(*STATE_YEAR, "huc12", "mgal * weight AS mgal")
        .filter("mgal > 0")
    )
    state_totals = contributions.groupBy(*STATE_YEAR).agg(
        F.sum("mgal").alias("state_mgal")
    )
    return (
        top_n_per_group(contributions, STATE_YEAR, [desc("mgal"), asc("huc12")], top_n)
        .join(state_totals, list(STATE_YEAR))
        .selectExpr(
            *STATE_YEAR, "place", "huc12", "mgal", "mgal / state_mgal AS state_share"
        )
    )


def state_sector_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three sectors' withdrawals into one annual budget per state."""
    return build_sector_budget(
        *load_tables(spark, data_dir, "huc_monthly", "huc_state")
    )


def state_annual_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's annual use with the previous year, its five-year mean and the national total."""
    return compute_annual_change(
        *load_tables(spark, data_dir, "huc_monthly", "huc_state")
    )


def state_water_year_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly volume and running total for the water year."""
    return accumulate_water_years(
        *load_tables(spark, data_dir, "huc_monthly", "huc_state")
    )


def top_watersheds_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five watersheds that contribute most to each state's annual total."""
    return rank_watersheds(*load_tables(spark, data_dir, "huc_monthly", "huc_state"))
