"""Power plants' annual consumption and withdrawal, summed by county."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from aquatally.functions.aggregates import total
from aquatally.functions.numbers import mask_no_data
from aquatally.functions.periods import PLANT_YEARS, within
from aquatally.functions.text import strip_quotes_and_commas
from aquatally.operators.apportion import sum_by_region
from aquatally.operators.columns import require_columns
from aquatally.operators.screening import validate_annual
from aquatally.plans.crosswalks import (
    COUNTY_STATE_COLUMNS,
    STATE_COUNTY_KEY,
    key_counties_by_state_code,
    prepare_county_layer,
)
from aquatally.plans.reports.rules import Rules
from aquatally.sinks.reports import ReportLayout, Report, publish
from aquatally.sources.tables import TableCatalog, Tables, with_skipped_input

THERMOELECTRIC = "te"
PLANT_MEASURES = ("cu_mgd", "wd_mgd")
PLANT_LABELS = {"cu_mgd": "cumgd{}", "wd_mgd": "wdmgd{}"}


def mask_plant_measures(plants: DataFrame) -> DataFrame:
    """Replace no-data values in the consumption and withdrawal columns with null."""
    return plants.withColumns(
        {measure: mask_no_data(col(measure)) for measure in PLANT_MEASURES}
    )


def count_counties_by_name(counties: DataFrame) -> DataFrame:
    """Return (county, namesakes), the number of counties with each name."""
    return (
        prepare_county_layer(counties)
        .groupBy("county")
        .agg(count("*").alias("namesakes"))
    )


def compute_plant_totals_by_county_name(
    plants: DataFrame, counties: DataFrame, years: range = PLANT_YEARS
) -> DataFrame:
    """Return (county, year, cu_mgd, wd_mgd) using the original rules, where county name is the only join key.

    Plants in counties with the same name are summed together and counted once per county of that name. Quotes and
    commas are stripped only on the plant side of the join, so a county such as O'Brien never matches.
    """
    cleaned_plants = plants.filter(within("year", years)).withColumn(
        "county", strip_quotes_and_commas(col("county"))
    )
    return (
        sum_by_region(mask_plant_measures(cleaned_plants), ["county"], PLANT_MEASURES)
        .join(count_counties_by_name(counties), "county")
        .selectExpr(
            "county",
            "year",
            *(f"namesakes * {measure} AS {measure}" for measure in PLANT_MEASURES),
        )
    )


def compute_plant_totals(
    plants: DataFrame, counties: DataFrame, years: range = PLANT_YEARS
) -> DataFrame:
    """Return (state, county, year, plant_rows, cu_mgd, wd_mgd), counting each plant row once in its state and county."""
    plants = require_columns(plants, STATE_COUNTY_KEY, "The plant table")
    return (
        mask_plant_measures(plants.filter(within("year", years)))
        .groupBy(*STATE_COUNTY_KEY, "year")
        .agg(
            count("*").alias("plant_rows"),
            *(total(measure).alias(measure) for measure in PLANT_MEASURES),
        )
        .join(key_counties_by_state_code(counties), list(STATE_COUNTY_KEY), "left_semi")
    )


def thermoelectric_report(
    tables: Tables, rules: Rules, years: range = PLANT_YEARS
) -> Report:
    """Build the county report for thermoelectric water use (dataset te)."""
    plants = tables["plant_annual"]
    counties = tables["counties"]
    if rules == Rules.ORIGINAL:
        totals = compute_plant_totals_by_county_name(plants, counties, years)
        layout = ReportLayout(
            ["county"],
            PLANT_LABELS,
            years,
            prepare_county_layer(counties),
            match_on=["county"],
        )
    else:
        totals = compute_plant_totals(plants, counties, years)
        layout = ReportLayout(
            COUNTY_STATE_COLUMNS,
            PLANT_LABELS,
            years,
            key_counties_by_state_code(counties),
            STATE_COUNTY_KEY,
        )
    rejected = with_skipped_input(
        validate_annual(plants, layout.regions, years).rejected,
        tables,
        ["plant_annual"],
    )
    return Report.of_dataset(THERMOELECTRIC, totals, layout, rejected)


def county_thermoelectric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish plants' consumption and withdrawal per county name and year, using the original rules."""
    report = thermoelectric_report(TableCatalog(spark, data_dir), Rules.ORIGINAL)
    return publish(report, output_dir).table.drop("dataset")


def county_thermoelectric_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish plants' consumption and withdrawal per state, county and year."""
    report = thermoelectric_report(TableCatalog(spark, data_dir), Rules.CORRECTED)
    return publish(report, output_dir).totals.drop("dataset")
