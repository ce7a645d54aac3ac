"""Public-supply withdrawal and consumption, apportioned from service areas to counties."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from aquatally.functions.aggregates import first_label, total
from aquatally.functions.numbers import finite_or_null, mask_no_data
from aquatally.functions.periods import REPORT_YEARS, days_in_month
from aquatally.functions.units import per_capita_withdrawal, to_millions, volume_to_rate
from aquatally.operators.annualize import join_calendar
from aquatally.operators.apportion import apportion
from aquatally.operators.columns import geometry_as_hex
from aquatally.operators.screening import validate_annual, validate_monthly
from aquatally.plans.crosswalks import (
    COUNTY_STATE_COLUMNS,
    STATE_COUNTY_KEY,
    key_counties_by_state_name,
    prepare_county_layer,
    prepare_service_area_layer,
    compute_supply_weights,
)
from aquatally.plans.reports.rules import Rules
from aquatally.sinks.files import store_by_dataset
from aquatally.sinks.reports import ReportLayout, Report, publish
from aquatally.sources.tables import TableCatalog, Tables, with_skipped_input
from aquatally.storage import new_temp_path

SUPPLY_WITHDRAWAL = "ps_wd"
SUPPLY_CONSUMPTION = "ps_cu"
# The published withdrawal label says gallons per day, but the values are in mgd.
WITHDRAWAL_LABELS = {"wd_mgd": "wdgpd_{}"}
CONSUMPTION_LABELS = {"cu_mgd": "cumgd{}"}


def compute_service_area_withdrawals(
    wsa_annual: DataFrame, rules: Rules, years: range = REPORT_YEARS
) -> DataFrame:
    """Return (wsa_agidf, year, reports, wd_mgd), where wd_mgd is population served times per-capita use.

    wd_mgd is null if no row has both values. The original rules treat a population of 999 or 888 as a no-data code.
    """
    population = (
        mask_no_data(col("pop"))
        if rules == Rules.ORIGINAL
        else finite_or_null(col("pop"))
    )
    return (
        validate_annual(wsa_annual, ["sys_id"], years)
        .kept.groupBy(col("sys_id").alias("wsa_agidf"), "year")
        .agg(
            count("*").alias("reports"),
            F.sum(
                per_capita_withdrawal(population, mask_no_data(col("est_per_capita")))
            ).alias("wd_mgd"),
        )
    )


def withdrawal_by_name(
    wsa_annual: DataFrame, wsa_county: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return (county, year, state, wd_mgd) using the original rules, which merge counties with the same name."""
    area_totals = compute_service_area_withdrawals(wsa_annual, Rules.ORIGINAL, years)
    return _aggregate_by_county_name(
        area_totals, wsa_county, total(col("wd_mgd") * col("weight")).alias("wd_mgd")
    )


def withdrawal_totals(
    wsa_annual: DataFrame, wsa_county: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return (state, county, year, wd_mgd), using the state to distinguish counties with the same name."""
    joined = compute_service_area_withdrawals(wsa_annual, Rules.CORRECTED, years).join(
        compute_supply_weights(wsa_county), "wsa_agidf"
    )
    return apportion(joined, [*STATE_COUNTY_KEY, "year"], "wd_mgd")


def consumption_by_name(
    wsa_monthly: DataFrame, wsa_county: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return (county, year, state, cu_mgd) using the original rules.

    These rules sum the monthly rates instead of averaging them, count a service area in full in every county
    that it intersects, and divide by a million twice. The result is about 0.000012 times the true rate.
    """
    rate = volume_to_rate(mask_no_data(col("ps_cu_m3_mtot")), days_in_month())
    volumes = validate_monthly(wsa_monthly, ["wsa_agidf"], years).kept
    area_totals = volumes.groupBy("wsa_agidf", "year").agg(F.sum(rate).alias("rates"))
    return _aggregate_by_county_name(
        area_totals,
        wsa_county,
        to_millions(total(col("rates") * col("pieces"))).alias("cu_mgd"),
    )


def consumption_totals(
    wsa_monthly: DataFrame, wsa_county: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return (state, county, year, cu_mgd), averaging apportioned volumes over the days the whole table covers."""
    volumes = validate_monthly(wsa_monthly, [], years).kept
    area_totals = volumes.groupBy("wsa_agidf", "year").agg(
        F.sum(mask_no_data(col("ps_cu_m3_mtot"))).alias("m3")
    )
    county_totals = apportion(
        area_totals.join(compute_supply_weights(wsa_county), "wsa_agidf"),
        [*STATE_COUNTY_KEY, "year"],
        "m3",
    )
    rate = volume_to_rate(col("m3"), col("covered_days"))
    return join_calendar(county_totals, volumes).select(
        *STATE_COUNTY_KEY, "year", rate.alias("cu_mgd")
    )


def _aggregate_by_county_name(
    area_totals: DataFrame, wsa_county: DataFrame, agg_expr: Column
) -> DataFrame:
    """Aggregate service areas by county name and year, taking the first non-null state in crosswalk row order."""
    weights = (
        prepare_service_area_layer(wsa_county)
        .dropna(subset=["wsa_agidf", "county"])
        .groupBy("wsa_agidf", *STATE_COUNTY_KEY)
        .agg(
            count("*").alias("pieces"),
            total(finite_or_null(col("fraction"))).alias("weight"),
            F.min("row_ord").alias("row_ord"),
        )
    )
    state = first_label(col("state"), col("row_ord")).alias("state")
    return (
        area_totals.join(weights, "wsa_agidf")
        .groupBy("county", "year")
        .agg(state, agg_expr)
    )


def withdrawal_report(
    tables: Tables, rules: Rules, years: range = REPORT_YEARS
) -> Report:
    """Build the county report for public-supply withdrawal (dataset ps_wd)."""
    compute_totals = (
        withdrawal_by_name if rules == Rules.ORIGINAL else withdrawal_totals
    )
    rejected = validate_annual(tables["wsa_annual"], ["sys_id"], years).rejected
    return Report.of_dataset(
        SUPPLY_WITHDRAWAL,
        totals=compute_totals(tables["wsa_annual"], tables["wsa_county"], years),
        layout=_build_layout(tables["counties"], rules, WITHDRAWAL_LABELS, years),
        rejected=with_skipped_input(rejected, tables, ["wsa_annual", "wsa_county"]),
    )


def consumption_report(
    tables: Tables, rules: Rules, years: range = REPORT_YEARS
) -> Report:
    """Build the county report for public-supply consumption (dataset ps_cu)."""
    compute_totals = (
        consumption_by_name if rules == Rules.ORIGINAL else consumption_totals
    )
    rejected = validate_monthly(tables["wsa_monthly"], ["wsa_agidf"], years).rejected
    return Report.of_dataset(
        SUPPLY_CONSUMPTION,
        totals=compute_totals(tables["wsa_monthly"], tables["wsa_county"], years),
        layout=_build_layout(tables["counties"], rules, CONSUMPTION_LABELS, years),
        rejected=with_skipped_input(rejected, tables, ["wsa_monthly", "wsa_county"]),
    )


def _build_layout(
    counties: DataFrame, rules: Rules, labels: dict[str, str], years: range
) -> ReportLayout:
    if rules == Rules.ORIGINAL:
        return ReportLayout(
            COUNTY_STATE_COLUMNS,
            labels,
            years,
            prepare_county_layer(counties),
            match_on=["county"],
        )
    return ReportLayout(
        COUNTY_STATE_COLUMNS,
        labels,
        years,
        key_counties_by_state_name(counties),
        match_on=STATE_COUNTY_KEY,
    )


def county_supply_withdrawal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish public-supply withdrawal per county name and year, using the original rules."""
    report = withdrawal_report(TableCatalog(spark, data_dir), Rules.ORIGINAL)
    return publish(report, output_dir).table.drop("dataset")


def county_supply_withdrawal_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish public-supply withdrawal per state, county and year."""
    report = withdrawal_report(TableCatalog(spark, data_dir), Rules.CORRECTED)
    return publish(report, output_dir).totals.drop("dataset")


def county_supply_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish public-supply consumption per county name and year, using the original rules."""
    report = consumption_report(TableCatalog(spark, data_dir), Rules.ORIGINAL)
    return publish(report, output_dir).table.drop("dataset")


def county_supply_consumption_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish public-supply consumption per state, county and year as a true daily rate."""
    report = consumption_report(TableCatalog(spark, data_dir), Rules.CORRECTED)
    return publish(report, output_dir).totals.drop("dataset")


def county_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the original withdrawal report as a map, joining each county to every report row with its name."""
    output_dir = output_dir or new_temp_path(spark, "maps")
    report = withdrawal_report(TableCatalog(spark, data_dir), Rules.ORIGINAL)
    stored_map = store_by_dataset(
        report.map_of(report.datasets), f"{output_dir}/county_withdrawal_map"
    )
    columns = [
        "county_geoid",
        "state",
        "county",
        "geometry",
        "crs",
        *report.layout.year_columns(REPORT_YEARS),
    ]
    return geometry_as_hex(stored_map.select(*columns))
