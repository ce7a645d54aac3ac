"""Output layout stages: reshape totals to long or wide format, sort, join to geometries and write."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from aquatally.execution import materialize
from aquatally.functions.numbers import is_finite, mask_no_data, round_half_even
from aquatally.functions.periods import (
    CALENDAR_YEARS,
    PLANT_YEARS,
    REPORT_YEARS,
    days_in_month,
)
from aquatally.functions.text import watershed_code
from aquatally.functions.units import volume_to_rate
from aquatally.operators.annualize import day_weighted_rate
from aquatally.operators.columns import geometry_as_hex
from aquatally.operators.joins import join_reports
from aquatally.operators.reshape import build_dense_tiles, pivot_units_mean, pivot_years
from aquatally.operators.screening import validate_monthly
from aquatally.plans.crosswalks import STATE_COUNTY_KEY
from aquatally.plans.reports.irrigation import scan_irrigation
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.state import compute_matrix_volumes
from aquatally.plans.reports.supply import (
    WITHDRAWAL_LABELS,
    compute_service_area_withdrawals,
    consumption_report,
    withdrawal_report,
)
from aquatally.plans.reports.thermoelectric import PLANT_LABELS, thermoelectric_report
from aquatally.plans.stages.regions import plant_sums_by_name, state_volumes
from aquatally.sinks.files import read_csv, store_by_dataset, write_csv
from aquatally.sources.matrices import FILE_KEY, scan_matrices
from aquatally.sources.tables import TableCatalog, load_table
from aquatally.storage import new_temp_path

SUBBASIN_DIGITS = 8


def compute_monthly_consumption(huc_volume: DataFrame, volume: Column) -> DataFrame:
    """Keep valid monthly rows, normalize huc12 to 12 digits and convert ``volume`` to a daily rate_mgd."""
    derived_cols = {
        "huc12": watershed_code(col("huc12")),
        "rate_mgd": volume_to_rate(volume, days_in_month()),
    }
    return validate_monthly(huc_volume, ["huc12"], CALENDAR_YEARS).kept.withColumns(
        derived_cols
    )


def watershed_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean consumption per watershed and month as sparse matrix tiles, ignoring no-data codes."""
    rates = compute_monthly_consumption(
        load_table(spark, data_dir, "huc_volume"), mask_no_data(col("ps_cu_m3_mtot"))
    )
    return pivot_units_mean(rates, ["year", "month"], "huc12", "rate_mgd")


def watershed_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense month-by-watershed matrix of mean consumption rates, one row per month and subbasin.

    This is the matrix that the original state report annualizes, so volumes of 999 and 888 are not masked.
    """
    rates = compute_monthly_consumption(
        load_table(spark, data_dir, "huc_volume"), col("ps_cu_m3_mtot")
    )
    grouped_rates = rates.filter(is_finite(col("ps_cu_m3_mtot"))).groupBy(
        "year", "month", "huc12"
    )
    mean_rates = materialize(grouped_rates.agg(avg("rate_mgd").alias("rate_mgd")))
    tiles = build_dense_tiles(
        mean_rates, ["year", "month"], "huc12", "rate_mgd", SUBBASIN_DIGITS
    )
    return tiles.withColumnsRenamed({"units": "huc12s", "values": "rates_mgd"})


def irrigation_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the irrigation matrices to one row per month and watershed, including missing values."""
    cells = scan_irrigation(TableCatalog(spark, data_dir)).cells
    return cells.select("dataset", "year", "month", "huc12", "rate_mgd")


def matrix_column_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the matrices to one row per watershed column, with a rounded rate column per year."""
    volumes = compute_matrix_volumes(
        scan_matrices(load_table(spark, data_dir, "matrix_lines"), REPORT_YEARS)
    )
    annual_rates = volumes.withColumn("mgd", round_half_even(day_weighted_rate()))
    return pivot_years(
        annual_rates, [*FILE_KEY, "huc12"], {"mgd": "year{}"}, REPORT_YEARS
    )


def state_volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot annual state volumes to one column per year."""
    return pivot_years(
        state_volumes(spark, data_dir),
        ["dataset", "stusps"],
        {"mgal": "mgal{}"},
        REPORT_YEARS,
    )


def plant_sum_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot plant totals per county name by year, with consumption columns before withdrawal columns."""
    return pivot_years(
        plant_sums_by_name(spark, data_dir), ["county"], PLANT_LABELS, PLANT_YEARS
    )


def service_area_withdrawal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot service-area withdrawals by year, using the downstream county report's column names."""
    withdrawals = compute_service_area_withdrawals(
        load_table(spark, data_dir, "wsa_annual"), Rules.ORIGINAL
    )
    return pivot_years(withdrawals, ["wsa_agidf"], WITHDRAWAL_LABELS, REPORT_YEARS)


def county_supply_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the corrected withdrawal and consumption reports on state and county."""
    tables = TableCatalog(spark, data_dir)
    withdrawal_df, consumption_df = (
        build_report(tables, Rules.CORRECTED).table.drop("dataset")
        for build_report in (withdrawal_report, consumption_report)
    )
    return join_reports(withdrawal_df, consumption_df, STATE_COUNTY_KEY)


def sorted_plant_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort plant totals by year and county name in ascending order."""
    return plant_sums_by_name(spark, data_dir).orderBy("year", "county")


def county_plant_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every county geometry to its row in the corrected thermoelectric report."""
    report = thermoelectric_report(TableCatalog(spark, data_dir), Rules.CORRECTED)
    return geometry_as_hex(report.map_of(report.datasets))


def written_plant_sums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write plant totals per county name to a CSV file and read it back."""
    output_dir = output_dir or new_temp_path(spark, "stages")
    table = plant_sum_table(spark, data_dir)
    path = f"{output_dir}/plant_sums"
    write_csv(table, path, ["county"])
    return read_csv(spark, path, table.schema)


def written_supply_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corrected withdrawal report as a map table and read it back."""
    output_dir = output_dir or new_temp_path(spark, "stages")
    report = withdrawal_report(TableCatalog(spark, data_dir), Rules.CORRECTED)
    return geometry_as_hex(
        store_by_dataset(report.map_of(report.datasets), f"{output_dir}/supply_map")
    )
