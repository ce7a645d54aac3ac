"""Annual state reports from monthly watershed estimates.

Each watershed's day-weighted annual rate is rounded to four decimal places, and then apportioned to states by
the fraction of the watershed that lies in each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from aquatally.execution import distinct_values
from aquatally.functions.numbers import is_finite, mask_no_data, round_half_even
from aquatally.functions.periods import REPORT_YEARS, days_in_month
from aquatally.functions.text import watershed_code
from aquatally.functions.units import volume_to_rate
from aquatally.operators.annualize import (
    compute_annual_volumes,
    compute_column_volumes,
    day_weighted_rate,
    join_calendar,
    year_volume,
)
from aquatally.operators.apportion import apportion
from aquatally.operators.columns import geometry_as_hex
from aquatally.operators.reshape import fill_zeros, union_by_name
from aquatally.operators.screening import validate_monthly
from aquatally.plans.crosswalks import compute_state_weights
from aquatally.plans.readings import compute_rounded_annual_rates, validate_readings
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.supply import SUPPLY_CONSUMPTION
from aquatally.sinks.files import store_by_dataset
from aquatally.sinks.reports import ReportLayout, Report, publish
from aquatally.sources.matrices import FILE_KEY, MatrixScan, scan_matrices
from aquatally.sources.tables import (
    TableCatalog,
    Tables,
    load_tables,
    matrix_lines,
    with_skipped_input,
)
from aquatally.storage import new_temp_path


def compute_matrix_volumes(scan: MatrixScan) -> DataFrame:
    """Return each matrix column's annual volume, with the calendar coverage of its source file."""
    return compute_column_volumes(
        scan.cells, [*FILE_KEY, "huc12"], "rate_mgd", "line_no"
    )


def annual_rates_from_matrices(scan: MatrixScan) -> DataFrame:
    """Return (dataset, huc12, year, mgd) per matrix column, averaged over the days that its source file covers."""
    rate = round_half_even(day_weighted_rate())
    annual_rates = compute_matrix_volumes(scan).select(
        "dataset", "huc12", "year", rate.alias("mgd")
    )
    return union_by_name(
        [annual_rates, scan.lines_without_cells.select("dataset", "year")]
    )


def annual_rates_from_volumes(volumes: DataFrame, rules: Rules) -> DataFrame:
    """Return (huc12, year, mgd) from validated monthly volumes in cubic metres, averaging duplicate readings.

    The original rules mask no-data codes only after converting and averaging, so they treat a volume
    of 999 as valid. They also exclude a month from the calendar if it has no finite volumes.
    """
    volume = col("ps_cu_m3_mtot")
    if rules == Rules.ORIGINAL:
        volumes = volumes.filter(is_finite(volume))
    else:
        volume = mask_no_data(volume)
    rates = volumes.withColumns(
        {
            "huc12": watershed_code(col("huc12")),
            "rate_mgd": volume_to_rate(volume, days_in_month()),
        }
    )
    annual_volumes = compute_annual_volumes(rates, ["huc12"], "rate_mgd")
    if rules == Rules.ORIGINAL:
        annual_volumes = annual_volumes.withColumn(
            "monthly", transform("monthly", mask_no_data)
        )
        annual_volumes = annual_volumes.withColumn("mgal", year_volume("monthly"))
    return join_calendar(annual_volumes, volumes).select(
        "huc12", "year", round_half_even(day_weighted_rate()).alias("mgd")
    )


def compute_state_totals(
    annual_rates: DataFrame, huc_state: DataFrame, period_columns: Sequence[str]
) -> DataFrame:
    """Return (``period_columns``, stusps, mgd) for every state in the crosswalk and every period that has a rate.

    States with no matching watershed get 0.
    """
    joined = annual_rates.join(compute_state_weights(huc_state), "huc12", "left")
    totals = apportion(joined, [*period_columns, "stusps"], "mgd")
    return fill_zeros(
        totals, period_columns, "stusps", distinct_values(huc_state, "stusps"), "mgd"
    )


def build_state_layout(states: DataFrame, years: range = REPORT_YEARS) -> ReportLayout:
    """Build a layout with one row per state and one column per year."""
    return ReportLayout(
        ["stusps"], {"mgd": "year{}"}, years, states, match_on=["stusps"]
    )


def rates_report(
    tables: Tables,
    datasets: Sequence[str] | None = None,
    years: range = REPORT_YEARS,
    but: Sequence[str] = (),
) -> Report:
    """Build the state report for the given matrix datasets (all by default), excluding those in ``but``.

    The result is the same under both rule sets.
    """
    layout = build_state_layout(tables["states"], years)
    huc_state = tables["huc_state"]
    scan = scan_matrices(matrix_lines(tables, datasets, but), years)
    totals = compute_state_totals(
        annual_rates_from_matrices(scan), huc_state, ["dataset", "year"]
    )
    attempted = scan.datasets if datasets is None else sorted(set(datasets) - set(but))
    rejected = with_skipped_input(scan.rejected, tables, ["huc_state"], attempted)
    return Report(totals, layout, attempted=attempted, rejected=rejected)


def volumes_report(tables: Tables, rules: Rules, years: range = REPORT_YEARS) -> Report:
    """Build the state report for public-supply consumption (dataset ps_cu)."""
    validation = validate_monthly(tables["huc_volume"], ["huc12"], years)
    totals = compute_state_totals(
        annual_rates_from_volumes(validation.kept, rules), tables["huc_state"], ["year"]
    )
    rejected = with_skipped_input(
        validation.rejected, tables, ["huc_volume", "huc_state"]
    )
    return Report.of_dataset(
        SUPPLY_CONSUMPTION,
        totals,
        build_state_layout(tables["states"], years),
        rejected,
    )


def state_annual_from_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each state's mean daily water use per year, for every dataset of CSV matrices."""
    return publish(rates_report(TableCatalog(spark, data_dir)), output_dir).table


def state_annual_from_volumes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each state's public-supply consumption per year, using the original rules."""
    report = volumes_report(TableCatalog(spark, data_dir), Rules.ORIGINAL)
    return publish(report, output_dir).table.drop("dataset")


def state_annual_from_volumes_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each state's public-supply consumption per year, masking no-data codes before converting."""
    report = volumes_report(TableCatalog(spark, data_dir), Rules.CORRECTED)
    return publish(report, output_dir).totals.select("stusps", "year", "mgd")


def state_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a map of every state with its annual rates from the provisional monthly readings."""
    output_dir = output_dir or new_temp_path(spark, "maps")
    readings, huc_state, states = load_tables(
        spark, data_dir, "huc_monthly", "huc_state", "states"
    )
    totals = compute_state_totals(
        compute_rounded_annual_rates(readings), huc_state, ["dataset", "year"]
    )
    layers = Report(totals, build_state_layout(states)).map_of(
        distinct_values(validate_readings(readings).kept, "dataset")
    )
    return geometry_as_hex(
        store_by_dataset(layers, f"{output_dir}/provisional_state_maps")
    )
