"""Irrigation withdrawal and consumption, apportioned to counties by each year's irrigated area."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aquatally.execution import collect_bounded, materialize
from aquatally.functions.periods import REPORT_YEARS
from aquatally.functions.text import strip_quotes_and_commas
from aquatally.operators.annualize import day_weighted_rate, first_month_rate
from aquatally.operators.apportion import apportion, join_by_year
from aquatally.operators.reshape import fill_zeros, union_by_name
from aquatally.plans.crosswalks import (
    WATERSHED_COUNTY_KEY,
    prepare_county_layer,
    irrigation_weights,
)
from aquatally.plans.readings import IRRIGATION_DATASETS
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.state import compute_matrix_volumes
from aquatally.sinks.reports import ReportLayout, Report, publish
from aquatally.sources.matrices import MatrixScan, scan_matrices
from aquatally.sources.tables import (
    TableCatalog,
    Tables,
    matrix_lines,
    with_skipped_input,
)

logger = logging.getLogger(__name__)

COUNTY_ID_NAME_COLUMNS = ("county_geoid", "county")
# The published consumption report also uses the withdrawal column label.
IRRIGATION_LABELS = {"mgd": "wdmgd{}"}


def scan_irrigation(
    tables: Tables,
    datasets: Sequence[str] = IRRIGATION_DATASETS,
    years: range = REPORT_YEARS,
) -> MatrixScan:
    """Scan only the matrix files of the irrigation datasets."""
    return scan_matrices(matrix_lines(tables, datasets), years)


def compute_irrigation_totals(
    volumes: DataFrame, huc_county: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return (dataset, county_geoid, year, mgd), averaged over the days that each file covers.

    ``volumes`` is the output of ``compute_matrix_volumes``.
    """
    annual_rates = volumes.withColumn("mgd", day_weighted_rate())
    joined = join_by_year(
        annual_rates, irrigation_weights(huc_county, years=years), "huc12"
    )
    return apportion(joined, ["dataset", "county_geoid", "year"], "mgd")


def compute_original_irrigation_sums(
    scan: MatrixScan, volumes: DataFrame, huc_county: DataFrame
) -> DataFrame:
    """Return (dataset, county_geoid, county, year, mgd) using the original formula, before zero-filling.

    No rows are filtered out yet, so the same pass also gives each dataset's year and county coverage:
    unmatched rates are grouped under a null county, and every matched county has a row with a null year.
    """
    annual_rates = volumes.withColumn("mgd", first_month_rate())
    cleaned_crosswalk = huc_county.withColumn(
        "county", strip_quotes_and_commas(col("county_name"))
    )
    weights = irrigation_weights(
        cleaned_crosswalk, [*WATERSHED_COUNTY_KEY, "county"], scan.years
    )
    joined = join_by_year(
        union_by_name([annual_rates, scan.columns, scan.lines_without_cells]),
        weights,
        "huc12",
        "left",
    )
    return apportion(joined, ["dataset", *COUNTY_ID_NAME_COLUMNS, "year"], "mgd")


def fill_county_years(sums: DataFrame, years: range = REPORT_YEARS) -> DataFrame:
    """Drop unmatched rows from ``compute_original_irrigation_sums`` and zero-fill each county's missing years."""
    return fill_zeros(
        sums.dropna(subset=list(COUNTY_ID_NAME_COLUMNS)),
        ["dataset", *COUNTY_ID_NAME_COLUMNS],
        "year",
        years,
        "mgd",
    )


def irrigation_report(
    tables: Tables,
    rules: Rules,
    datasets: Sequence[str] = IRRIGATION_DATASETS,
    years: range = REPORT_YEARS,
) -> Report:
    """Build the county report for the irrigation datasets."""
    counties = prepare_county_layer(tables["counties"])
    huc_county = tables["huc_county"]
    scan = scan_irrigation(tables, datasets, years)
    rejected = with_skipped_input(scan.rejected, tables, ["huc_county"], datasets)
    if rules == Rules.ORIGINAL:
        return _build_original_report(scan, huc_county, counties, datasets, rejected)
    layout = ReportLayout(
        ["county_geoid"], IRRIGATION_LABELS, years, counties, match_on=["county_geoid"]
    )
    return Report(
        compute_irrigation_totals(compute_matrix_volumes(scan), huc_county, years),
        layout,
        datasets,
        rejected=rejected,
    )


def _build_original_report(
    scan: MatrixScan,
    huc_county: DataFrame,
    counties: DataFrame,
    datasets: Sequence[str],
    rejected: DataFrame,
) -> Report:
    """Build the irrigation report using the original rules.

    This layout would show a missing year as 0, so datasets with missing years are withheld and listed as rejected.
    """
    layout = ReportLayout(
        COUNTY_ID_NAME_COLUMNS,
        IRRIGATION_LABELS,
        scan.years,
        counties,
        match_on=["county"],
    )
    sums = materialize(
        compute_original_irrigation_sums(scan, compute_matrix_volumes(scan), huc_county)
    )
    if missing_by_dataset := _find_missing_years(sums, datasets, scan.years):
        logger.warning(
            "Datasets that lack years are not published: %s", missing_by_dataset
        )
        rejections = [
            (dataset, f"missing_year_{year}")
            for dataset, missing_years in missing_by_dataset.items()
            for year in missing_years
        ]
        rejected = union_by_name(
            [
                rejected,
                sums.sparkSession.createDataFrame(
                    rejections, "dataset string, reason string"
                ),
            ]
        )
    return Report(
        fill_county_years(sums, scan.years),
        layout,
        datasets,
        withheld=list(missing_by_dataset),
        rejected=rejected,
    )


def _find_missing_years(
    sums: DataFrame, datasets: Sequence[str], years: range
) -> dict[str, list[int]]:
    covered = set(
        map(tuple, collect_bounded(sums.select("dataset", "year").distinct()))
    )
    missing_by_dataset = {
        dataset: [year for year in years if (dataset, year) not in covered]
        for dataset in datasets
    }
    return {
        dataset: missing_years
        for dataset, missing_years in missing_by_dataset.items()
        if missing_years
    }


def county_irrigation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish irrigation withdrawal and consumption per county and year, using the original rules."""
    report = irrigation_report(TableCatalog(spark, data_dir), Rules.ORIGINAL)
    return publish(report, output_dir).table


def county_irrigation_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish irrigation withdrawal and consumption per county ID and year, averaged over the days covered."""
    report = irrigation_report(TableCatalog(spark, data_dir), Rules.CORRECTED)
    return publish(report, output_dir).totals
