"""Audits of published report inputs: double counting, county mismatches and source reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, try_divide, when

from aquatally.functions.periods import PLANT_YEARS, REPORT_YEARS, within
from aquatally.operators.apportion import sum_by_region
from aquatally.operators.reshape import union_by_name
from aquatally.plans.crosswalks import (
    pad_irrigation_crosswalk_codes,
    compute_state_weights,
)
from aquatally.plans.readings import SERIES_KEY, filter_by_datasets
from aquatally.plans.reports.state import annual_rates_from_matrices
from aquatally.plans.reports.thermoelectric import PLANT_MEASURES, mask_plant_measures
from aquatally.sources.matrices import scan_matrices
from aquatally.sources.tables import TableCatalog, load_table, load_tables, matrix_lines

THERMOELECTRIC_DATASETS = ("te_cu_gw", "te_cu_sw", "te_wd_gw", "te_wd_sw")


def find_duplicate_watersheds(lines: DataFrame) -> DataFrame:
    """Return the watershed-years that appear in more than one file of a dataset.

    The reports sum these duplicates. ``excess_mgd`` is that sum minus the mean across files.
    """
    return (
        annual_rates_from_matrices(scan_matrices(lines, REPORT_YEARS))
        .groupBy(*SERIES_KEY, "year")
        .agg(
            count("mgd").alias("files"),
            F.sum("mgd").alias("reported_mgd"),
            (F.sum("mgd") - avg("mgd")).alias("excess_mgd"),
        )
        .filter("files > 1")
    )


def find_county_conflicts(huc_county: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the crosswalk's (county ID, name) pairs that have no match in the county layer.

    A county flagged unknown_id is missing from the corrected map. In the original report, other_name splits
    the county's row and maps the split-off part to the wrong geometry or to none; missing_name drops that part.
    """
    finding = (
        when(isnull("layer_name"), "unknown_id")
        .when(isnull("county_name"), "missing_name")
        .when(col("county_name") != col("layer_name"), "other_name")
    )
    return (
        pad_irrigation_crosswalk_codes(huc_county)
        .filter("county_geoid IS NOT NULL")
        .groupBy("county_geoid", "county_name")
        .agg(count("*").alias("pieces"))
        .join(
            counties.selectExpr("county_geoid", "name AS layer_name"),
            "county_geoid",
            "left",
        )
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )


def reconcile_thermoelectric(
    plants: DataFrame, lines: DataFrame, huc_state: DataFrame
) -> DataFrame:
    """Compare each state's thermoelectric use (cu or wd) between plant records and watershed matrices.

    County reports are built from the plant records and state reports from the matrices. A source's total is
    null if it has no data for the state-year.
    """
    by_plant = (
        sum_by_region(
            mask_plant_measures(plants.filter(within("year", PLANT_YEARS))),
            ["state"],
            PLANT_MEASURES,
        )
        .withColumnRenamed("state", "stusps")
        .selectExpr(
            "stusps", "year", "stack(2, 'cu', cu_mgd, 'wd', wd_mgd) AS (use, plant_mgd)"
        )
    )
    by_watershed = (
        annual_rates_from_matrices(
            scan_matrices(
                filter_by_datasets(lines, *THERMOELECTRIC_DATASETS), PLANT_YEARS
            )
        )
        .join(compute_state_weights(huc_state), "huc12")
        .selectExpr(
            "stusps",
            "year",
            "split_part(dataset, '_', 2) AS use",
            "mgd * weight AS watershed_mgd",
        )
    )
    return (
        union_by_name([by_plant, by_watershed])
        .groupBy("stusps", "year", "use")
        .agg(
            F.sum("plant_mgd").alias("plant_mgd"),
            F.sum("watershed_mgd").alias("watershed_mgd"),
        )
        .withColumn("ratio", try_divide("plant_mgd", "watershed_mgd"))
    )


def matrix_repeated_watersheds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watersheds that the reports double-count because they appear in multiple files."""
    return find_duplicate_watersheds(load_table(spark, data_dir, "matrix_lines"))


def irrigation_county_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the county IDs and names in the irrigation crosswalk that do not match the county layer."""
    return find_county_conflicts(
        *load_tables(spark, data_dir, "huc_county", "counties")
    )


def thermoelectric_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's thermoelectric use by plant with its use by watershed."""
    tables = TableCatalog(spark, data_dir)
    lines = matrix_lines(tables, THERMOELECTRIC_DATASETS)
    return reconcile_thermoelectric(tables["plant_annual"], lines, tables["huc_state"])
