"""Batch entry points that publish state and county reports for a set of datasets."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from aquatally.execution import run_concurrently
from aquatally.functions.periods import PLANT_YEARS, REPORT_YEARS
from aquatally.operators.joins import natural_join
from aquatally.operators.reshape import union_by_name
from aquatally.plans.readings import IRRIGATION_DATASETS
from aquatally.plans.reports.irrigation import irrigation_report
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.state import rates_report, volumes_report
from aquatally.plans.reports.supply import (
    SUPPLY_CONSUMPTION,
    SUPPLY_WITHDRAWAL,
    consumption_report,
    withdrawal_report,
)
from aquatally.plans.reports.thermoelectric import THERMOELECTRIC, thermoelectric_report
from aquatally.sinks.reports import Headers, Report, publish, read_report_cells
from aquatally.sources.tables import TableCatalog, Tables, list_matrix_datasets
from aquatally.storage import new_temp_path

COUNTY_DATASETS = (
    THERMOELECTRIC,
    SUPPLY_WITHDRAWAL,
    SUPPLY_CONSUMPTION,
    *IRRIGATION_DATASETS,
)
COUNTY_REGION_COLUMNS = ("county_geoid", "county", "state")


def list_state_datasets(tables: Tables) -> list[str]:
    """List the datasets included in a full state batch."""
    return sorted({SUPPLY_CONSUMPTION, *list_matrix_datasets(tables)})


def run_state_batch(
    tables: Tables,
    output_dir: str,
    datasets: Sequence[str] | None = None,
    *,
    rules: Rules,
    years: range | None = None,
) -> Headers:
    """Publish a CSV report and a map for each dataset, and return the published reports' headers.

    ps_cu is built from watershed volumes, and all other datasets from their matching matrices. Defaults to
    ps_cu plus every matrix dataset. All matrices are read in a single scan.
    """
    years = years or REPORT_YEARS
    builders = []
    if datasets is None or set(datasets) - {SUPPLY_CONSUMPTION}:
        builders.append(
            partial(rates_report, tables, datasets, years, but=[SUPPLY_CONSUMPTION])
        )
    if datasets is None or SUPPLY_CONSUMPTION in datasets:
        builders.append(partial(volumes_report, tables, Rules(rules), years))
    return _publish_all(tables["states"].sparkSession, builders, output_dir)


def run_county_batch(
    tables: Tables,
    output_dir: str,
    datasets: Sequence[str] | None = None,
    *,
    rules: Rules,
    years: range | None = None,
) -> Headers:
    """Publish county reports for any of te, ps_wd, ps_cu, ir_wd_tot and ir_cu. See ``run_state_batch``."""
    datasets = COUNTY_DATASETS if datasets is None else datasets
    if unknown_datasets := sorted(set(datasets) - set(COUNTY_DATASETS)):
        raise ValueError(f"Unknown county dataset(s): {', '.join(unknown_datasets)}")
    rules = Rules(rules)
    builders_by_dataset = {
        THERMOELECTRIC: partial(
            thermoelectric_report, tables, rules, years or PLANT_YEARS
        ),
        SUPPLY_WITHDRAWAL: partial(
            withdrawal_report, tables, rules, years or REPORT_YEARS
        ),
        SUPPLY_CONSUMPTION: partial(
            consumption_report, tables, rules, years or REPORT_YEARS
        ),
    }
    builders = [
        builder
        for dataset, builder in builders_by_dataset.items()
        if dataset in datasets
    ]
    if irrigation_datasets := [
        dataset for dataset in IRRIGATION_DATASETS if dataset in datasets
    ]:
        builders.append(
            partial(
                irrigation_report,
                tables,
                rules,
                irrigation_datasets,
                years or REPORT_YEARS,
            )
        )
    return _publish_all(tables["counties"].sparkSession, builders, output_dir)


def _publish_all(
    spark: SparkSession, builders: Sequence[Callable[[], Report]], output_dir: str
) -> Headers:
    """Build all reports before publishing any, so invalid input leaves the existing output unchanged."""
    reports = run_concurrently(spark, builders)
    published_reports = run_concurrently(
        spark, [partial(publish, report, output_dir) for report in reports]
    )
    return {
        dataset: header
        for report in published_reports
        for dataset, header in report.headers.items()
    }


def read_state_cells(
    spark: SparkSession, output_dir: str, headers: Headers
) -> DataFrame:
    """Read the cells of the state reports in ``headers`` from the published files."""
    cells = read_report_cells(spark, output_dir, headers, ["stusps"])
    return cells.select("dataset", "stusps", "label", "row_no", "mgd")


def read_county_cells(
    spark: SparkSession, output_dir: str, headers: Headers, rules: Rules
) -> DataFrame:
    """Read the non-null cells of the county reports in ``headers`` from the published files.

    ``map_rows`` is the number of counties on the map that match a cell's report row. More than one means
    that counties with the same name share a value; zero means that the value is missing from the map.
    """
    cells = read_report_cells(spark, output_dir, headers, COUNTY_REGION_COLUMNS).filter(
        "mgd IS NOT NULL"
    )
    schema = ", ".join(
        f"{name} string"
        for name in ("dataset", "report_county_geoid", *COUNTY_REGION_COLUMNS)
    )
    maps = spark.read.schema(schema).parquet(f"{output_dir}/maps")
    if rules == Rules.ORIGINAL:
        # These maps are joined by name, so a report row's county ID may differ from its geometry's ID.
        maps = maps.withColumn("county_geoid", col("report_county_geoid"))

    def null_if_unreported(region_column: str) -> Column:
        datasets = [
            dataset for dataset, header in headers.items() if region_column in header
        ]
        return when(col("dataset").isin(datasets), col(region_column)).alias(
            region_column
        )

    map_row_counts = maps.groupBy(
        "dataset", *map(null_if_unreported, COUNTY_REGION_COLUMNS)
    ).agg(count("*").alias("map_rows"))
    return (
        natural_join(cells, map_row_counts, "left")
        .fillna(0, ["map_rows"])
        .select("dataset", "row_no", "label", *COUNTY_REGION_COLUMNS, "mgd", "map_rows")
    )


def state_batch_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all state reports and maps using the original rules, and read back the cells."""
    output_dir = output_dir or new_temp_path(spark, "state-reports")
    headers = run_state_batch(
        TableCatalog(spark, data_dir), output_dir, rules=Rules.ORIGINAL
    )
    return read_state_cells(spark, output_dir, headers)


def county_batch_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = Rules.ORIGINAL,
) -> DataFrame:
    """Publish all county reports and maps using ``rules`` (original by default), and read back the cells."""
    output_dir = output_dir or new_temp_path(spark, "county-reports")
    headers = run_county_batch(TableCatalog(spark, data_dir), output_dir, rules=rules)
    return read_county_cells(spark, output_dir, headers, rules)


def county_batch_rollup_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all county reports and maps using the corrected rules, and read back the cells."""
    return county_batch_rollup(spark, data_dir, output_dir, Rules.CORRECTED)


def batch_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a full release under state/ and county/, and return control totals for each CSV file."""
    output_dir = output_dir or new_temp_path(spark, "release")
    tables = TableCatalog(spark, data_dir)

    def publish_level(
        level: str, run_batch: Callable[..., Headers], region_columns: Sequence[str]
    ) -> DataFrame:
        level_dir = f"{output_dir}/{level}"
        cells = read_report_cells(
            spark,
            level_dir,
            run_batch(tables, level_dir, rules=Rules.ORIGINAL),
            region_columns,
        )
        return cells.groupBy(lit(level).alias("level"), "dataset").agg(
            F.max("row_no").alias("report_rows"),
            count("mgd").alias("cells"),
            F.sum("mgd").alias("cell_sum"),
        )

    publish_tasks = [
        partial(publish_level, "state", run_state_batch, ["stusps"]),
        partial(publish_level, "county", run_county_batch, COUNTY_REGION_COLUMNS),
    ]
    return union_by_name(run_concurrently(spark, publish_tasks))
