"""Incrementally update stored tables with late-arriving and revised monthly readings."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from aquatally.execution import distinct_values, collect_bounded
from aquatally.functions.aggregates import latest_record
from aquatally.functions.periods import CALENDAR_YEARS, REPORT_YEARS, utc_date
from aquatally.operators.apportion import apportion
from aquatally.plans.crosswalks import compute_state_weights
from aquatally.plans.readings import (
    SERIES_KEY,
    compute_rounded_annual_rates,
    validate_readings,
    get_valid_readings,
)
from aquatally.sinks.files import write_rejected
from aquatally.sinks.versioned import VersionedTable
from aquatally.sources.tables import load_table, load_tables
from aquatally.storage import new_temp_path

READING_KEY = (*SERIES_KEY, "year", "month")
DATASET_MONTH_COLUMNS = ("dataset", "month")
REPORT_KEY = ("dataset", "stusps", "year")
# Readings received before this year are loaded in a single batch, and the rest in yearly batches.
FIRST_BATCH_YEAR = 2019
FIRST_PUBLISHED_AT = datetime(2020, 7, 1, tzinfo=UTC)


def open_current_rates_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table that holds the current reading for each dataset, watershed and month."""
    schema = (
        "dataset string, huc12 string, year int, month int, rate_mgd double, reading_id bigint,"
        " received_at timestamp"
    )
    return VersionedTable(spark, path, schema, split_by=DATASET_MONTH_COLUMNS)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently received reading per key, breaking ties by the highest ``reading_id``.

    No-data readings are ranked like any other, so a newer one retracts the previous rate.
    """
    latest = latest_record("received_at", "reading_id", "rate_mgd").alias("winner")
    # Spark uses a sort aggregate here. Grouping by partition columns first leaves rows nearly in storage order.
    return (
        readings.groupBy("year", *DATASET_MONTH_COLUMNS, "huc12")
        .agg(latest)
        .select(*READING_KEY, "winner.*")
    )


def merge_readings(table: VersionedTable, batch: DataFrame) -> list[str]:
    """Merge a batch's valid readings into the current rates, and return the affected dataset-month partitions.

    Merges are idempotent and independent of batch order.
    """
    return table.merge(get_valid_readings(batch, CALENDAR_YEARS), latest_readings)


def _iter_batches_by_received_year(
    readings: DataFrame, first_year: int
) -> Iterator[DataFrame]:
    """Yield all readings received before ``first_year``, then one batch per year, using predicate pushdown."""

    def received_before(year: int) -> Column:
        return expr(f"received_at < make_timestamp({year}, 1, 1, 0, 0, 0, 'UTC')")

    yield readings.filter(received_before(first_year))
    received_years = readings.filter(~received_before(first_year)).select(
        F.year(utc_date("received_at")).alias("year")
    )
    for year in distinct_values(received_years, "year"):
        yield readings.filter(~received_before(year) & received_before(year + 1))


def open_state_report_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table that holds the provisional state report in long format."""
    return VersionedTable(
        spark,
        path,
        "dataset string, stusps string, year int, mgd double",
        split_by=["dataset"],
    )


def publish_state_report(
    report: VersionedTable, readings: DataFrame, huc_state: DataFrame
) -> None:
    """Run a full refresh of the state report."""
    report.replace(_compute_annual_state_totals(readings, huc_state), REPORT_YEARS)


def refresh_state_report(
    report: VersionedTable,
    readings: DataFrame,
    new_readings: DataFrame,
    huc_state: DataFrame,
) -> None:
    """Recompute the dataset-years affected by ``new_readings`` from the full history in ``readings``.

    A dataset-year is the smallest unit that can be recomputed, since one reading for a new month changes the
    day-count denominator for every watershed. New readings never remove report rows, so an upsert is enough.
    """
    affected_years: dict[str, list[int]] = {}
    for dataset, year in collect_bounded(
        validate_readings(new_readings).kept.select("dataset", "year").distinct()
    ):
        affected_years.setdefault(dataset, []).append(year)
    # Build a literal predicate so the scan can skip files for unaffected datasets and years.
    is_affected = lit(False)
    for dataset, years in affected_years.items():
        is_affected |= (col("dataset") == dataset) & expr(
            f"year IN ({', '.join(map(str, years))})"
        )
    report.upsert(
        _compute_annual_state_totals(readings.filter(is_affected), huc_state),
        REPORT_KEY,
    )


def _compute_annual_state_totals(
    readings: DataFrame, huc_state: DataFrame
) -> DataFrame:
    annual_rates = compute_rounded_annual_rates(readings).filter("months > 0")
    return apportion(
        annual_rates.join(compute_state_weights(huc_state), "huc12"), REPORT_KEY, "mgd"
    )


def monthly_rates_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_yearly_batch: int = FIRST_BATCH_YEAR,
) -> DataFrame:
    """Upsert readings into the current monthly rates table in batches, and quarantine those with invalid keys."""
    output_dir = output_dir or new_temp_path(spark, "rates")
    readings = load_table(spark, data_dir, "huc_monthly")
    table = open_current_rates_table(spark, f"{output_dir}/current_rates")
    write_rejected(
        validate_readings(readings, CALENDAR_YEARS).rejected,
        f"{output_dir}/quarantine/readings",
    )
    for batch in _iter_batches_by_received_year(readings, first_yearly_batch):
        merge_readings(table, batch)
    return table.read()


def state_report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_at: datetime = FIRST_PUBLISHED_AT,
) -> DataFrame:
    """Publish the state report as of ``published_at``, refresh it with later readings, and compare the versions."""
    output_dir = output_dir or new_temp_path(spark, "refresh")
    readings, huc_state = load_tables(spark, data_dir, "huc_monthly", "huc_state")
    report = open_state_report_table(spark, f"{output_dir}/state_report")
    is_before_cutoff = col("received_at") < published_at
    publish_state_report(report, readings.filter(is_before_cutoff), huc_state)
    initial_report = report.read().withColumnRenamed("mgd", "old_mgd")
    refresh_state_report(
        report, readings, readings.filter(~is_before_cutoff), huc_state
    )
    return (
        report.read()
        .join(initial_report, list(REPORT_KEY), "left")
        .select(*REPORT_KEY, "old_mgd", "mgd")
    )
