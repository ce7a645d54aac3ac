"""Load CSV deliveries of plant records and merge them into the plant-year table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from aquatally.execution import run_concurrently
from aquatally.functions.aggregates import latest_record
from aquatally.functions.periods import CALENDAR_YEARS, REPORT_YEARS, within
from aquatally.operators.columns import conform_schema
from aquatally.operators.reshape import union_by_name
from aquatally.operators.screening import RowValidator
from aquatally.plans.reports.thermoelectric import mask_plant_measures
from aquatally.sinks.files import store_table, store_with_quarantine, write_rejected
from aquatally.sinks.versioned import VersionedTable
from aquatally.sources.records import RecordScan, scan_records
from aquatally.sources.tables import SCHEMAS, load_table, load_tables
from aquatally.storage import new_temp_path

DELIVERY_FOLDER = "plants/"
DELIVERY_TYPES = {
    name: dtype
    for name, dtype in SCHEMAS["plant_annual"].types.items()
    if name != "row_ord"
}
PLANT_KEY = ("plant_code", "year")
STORED_YEARS = range(REPORT_YEARS.start, CALENDAR_YEARS.stop)


def scan_deliveries(source_files: DataFrame) -> RecordScan:
    """Parse plant deliveries into typed records, setting out-of-range years and no-data measures to null."""
    scan = scan_records(
        source_files.filter(col("file_path").startswith(DELIVERY_FOLDER)),
        list(DELIVERY_TYPES),
    )
    typed_df = mask_plant_measures(conform_schema(scan.records, DELIVERY_TYPES))
    return scan._replace(
        records=typed_df.withColumn(
            "year", when(within("year", CALENDAR_YEARS), col("year"))
        )
    )


def open_plant_year_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table that holds one row per plant and year.

    Each row carries lineage columns: the delivery's file_path and line_no, and its key's row_ord from the
    initial load. These alone determine precedence, so merges are idempotent and order-independent.
    """
    return VersionedTable(
        spark, path, f"{SCHEMAS['plant_annual'].ddl}, file_path string, line_no bigint"
    )


def merge_plant_records(table: VersionedTable, records: DataFrame) -> DataFrame:
    """Merge initial or delivered records into the table, and return those rejected for an invalid key.

    Deliveries take precedence over the initial load, later deliveries over earlier ones, and later lines
    over earlier ones in the same file.
    """
    validator = RowValidator(
        records,
        {
            "missing_plant_code": col("plant_code") != "",
            "year_out_of_range": within("year", STORED_YEARS),
        },
    )
    table.merge(
        mask_plant_measures(validator.kept).replace("", None), _get_latest_records
    )
    return validator.rejected


def _get_latest_records(records: DataFrame) -> DataFrame:
    value_cols = [name for name in DELIVERY_TYPES if name not in PLANT_KEY]
    return (
        records.groupBy(*PLANT_KEY)
        .agg(
            latest_record("file_path", "line_no", "row_ord", *value_cols).alias(
                "winner"
            ),
            F.max("row_ord").alias("row_ord"),
        )
        .select(
            *PLANT_KEY,
            "row_ord",
            *(f"winner.{name}" for name in ("file_path", "line_no", *value_cols)),
        )
    )


def scan_record_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all plant deliveries into one typed table, and quarantine rejected files and lines."""
    return _store_deliveries(
        load_table(spark, data_dir, "source_files"),
        output_dir or new_temp_path(spark, "plants"),
    )


def plant_delivery_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the plant-year table, merge the deliveries into it, and return each plant-year's merge outcome."""
    output_dir = output_dir or new_temp_path(spark, "plants")
    plants, source_files = load_tables(spark, data_dir, "plant_annual", "source_files")
    table = open_plant_year_table(spark, f"{output_dir}/plant_years")
    load_tasks = [
        partial(
            merge_plant_records, table, plants.select(*SCHEMAS["plant_annual"].types)
        ),
        partial(_store_deliveries, source_files, output_dir),
    ]
    rejected_df, deliveries = run_concurrently(spark, load_tasks)
    rejected_df = union_by_name([rejected_df, merge_plant_records(table, deliveries)])
    write_rejected(rejected_df, f"{output_dir}/quarantine/plant_records")
    outcome_sql = "CASE WHEN file_path IS NULL THEN 'kept' WHEN row_ord IS NULL THEN 'inserted' ELSE 'updated' END"
    return table.read().selectExpr(
        *PLANT_KEY, "county", "state", "cu_mgd", "wd_mgd", f"{outcome_sql} AS outcome"
    )


def _store_deliveries(source_files: DataFrame, output_dir: str) -> DataFrame:
    scan = scan_deliveries(source_files)
    store_fn = partial(store_table, scan.records, f"{output_dir}/plant_deliveries")
    return store_with_quarantine(
        store_fn, scan.rejected, f"{output_dir}/quarantine/plant_lines"
    )
