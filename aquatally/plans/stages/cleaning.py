"""Data cleaning stages, for comparing each step's output with the raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, split

from aquatally.functions.numbers import NO_DATA_CODES
from aquatally.functions.periods import CALENDAR_YEARS, REPORT_YEARS, within
from aquatally.functions.text import header_name, strip_quotes, watershed_code
from aquatally.operators.columns import conform_schema, require_columns
from aquatally.operators.reshape import year_labels
from aquatally.plans.crosswalks import (
    FRACTION_COLUMN_TEMPLATE,
    prepare_service_area_layer,
)
from aquatally.plans.ingest.plants import DELIVERY_FOLDER, DELIVERY_TYPES
from aquatally.plans.reports.thermoelectric import PLANT_MEASURES, mask_plant_measures
from aquatally.sources.matrices import FILE_KEY, scan_matrices
from aquatally.sources.records import scan_records
from aquatally.sources.tables import load_table


def matrix_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw matrix header cell with its normalized column name."""
    headers = load_table(spark, data_dir, "matrix_lines").filter("line_no = 1")
    cells = headers.select(
        *FILE_KEY, posexplode(split("line", ",")).alias("position", "written")
    )
    return cells.withColumn("name", header_name(col("written")))


def service_area_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service-area layer with its columns renamed for the reports."""
    return prepare_service_area_layer(load_table(spark, data_dir, "wsa_county"))


def plant_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the plant key and measure columns, the only ones that the reports read."""
    columns = ["row_ord", "county", "state", "year", *PLANT_MEASURES]
    return require_columns(load_table(spark, data_dir, "plant_annual"), columns).select(
        *columns
    )


def masked_plant_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace no-data codes in the plant measures with null."""
    return mask_plant_measures(plant_measures(spark, data_dir))


def zeroed_irrigation_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace no-data codes in the irrigation crosswalk's fractions with 0."""
    fraction_cols = list(year_labels(FRACTION_COLUMN_TEMPLATE, REPORT_YEARS).values())
    crosswalk = conform_schema(
        load_table(spark, data_dir, "huc_county"),
        dict.fromkeys(fraction_cols, "double"),
    )
    return crosswalk.replace(list(NO_DATA_CODES), 0.0, fraction_cols)


def volumes_since_first_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watershed volumes from the first report year onward, including years after the report period."""
    years = range(REPORT_YEARS.start, CALENDAR_YEARS.stop)
    return load_table(spark, data_dir, "huc_volume").filter(within("year", years))


def readings_in_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the provisional readings to the report years."""
    return (
        load_table(spark, data_dir, "huc_monthly")
        .filter(within("year", REPORT_YEARS))
        .drop("received_at")
    )


def watershed_code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count volume rows per raw watershed code and add the normalized 12-digit code."""
    by_raw_code = load_table(spark, data_dir, "huc_volume").groupBy(
        col("huc12").alias("written")
    )
    return by_raw_code.agg(count("*").alias("row_count")).withColumn(
        "huc12", watershed_code(col("written"))
    )


def unquoted_plant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes and apostrophes from each plant record's name and county."""
    unquoted_cols = (
        strip_quotes(col(name)).alias(name) for name in ("plant_name", "county")
    )
    return load_table(spark, data_dir, "plant_annual").select("row_ord", *unquoted_cols)


def matrix_cell_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matrix cells by dataset and non-numeric value, grouping all other cells under null."""
    cells = scan_matrices(load_table(spark, data_dir, "matrix_lines")).cells
    return cells.groupBy("dataset", "unparsed").agg(
        count("*").alias("cells"),
        count("rate_mgd").alias("rates"),
        F.sum("rate_mgd").alias("total_mgd"),
    )


def typed_delivery_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of each delivered plant record, with the year both raw and cast to an integer."""
    files = load_table(spark, data_dir, "source_files").filter(
        col("file_path").startswith(DELIVERY_FOLDER)
    )
    records = scan_records(files, list(DELIVERY_TYPES)).records
    keys = records.selectExpr(
        "file_path", "line_no", "plant_code", "year AS written_year", "year"
    )
    return conform_schema(keys, {"year": "int"})
