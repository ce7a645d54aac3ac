"""Load, validate and export month-by-watershed CSV matrices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    substring,
    when,
)

from aquatally.functions.periods import month_index
from aquatally.operators.screening import first_failure_reason
from aquatally.plans.readings import compute_watershed_volumes
from aquatally.sinks.files import store_by_dataset, store_with_quarantine
from aquatally.sinks.matrices import write_matrices
from aquatally.sources.files import read_lines
from aquatally.sources.matrices import (
    BAD_PERIOD,
    FILE_KEY,
    PERIOD_COLUMNS,
    RAGGED_LINE,
    MatrixScan,
    scan_matrices,
)
from aquatally.sources.tables import load_table
from aquatally.storage import new_temp_path

REGION_DIGITS = 2
EXPORT_FILE_KEY = ("dataset", "region")


def validate_matrices(scan: MatrixScan) -> DataFrame:
    """Return one row per file with its status and, if the header is valid, line-level error counts."""
    reason = col("reason")
    has_valid_header = isnull("fault")
    count_exprs = {
        "ragged_lines": count_if(reason == RAGGED_LINE),
        "bad_period_lines": count_if(reason == BAD_PERIOD),
        "repeated_months": F.expr("count(index) - count(DISTINCT index)"),
        "absent_months": F.expr("max(index) - min(index) + 1 - count(DISTINCT index)"),
    }
    error_counts = (
        scan.screen.frame.withColumn(
            "reason", first_failure_reason(scan.screen.conditions)
        )
        .withColumn(
            "index", when(reason.isNull(), month_index(col("year"), col("month")))
        )
        .groupBy(*FILE_KEY)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return scan.headers.join(error_counts, list(FILE_KEY), "left").select(
        *FILE_KEY,
        F.expr("coalesce(fault, 'ok') AS status"),
        "data_lines",
        when(has_valid_header, col("width").cast("bigint") - len(PERIOD_COLUMNS)).alias(
            "watersheds"
        ),
        *(
            when(has_valid_header, coalesce(name, lit(0))).alias(name)
            for name in count_exprs
        ),
    )


def export_matrices(
    readings: DataFrame, path: str, region_digits: int = REGION_DIGITS
) -> None:
    """Write monthly rates as one matrix per dataset and region; more region digits mean fewer columns per file."""
    rates = compute_watershed_volumes(readings).withColumn(
        "region", substring("huc12", 1, region_digits)
    )
    write_matrices(rates, EXPORT_FILE_KEY, path)


def summarize_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back the exported matrices and compute control totals for each data line.

    ``placed_mgd`` weights each rate by its column position to detect values written to the wrong column.
    """
    return (
        read_lines(spark, path, EXPORT_FILE_KEY)
        .filter("line_no > 1")
        .selectExpr(
            *EXPORT_FILE_KEY, "int(line_no) AS line_no", "split(line, ',', 3) AS parts"
        )
        .selectExpr("*", "int(parts[0]) AS year", "int(parts[1]) AS month")
        .selectExpr("*", "posexplode(split(parts[2], ',')) AS (offset, cell)")
        .withColumn("mgd", F.expr("double(nullif(cell, ''))"))
        .groupBy(*EXPORT_FILE_KEY, "year", "month", "line_no")
        .agg(
            count("*").alias("watersheds"),
            count("mgd").alias("filled_cells"),
            F.sum("mgd").alias("total_mgd"),
            F.expr("sum(mgd * (offset + 1)) AS placed_mgd"),
        )
    )


def scan_wide_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all matrices into one typed long-format table, and quarantine rejected files and lines."""
    output_dir = output_dir or new_temp_path(spark, "matrices")
    scan = scan_matrices(load_table(spark, data_dir, "matrix_lines"))
    store_fn = partial(
        store_by_dataset, scan.cells.drop("days"), f"{output_dir}/matrix_cells"
    )
    return store_with_quarantine(
        store_fn, scan.rejected, f"{output_dir}/quarantine/matrix_lines"
    )


def matrix_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every matrix for header errors, malformed lines and duplicate or missing months before a run."""
    return validate_matrices(scan_matrices(load_table(spark, data_dir, "matrix_lines")))


def export_watershed_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the provisional rates as CSV matrices, and return per-line control totals from the written files."""
    output_dir = output_dir or new_temp_path(spark, "export")
    path = f"{output_dir}/exported_matrices"
    export_matrices(load_table(spark, data_dir, "huc_monthly"), path)
    return summarize_export(spark, path)
