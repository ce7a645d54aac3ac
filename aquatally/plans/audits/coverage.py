"""Data coverage audit for the state reports, which treat masked or absent months as zero use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from aquatally.execution import nested_literal, collect_bounded
from aquatally.functions.aggregates import total
from aquatally.functions.numbers import finite_or_null, or_zero
from aquatally.functions.periods import REPORT_YEARS
from aquatally.operators.annualize import days_in_month_set, month_set
from aquatally.operators.reshape import union_by_name
from aquatally.sources.matrices import MatrixScan, scan_matrices
from aquatally.sources.tables import load_tables


def measure_coverage(scan: MatrixScan, huc_state: DataFrame) -> DataFrame:
    """Compute the reported and masked shares of watershed-days per dataset, state and covered year.

    A watershed-month is reported if any file in the dataset has a value for it, including zero, and masked if it has
    cells but no data. All other days covered by the dataset are absent. Watersheds are weighted by their positive
    fractions in the state; a state with no positive fractions has null shares.

    Cells are scanned once and aggregated into two month bitmasks per watershed and year before any join.
    """
    valid_frac = when(
        expr("huc12 IS NOT NULL AND frac2 > 0"), finite_or_null(col("frac2"))
    )
    weights = (
        huc_state.filter("stusps IS NOT NULL")
        .groupBy("huc12", "stusps")
        .agg(total(valid_frac).alias("weight"))
    )
    states = weights.groupBy("stusps").agg(
        count("huc12").alias("watersheds"), F.sum("weight").alias("weight")
    )
    states_literal = nested_literal(
        [state.asDict() for state in collect_bounded(states)], ArrayType(states.schema)
    )

    def compute_share(days_field: str) -> Column:
        return try_divide(
            or_zero(f"sums.{days_field}"), col("weight") * days_in_month_set("covered")
        )

    return (
        _weighted_days(scan, weights)
        .groupBy("dataset", "year")
        .agg(
            bit_or("present").alias("covered"),
            map_from_entries(
                collect_list(when(isnotnull("stusps"), struct("stusps", "sums")))
            ).alias("sums"),
        )
        .select("*", inline(states_literal))
        .withColumn("sums", try_element_at("sums", col("stusps")))
        .select(
            "dataset",
            "stusps",
            "year",
            "watersheds",
            coalesce("sums.reporting", lit(0)).alias("reporting_watersheds"),
            compute_share("reported_days").alias("reported_share"),
            compute_share("masked_days").alias("masked_share"),
        )
    )


def _weighted_days(scan: MatrixScan, weights: DataFrame) -> DataFrame:
    """Aggregate ``present`` months and ``sums`` per dataset, year and state. Unmatched rows get a null state."""
    sums = struct(
        count("reported").alias("reporting"),
        F.sum(col("weight") * days_in_month_set("reported")).alias("reported_days"),
        F.sum(col("weight") * days_in_month_set("masked")).alias("masked_days"),
    )
    watersheds = scan.cells.groupBy("dataset", "huc12", "year").agg(
        month_set().alias("present"),
        month_set("rate_mgd IS NOT NULL").alias("reported"),
    )
    months_without_cells = scan.lines_without_cells.groupBy("dataset", "year").agg(
        month_set().alias("present")
    )
    return (
        union_by_name(
            [
                watersheds.withColumn(
                    "masked", expr("present & ~coalesce(reported, 0)")
                ),
                months_without_cells,
            ]
        )
        .join(weights, "huc12", "left")
        .groupBy("dataset", "year", "stusps")
        .agg(bit_or("present").alias("present"), sums.alias("sums"))
    )


def state_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reported and masked shares for each state value to distinguish true zeros from missing data."""
    lines, huc_state = load_tables(spark, data_dir, "matrix_lines", "huc_state")
    return measure_coverage(scan_matrices(lines, REPORT_YEARS), huc_state)
