"""Crosswalk audits: invalid fractions, unmatched units and weight drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from aquatally.functions.aggregates import total
from aquatally.functions.numbers import finite_or_null
from aquatally.functions.periods import REPORT_YEARS
from aquatally.functions.text import pad_code, watershed_code
from aquatally.operators.apportion import unpivot_weights
from aquatally.operators.reshape import union_by_name
from aquatally.plans.crosswalks import irrigation_weights
from aquatally.plans.readings import IRRIGATION_DATASETS, filter_by_datasets
from aquatally.sources.tables import TableCatalog, Tables, load_table, load_tables

# Accepted range for the sum of a unit's fractions, allowing for rounding error.
FRACTION_SUM_RANGE = (0.999, 1.001)
# Weight changes below this threshold are treated as floating-point noise.
MIN_WEIGHT_SHIFT = 1e-9


def audit_fractions(
    huc_state: DataFrame,
    wsa_county: DataFrame,
    huc_county: DataFrame,
    years: range = REPORT_YEARS,
) -> DataFrame:
    """Flag units whose fraction sum is too low (under) or too high (over), or with a missing fraction (incomplete).

    Rows with a null region are included. The year is 0 for the two static crosswalks.
    """

    def summarize(
        name: str, crosswalk: DataFrame, unit_col: str, fraction_col: str
    ) -> DataFrame:
        fraction = finite_or_null(col(fraction_col))
        return (
            crosswalk.filter(isnotnull(unit_col))
            .groupBy(
                lit(name).alias("crosswalk"),
                col(unit_col).alias("unit"),
                lit(0).alias("year"),
            )
            .agg(
                count("*").alias("pieces"),
                count_if(fraction.isNull()).alias("missing"),
                total(fraction).alias("fraction_sum"),
            )
        )

    yearly_stats = unpivot_weights(
        irrigation_weights(huc_county, ["huc12"], years), ["huc12"]
    ).selectExpr(
        "'huc_county' AS crosswalk",
        "huc12 AS unit",
        "year",
        "pieces",
        "masked AS missing",
        "weight AS fraction_sum",
    )
    static_stats = [
        summarize("huc_state", huc_state, "huc12", "frac2"),
        summarize("wsa_county", wsa_county, "wsa_agidf", "fraction"),
    ]
    min_sum, max_sum = FRACTION_SUM_RANGE
    status = (
        when(col("fraction_sum") < min_sum, "under")
        .when(col("fraction_sum") > max_sum, "over")
        .when(col("missing") > 0, "incomplete")
    )
    return (
        union_by_name([*static_stats, yearly_stats])
        .withColumn("status", status)
        .filter("status IS NOT NULL")
    )


def find_unmatched_units(tables: Tables) -> DataFrame:
    """Find units present on only one side of each source-to-crosswalk join used by the reports."""
    huc12 = col("huc12")
    area_id = col("wsa_agidf")
    crosswalk_keys = {
        "huc_state": huc12,
        "huc_county": pad_code(huc12),
        "wsa_county": area_id,
    }
    join_specs = [
        ("huc_monthly", "huc_state", tables["huc_monthly"], huc12),
        ("huc_volume", "huc_state", tables["huc_volume"], watershed_code(huc12)),
        (
            "huc_monthly",
            "huc_county",
            filter_by_datasets(tables["huc_monthly"], *IRRIGATION_DATASETS),
            huc12,
        ),
        ("wsa_annual", "wsa_county", tables["wsa_annual"], col("sys_id")),
        ("wsa_monthly", "wsa_county", tables["wsa_monthly"], area_id),
    ]

    def select_join_keys(
        source: str, crosswalk: str, df: DataFrame, join_key: Column, is_data: bool
    ) -> DataFrame:
        return df.select(join_key.alias("unit")).selectExpr(
            f"'{source}' AS source",
            f"'{crosswalk}' AS crosswalk",
            "unit",
            f"{is_data} AS is_data",
        )

    key_dfs = []
    for source, crosswalk, source_df, join_key in join_specs:
        key_dfs.append(
            select_join_keys(source, crosswalk, source_df, join_key, is_data=True)
        )
        key_dfs.append(
            select_join_keys(
                source,
                crosswalk,
                tables[crosswalk],
                crosswalk_keys[crosswalk],
                is_data=False,
            )
        )
    return (
        union_by_name(key_dfs)
        .groupBy("source", "crosswalk", "unit")
        .agg(count("*").alias("row_count"), count_if("is_data").alias("data_rows"))
        .filter("unit IS NOT NULL AND data_rows IN (0, row_count)")
        .withColumn("side", expr("if(data_rows > 0, 'data_only', 'crosswalk_only')"))
        .select("source", "crosswalk", "unit", "side", "row_count")
    )


def measure_year_drift(huc_county: DataFrame, years: range = REPORT_YEARS) -> DataFrame:
    """Compute each watershed's year-over-year county weight drift, with its current and previous top county.

    ``shift`` is half the sum of absolute weight changes: 0.2 when a fifth of the area moves to another county.
    """

    def get_top_county(weight_col: str) -> Column:
        return expr(
            f"min_by(county_geoid, struct(-{weight_col}, county_geoid)) FILTER (WHERE {weight_col} > 0)"
        )

    shift = F.sum(F.abs(col("weight") - col("previous"))) / 2
    return (
        irrigation_weights(huc_county, years=years)
        # Repartition by watershed before exploding the years, so only a twentieth as many rows are shuffled.
        .repartition("huc12")
        .withColumn("year", explode(expr(f"sequence({years[1]}, {years[-1]})")))
        .selectExpr(
            "huc12",
            "county_geoid",
            "year",
            "weights[year] AS weight",
            "weights[year - 1] AS previous",
        )
        .groupBy("huc12", "year")
        .agg(
            when(shift < MIN_WEIGHT_SHIFT, 0.0).otherwise(shift).alias("shift"),
            get_top_county("weight").alias("main_county"),
            get_top_county("previous").alias("previous_main_county"),
        )
    )


def crosswalk_fraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units in any of the three crosswalks whose fractions are missing or do not sum to 1."""
    return audit_fractions(
        *load_tables(spark, data_dir, "huc_state", "wsa_county", "huc_county")
    )


def crosswalk_unmatched_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List watersheds and service areas dropped by the joins, and crosswalk units without data."""
    return find_unmatched_units(TableCatalog(spark, data_dir))


def crosswalk_year_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each watershed's county irrigation weights."""
    return measure_year_drift(load_table(spark, data_dir, "huc_county"))
