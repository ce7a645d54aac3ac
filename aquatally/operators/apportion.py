"""Apportion values from source units to regions using a crosswalk of fractions.

Crosswalks are pre-aggregated to one row per unit and region before the join, and callers pre-aggregate
their values to one row per unit and period. Heavily duplicated join keys on either side are therefore
reduced map-side and cannot cause a many-to-many row explosion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode_outer, expr, transform

from aquatally.functions.aggregates import total
from aquatally.functions.numbers import finite_or_null, mask_no_data
from aquatally.operators.columns import conform_schema, require_columns
from aquatally.operators.reshape import year_labels


def compute_fixed_weights(
    crosswalk: DataFrame, keys: Sequence[str], fraction_col: str
) -> DataFrame:
    """Compute the row count (``pieces``) and sum of finite fractions (``weight``) per non-null ``keys``.

    Weights are not normalized, so a unit's total is not preserved if its fractions do not sum to 1.
    """
    return (
        require_columns(crosswalk, [*keys, fraction_col], "The crosswalk")
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("pieces"),
            total(finite_or_null(col(fraction_col))).alias("weight"),
        )
    )


def compute_yearly_weights(
    crosswalk: DataFrame, keys: Sequence[str], template: str, years: Sequence[int]
) -> DataFrame:
    """Like ``compute_fixed_weights``, but for a crosswalk with one fraction column per year.

    Returns ``pieces`` and two maps keyed by year: ``weights``, which treats no-data codes as 0, and ``masked``,
    the number of rows with a missing fraction. Using maps keeps the table at one row per key for the join.
    """
    fraction_cols = list(year_labels(template, years).values())
    typed = conform_schema(
        crosswalk, dict.fromkeys(fraction_cols, "double"), "The crosswalk"
    )

    def build_year_map(agg_template: str) -> Column:
        entries = (
            f"{year}, {agg_template.format(index)}" for index, year in enumerate(years)
        )
        return expr(f"map({', '.join(entries)})")

    return (
        typed.dropna(subset=list(keys))
        .select(
            *keys, transform(array(*fraction_cols), mask_no_data).alias("fractions")
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("pieces"),
            build_year_map("coalesce(sum(fractions[{}]), 0D)").alias("weights"),
            build_year_map("count(*) - count(fractions[{}])").alias("masked"),
        )
    )


def unpivot_weights(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot ``compute_yearly_weights`` output to long format: ``keys``, year, pieces, masked and weight."""
    exploded = weights.select("*", explode_outer("weights").alias("year", "weight"))
    return exploded.select(
        *keys, "year", "pieces", expr("masked[year] AS masked"), "weight"
    )


def join_by_year(
    annual: DataFrame, weights: DataFrame, unit_col: str, how: str = "inner"
) -> DataFrame:
    """Join annual values to ``compute_yearly_weights`` output by unit and look up ``weight`` for each row's year."""
    joined = annual.join(weights, unit_col, how)
    return joined.withColumn("weight", expr("weights[year]")).drop("weights", "masked")


def apportion(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Sum ``value_col`` times ``weight`` per group for rows already joined to their weights; 0 if all are null."""
    return df.groupBy(*group_cols).agg(
        total(col(value_col) * col("weight")).alias(value_col)
    )


def sum_by_region(
    df: DataFrame, region_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Sum ``value_cols`` per region and year, dropping rows with a null key; 0 if all values are null."""
    keys = [*region_cols, "year"]
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*(total(name).alias(name) for name in value_cols))
    )
