"""Reconcile county irrigation with state totals using iterative proportional fitting (IPF).

Each iteration scales the allocations of every state-year to the state target, then rescales those of every
watershed-year to the watershed volume. After any number of iterations, an allocation equals its initial
value times a single state-year factor, normalized within its watershed, so only the small factor table
needs updating. Iterations read only watersheds that cross a state border, because a single-state watershed
always contributes its full volume to that state.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, when

from aquatally.execution import cached, nested_literal, collect_bounded, materialize
from aquatally.functions.aggregates import total
from aquatally.functions.numbers import finite_or_null
from aquatally.functions.periods import REPORT_YEARS
from aquatally.operators.apportion import apportion, join_by_year
from aquatally.operators.columns import conform_schema
from aquatally.operators.reshape import year_labels
from aquatally.plans.crosswalks import (
    FRACTION_COLUMN_TEMPLATE,
    irrigation_weights,
    compute_state_weights,
)
from aquatally.plans.readings import (
    IRRIGATION_WITHDRAWAL,
    filter_by_datasets,
    compute_watershed_volumes,
)
from aquatally.sources.tables import load_tables

BALANCING_ITERATIONS = 20

StateYearValues = dict[tuple[str, int], float]


def balance_allocation(
    readings: DataFrame,
    huc_county: DataFrame,
    huc_state: DataFrame,
    counties: DataFrame,
    iterations: int = BALANCING_ITERATIONS,
) -> DataFrame:
    """Balance irrigation withdrawal allocations and return (county_geoid, year, start_mgal, balanced_mgal)."""
    if iterations < 1:
        raise ValueError("Balancing needs at least one pass")
    watershed_window = Window.partitionBy("huc12", "year")
    is_multi_state = F.min("stusps").over(watershed_window) != F.max("stusps").over(
        watershed_window
    )
    single_state_mgal = when(
        ~is_multi_state,
        col("mgal") * col("start") / F.sum("start").over(watershed_window),
    )
    allocations = materialize(
        _compute_initial_allocations(readings, huc_county, counties).withColumn(
            "inland", single_state_mgal
        )
    )
    return (
        _with_factors(allocations, _fit_factors(allocations, huc_state, iterations))
        .withColumn("scaled", expr(f"start * {_state_factor_sql('stusps')}"))
        .withColumn(
            "balanced",
            col("mgal") * col("scaled") / F.sum("scaled").over(watershed_window),
        )
        .groupBy("county_geoid", "year")
        .agg(
            F.sum("start").alias("start_mgal"), F.sum("balanced").alias("balanced_mgal")
        )
    )


def _compute_initial_allocations(
    readings: DataFrame, huc_county: DataFrame, counties: DataFrame
) -> DataFrame:
    """Allocate each positive watershed-year volume to known counties, keeping only positive allocations."""
    fraction_columns = list(
        year_labels(FRACTION_COLUMN_TEMPLATE, REPORT_YEARS).values()
    )
    clipped_fractions = conform_schema(
        huc_county, dict.fromkeys(fraction_columns, "double"), "The crosswalk"
    ).selectExpr(
        "huc12",
        "county_geoid",
        *(f"greatest({column}, 0D) AS {column}" for column in fraction_columns),
    )
    weights = irrigation_weights(clipped_fractions).join(
        counties.select("county_geoid", "stusps"), "county_geoid"
    )
    volumes = compute_watershed_volumes(
        filter_by_datasets(readings, IRRIGATION_WITHDRAWAL)
    ).filter("mgal > 0")
    return (
        join_by_year(volumes, weights, "huc12")
        .selectExpr(
            "huc12", "year", "county_geoid", "stusps", "mgal", "mgal * weight AS start"
        )
        .filter("start > 0")
    )


def _compute_state_targets(allocations: DataFrame, huc_state: DataFrame) -> DataFrame:
    """Return each state-year's ``target``, initial total (``start``) and fixed single-state volume (``inland``)."""
    volumes = allocations.selectExpr("huc12", "year", "mgal AS target").distinct()
    volumes_with_weights = volumes.join(
        compute_state_weights(huc_state.filter(finite_or_null(col("frac2")) > 0)),
        "huc12",
    )
    state_totals = allocations.groupBy("stusps", "year").agg(
        F.sum("start").alias("start"), total("inland").alias("inland")
    )
    return state_totals.join(
        apportion(volumes_with_weights, ["stusps", "year"], "target"),
        ["stusps", "year"],
    )


def _fit_factors(
    allocations: DataFrame, huc_state: DataFrame, iterations: int
) -> StateYearValues:
    state_targets = {
        (row.stusps, row.year): row
        for row in collect_bounded(_compute_state_targets(allocations, huc_state))
    }
    factors = {key: state.target / state.start for key, state in state_targets.items()}
    border_watersheds = (
        allocations.filter("inland IS NULL").groupBy("huc12", "year", "mgal")
        # The list is bounded: a watershed has at most one allocation per county.
        .agg(collect_list(struct("stusps", "start")).alias("pieces"))
    )
    with cached(materialize(border_watersheds)) as watersheds:
        for _ in range(iterations - 1):
            border_totals = _sum_border_allocations(watersheds, factors)
            for key, state in state_targets.items():
                factors[key] *= state.target / (
                    state.inland + border_totals.get(key, 0.0)
                )
    return factors


def _sum_border_allocations(
    watersheds: DataFrame, factors: StateYearValues
) -> StateYearValues:
    """Sum the allocations from multi-state watersheds by state and year, using the given scaling factors."""
    state_totals = (
        _with_factors(watersheds, factors)
        .withColumn(
            "scaled",
            expr(
                f"transform(pieces, piece -> piece.start * {_state_factor_sql('piece.stusps')})"
            ),
        )
        .withColumn(
            "scale",
            expr("mgal / aggregate(scaled, 0D, (so_far, value) -> so_far + value)"),
        )
        .selectExpr(
            "year",
            "scale",
            "inline(arrays_zip(pieces.stusps, scaled)) AS (stusps, value)",
        )
        .groupBy("stusps", "year")
        .agg(expr("sum(value * scale)"))
    )
    return {(state, year): mgal for state, year, mgal in collect_bounded(state_totals)}


def _with_factors(df: DataFrame, factors: StateYearValues) -> DataFrame:
    factors_by_state: dict[str, dict[int, float]] = {}
    for (state, year), factor in factors.items():
        factors_by_state.setdefault(state, {})[year] = factor
    return df.withColumn(
        "factors", nested_literal(factors_by_state, "map<string, map<string, double>>")
    )


def _state_factor_sql(state_expr: str) -> str:
    """Return SQL that looks up a state's factor for the row's year, defaulting to 1 if it has no target."""
    return f"coalesce(factors[{state_expr}][string(year)], 1D)"


def balance_irrigation_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust county irrigation volumes towards the state totals while preserving each watershed's total."""
    return balance_allocation(
        *load_tables(
            spark, data_dir, "huc_monthly", "huc_county", "huc_state", "counties"
        )
    )
