"""Reshape between long and wide formats. Data stays in long format until it is pivoted for a report."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    left,
    length,
    map_from_entries,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from aquatally.execution import nested_literal, collect_bounded
from aquatally.functions.numbers import or_zero

TILE_DIGITS = 4


def year_labels(template: str, years: Iterable[int]) -> dict[int, str]:
    """Map each year to its column name using a template such as ``"wdmgd{}"``."""
    return {year: template.format(year) for year in years}


def pivot_years(
    df: DataFrame,
    keys: Sequence[str],
    templates: Mapping[str, str],
    years: Sequence[int],
) -> DataFrame:
    """Pivot a DataFrame with one row per ``keys`` and year into one column per measure and year.

    ``templates`` maps each measure to its column name template. Columns are ordered by measure, then year.
    Missing years are null, and a duplicate year for a key fails the job. All measures are pivoted in a
    single aggregation.
    """

    def build_pivot_sql(measure: str, year: int) -> str:
        year_filter = f"FILTER (WHERE year = {year})"
        error_sql = f"raise_error('A key has several rows for {year}')"
        return f"if(count(*) {year_filter} > 1, {error_sql}, max(`{measure}`) {year_filter})"

    agg_exprs = [
        expr(f"{build_pivot_sql(measure, year)} AS `{label}`")
        for measure, template in templates.items()
        for year, label in year_labels(template, years).items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def means_by_slot(slot_col: str, slots: Iterable[int], value_col: str) -> Column:
    """Aggregate into an array with the mean of ``value_col`` for each of ``slots``, null for empty slots.

    Storing a year's months, or a month's years, in one row averages duplicates and collects the series in
    a single shuffle. The row size stays fixed regardless of how many duplicates a key has.
    """
    return aggregate_by_slot(f"avg(`{value_col}`)", slot_col, slots)


def sums_by_slot(slot_col: str, slots: Iterable[int], value_col: str) -> Column:
    """Like ``means_by_slot``, but sum duplicates instead of averaging them."""
    return aggregate_by_slot(f"sum(`{value_col}`)", slot_col, slots)


def aggregate_by_slot(agg_sql: str, slot_col: str, slots: Iterable[int]) -> Column:
    """Build an array with one SQL aggregate result per slot, each filtered to that slot's rows."""
    agg_exprs = (f"{agg_sql} FILTER (WHERE `{slot_col}` = {slot})" for slot in slots)
    return expr(f"array({', '.join(agg_exprs)})")


def pivot_units_mean(
    df: DataFrame, period_cols: Sequence[str], unit_col: str, value_col: str
) -> DataFrame:
    """Pivot long-format rows into a period-by-unit matrix of any width, averaging duplicates.

    Returns tiles of (``period_cols``, block, means), where ``means`` maps each unit code, in ascending order, to its
    mean. A block groups codes that differ only in their last four digits, so a tile has at most 10,000 cells.
    Units with no rows in a period are omitted from the map, and units with only nulls map to null.
    """
    cells = (
        df.filter(isnotnull(unit_col))
        .groupBy(*period_cols, unit_col)
        .agg(avg(value_col).alias(value_col))
    )
    block = left(col(unit_col), length(unit_col) - TILE_DIGITS).alias("block")
    means = map_from_entries(sort_array(collect_list(struct(unit_col, value_col))))
    return cells.groupBy(*period_cols, block).agg(means.alias("means"))


def build_dense_tiles(
    df: DataFrame, periods: Sequence[str], unit: str, value_col: str, prefix_len: int
) -> DataFrame:
    """Build a dense period-by-unit matrix from a materialized table with one row per ``periods`` and unit.

    Returns (``periods``, tile, units, values) for every period and tile. A tile groups units whose codes share their
    first ``prefix_len`` characters. ``units`` is sorted ascending and identical across periods, and ``values`` holds
    the matching cells, null where missing. The number of periods must be small; the number of units is unbounded.
    """
    calendar = df.select(*periods).distinct()
    all_periods = nested_literal(
        [period.asDict() for period in collect_bounded(calendar)],
        ArrayType(calendar.schema),
    )
    grid = df.select(unit).distinct().select(unit, inline(all_periods))
    return (
        union_by_name([df, grid])
        .withColumn("tile", substring(unit, 1, prefix_len))
        # Repartition up front so both aggregations share one shuffle.
        .repartition(*periods, "tile")
        .groupBy(*periods, "tile", unit)
        .agg(F.max(value_col).alias(value_col))
        .groupBy(*periods, "tile")
        .agg(sort_array(collect_list(struct(unit, value_col))).alias("row"))
        .select(
            *periods,
            "tile",
            col("row")[unit].alias("units"),
            col("row")[value_col].alias("values"),
        )
    )


def fill_zeros(
    totals: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    keys: Sequence,
    value_col: str,
) -> DataFrame:
    """Return a row per group for each of a short list of ``keys``, filling missing values with 0.

    ``totals`` must have at most one row per group and listed key. A row with a null key contributes no value
    and only ensures that its group appears in the output.
    """
    entry = when(isnotnull(key_col), struct(key_col, value_col))
    return (
        totals.groupBy(*group_cols)
        .agg(map_from_entries(collect_list(entry)).alias("by_key"))
        .withColumn(
            key_col,
            explode(
                nested_literal(list(keys), ArrayType(totals.schema[key_col].dataType))
            ),
        )
        .select(
            *group_cols,
            key_col,
            or_zero(try_element_at("by_key", col(key_col))).alias(value_col),
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces a chain of full outer joins with a single shuffle.
    """
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    )
