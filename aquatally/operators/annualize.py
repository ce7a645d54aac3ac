"""Convert monthly rates to annual rates.

An annual rate is a volume divided by a day count. Days are counted for the whole source, never per unit: a
month missing for one unit counts as zero use, while a month missing from the whole source is excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    min_by,
    posexplode_outer,
)

from aquatally.functions.aggregates import total
from aquatally.functions.periods import MONTHS, days_in_month
from aquatally.functions.units import rate_to_volume
from aquatally.operators.reshape import means_by_slot

# Days per month as SQL expressions; only February depends on the row's year.
_MONTH_DAYS = (
    31,
    "day(last_day(make_date(year, 2, 1)))",
    31,
    30,
    31,
    30,
    31,
    31,
    30,
    31,
    30,
    31,
)


def compute_annual_volumes(
    readings: DataFrame, keys: Sequence[str], rate_col: str
) -> DataFrame:
    """Average duplicate monthly readings, then sum the monthly volumes per ``keys`` and year.

    Returns ``monthly`` (the twelve mean rates, null for missing months), ``months`` (the non-null
    count) and ``mgal`` (the total volume, 0 if all months are missing).
    """
    annual = readings.groupBy(*keys, "year").agg(
        means_by_slot("month", MONTHS, rate_col).alias("monthly")
    )
    return annual.withColumns(
        {"months": count_non_null_months("monthly"), "mgal": year_volume("monthly")}
    )


def count_non_null_months(monthly_col: str) -> Column:
    """Count the non-null values in a twelve-month array column."""
    return sum_over_months(f"int({monthly_col}[{{index}}] IS NOT NULL)")


def reported_days(monthly_col: str) -> Column:
    """Sum the days of the non-null months in a twelve-month array column, using the row's year."""
    return sum_over_months(f"int({monthly_col}[{{index}}] IS NOT NULL) * {{days}}")


def year_volume(monthly_col: str) -> Column:
    """Compute the volume for the row's year from an array of twelve monthly rates, treating nulls as 0."""
    return sum_over_months(f"coalesce({monthly_col}[{{index}}], 0D) * {{days}}")


def explode_months(df: DataFrame, monthly_col: str, value_col: str) -> DataFrame:
    """Explode a twelve-month array column into (month, ``value_col``) rows, dropping nulls."""
    exploded = df.select(
        "*", posexplode_outer(monthly_col).alias("month", value_col)
    ).drop(monthly_col)
    return exploded.filter(isnotnull(value_col)).withColumn("month", col("month") + 1)


def month_set(condition: str | None = None) -> Column:
    """Aggregate the months present into a bitmask. Bitmasks can be merged with ``bit_or``.

    If a SQL ``condition`` is given, only matching rows are included, and the result is null if none match.
    """
    return expr(
        "bit_or(shiftleft(1, month - 1))"
        + (f" FILTER (WHERE {condition})" if condition else "")
    )


def days_in_month_set(bitmask_col: str) -> Column:
    """Sum the days of the months in a ``month_set`` bitmask, using the row's year."""
    return sum_over_months(f"int(bit_get({bitmask_col}, {{index}})) * {{days}}")


def build_coverage_calendar(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``covered_days`` (days in months with any row) and ``first_month_days`` per ``keys`` and year."""
    coverage = readings.groupBy(*keys, "year").agg(
        month_set().alias("seen"), F.min("month").alias("first_month")
    )
    return coverage.select(
        *keys,
        "year",
        days_in_month_set("seen").alias("covered_days"),
        days_in_month("year", "first_month").alias("first_month_days"),
    )


def join_calendar(
    annual: DataFrame, readings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join annual rows to the ``build_coverage_calendar`` output for validated readings.

    Without ``keys`` the calendar has one row per year in the validated range and is always broadcast. With ``keys``
    it is broadcast only if Spark measures it as small enough.
    """
    calendar = build_coverage_calendar(readings, keys)
    return annual.join(calendar if keys else broadcast(calendar), [*keys, "year"])


def compute_column_volumes(
    cells: DataFrame, keys: Sequence[str], rate_col: str, order_col: str
) -> DataFrame:
    """Compute annual volumes for each matrix column, identified by ``keys``, from cells with their month's ``days``.

    Returns ``mgal``, ``covered_days`` and ``first_month_days``, where the first month has the lowest
    ``order_col``. Every column has a cell in every matrix row, so the matrix's calendar can be derived
    from that column alone. Duplicate rows count toward both the volume and the days.
    """
    days = col("days")
    return cells.groupBy(*keys, "year").agg(
        total(rate_to_volume(col(rate_col), days)).alias("mgal"),
        F.sum(days).alias("covered_days"),
        min_by(days, order_col).alias("first_month_days"),
    )


def day_weighted_rate() -> Column:
    """Return the mean daily rate over the covered days."""
    return col("mgal") / col("covered_days")


def first_month_rate() -> Column:
    """Apply the original county formula, which assumes a year is twelve times as long as its first month.

    A year starting in January therefore has 372 days, which understates the rate by almost 2%.
    """
    return col("mgal") / len(MONTHS) / col("first_month_days")


def sum_over_months(template: str) -> Column:
    """Sum a SQL template over each month's 0-based ``{index}`` and ``{days}``; unrolled, as lambdas lack codegen."""
    return expr(
        " + ".join(
            template.format(index=index, days=days)
            for index, days in enumerate(_MONTH_DAYS)
        )
    )
