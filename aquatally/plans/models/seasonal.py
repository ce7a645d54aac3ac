"""Seasonal model of monthly rates, used to impute masked months and to forecast.

Each rate is modeled as an annual level times a normal for the calendar month. Both are fitted to rates
clipped to a band around that month's median, which makes them robust to outliers and sign errors. Every
window is partitioned by series, so a partition has at most one row per report year.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from aquatally.functions.periods import MONTHS, REPORT_YEARS
from aquatally.operators.annualize import (
    month_set,
    count_non_null_months,
    sum_over_months,
)
from aquatally.operators.reshape import means_by_slot
from aquatally.plans.readings import (
    IRRIGATION_WITHDRAWAL,
    SERIES_KEY,
    filter_by_datasets,
    get_valid_readings,
    compute_watershed_volumes,
)
from aquatally.sources.tables import load_table

# Rates are clipped to [median / SPIKE_FACTOR, median * SPIKE_FACTOR], using their calendar month's median.
SPIKE_FACTOR = 2.0
# Exponential decay for the annual level: weights are multiplied by this factor for each year of lag.
LEVEL_DECAY = 0.5
# Hold out every eleventh month, so the holdout set cycles through all calendar months over the years.
HOLDOUT_INTERVAL = 11
FORECAST_YEAR = REPORT_YEARS[-1]
MIN_MONTHS_FOR_FORECAST = 24


def estimate_rates(years: DataFrame, trains: Callable[[Column], Column]) -> DataFrame:
    """Estimate rates for months outside the training set, given rows of (dataset, huc12, year, monthly).

    The model is fitted to the rates in ``monthly`` whose month number satisfies the ``trains`` predicate.
    Each remaining month gets a row with ``month``, ``actual_mgd``, a non-negative ``estimate_mgd`` and the
    series' ``known_months`` count. Calendar months with no training data in a series are interpolated.
    """
    training_rates = transform(
        "monthly", lambda rate, index: when(trains(index + 1), F.abs(rate))
    )
    normal_template = "try_divide(sum(held[{0}]) {over}, sum(if(held[{0}] IS NULL, NULL, level)) {over})"
    return (
        years.withColumn("known", training_rates)
        .withColumn("medians", _per_calendar_month("median(known[{0}]) {over}"))
        .withColumn("held", zip_with("known", "medians", _clip_to_median_band))
        .withColumns(
            {
                "level": _smoothed_level(),
                "known_months": F.sum(count_non_null_months("held")).over(
                    _series_window()
                ),
            }
        )
        .transform(_with_nearby_rates)
        .withColumn("normals", _per_calendar_month(normal_template))
        .selectExpr("*", "posexplode_outer(monthly) AS (offset, actual_mgd)")
        .filter("held[offset] IS NULL")
        .select(
            *years.columns,
            expr("offset + 1 AS month"),
            "actual_mgd",
            coalesce(expr("level * normals[offset]"), _interpolate_rate()).alias(
                "estimate_mgd"
            ),
            "known_months",
        )
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY)


def _per_calendar_month(template: str) -> Column:
    """Build an array by applying a SQL template to each month index, with ``{over}`` as the series window."""
    over_clause = f"OVER (PARTITION BY {', '.join(SERIES_KEY)})"
    return expr(
        f"array({', '.join(template.format(month - 1, over=over_clause) for month in MONTHS)})"
    )


def _clip_to_median_band(rate: Column, median: Column) -> Column:
    lower_bound = median / SPIKE_FACTOR
    upper_bound = median * SPIKE_FACTOR
    return (
        when(rate < lower_bound, lower_bound)
        .when(rate > upper_bound, upper_bound)
        .otherwise(rate)
    )


def _smoothed_level() -> Column:
    """Return the exponentially weighted ratio of clipped rates to their medians, up to and including this year."""
    weight = F.pow(lit(LEVEL_DECAY), REPORT_YEARS[-1] - col("year"))
    clipped_sum, median_sum = (
        F.sum(
            weight
            * sum_over_months(f"if(held[{{index}}] IS NULL, 0D, {name}[{{index}}])")
        )
        for name in ("held", "medians")
    )
    cumulative_window = _series_window().orderBy("year")
    return coalesce(
        try_divide(
            clipped_sum.over(cumulative_window), median_sum.over(cumulative_window)
        ),
        lit(1.0),
    )


def _with_nearby_rates(years: DataFrame) -> DataFrame:
    """Add ``nearby``: the year's clipped rates in time order, padded with the nearest earlier and later rates."""
    points_sql = "filter(transform(held, (rate, i) -> (year * 12 + i AS at, rate AS rate)), p -> p.rate IS NOT NULL)"
    ordered_window = _series_window().orderBy("year")
    prev_point = expr("lag(try_element_at(points, -1)) IGNORE NULLS").over(
        ordered_window
    )
    next_point = expr("lead(try_element_at(points, 1)) IGNORE NULLS").over(
        ordered_window
    )
    nearby_points = concat(array(prev_point), "points", array(next_point))
    return years.withColumn("points", expr(points_sql)).withColumn(
        "nearby", nearby_points
    )


def _interpolate_rate() -> Column:
    """Linearly interpolate between the previous and next clipped rates, or use one if the other is missing."""
    month_index = expr("year * 12 + offset")
    prev_point = try_element_at(
        F.filter("nearby", lambda point: point["at"] < month_index), lit(-1)
    )
    next_point = try_element_at(
        F.filter("nearby", lambda point: point["at"] > month_index), lit(1)
    )
    fraction = (month_index - prev_point["at"]) / (next_point["at"] - prev_point["at"])
    return coalesce(
        prev_point["rate"] + (next_point["rate"] - prev_point["rate"]) * fraction,
        prev_point["rate"],
        next_point["rate"],
    )


def impute_months(
    readings: DataFrame, hold_out_every: int = HOLDOUT_INTERVAL
) -> DataFrame:
    """Impute months reported without data, and estimate holdout months for model evaluation.

    ``actual_mgd`` is the observed rate of a holdout month and never leaks into an estimate.
    """
    series_years = (
        get_valid_readings(readings)
        .groupBy(*SERIES_KEY, "year")
        .agg(
            means_by_slot("month", MONTHS, "rate_mgd").alias("monthly"),
            month_set().alias("delivered"),
        )
    )
    return (
        estimate_rates(
            series_years,
            trains=lambda month: (12 * col("year") + month) % hold_out_every != 0,
        )
        .filter("bit_get(delivered, month - 1) = 1 AND known_months > 0")
        .select(*SERIES_KEY, "year", "month", "actual_mgd", "estimate_mgd")
    )


def forecast_months(readings: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Forecast all twelve months of ``year`` from earlier years only, and include actual rates where available."""
    series_years = (
        compute_watershed_volumes(readings, range(REPORT_YEARS.start, year + 1))
        .groupBy(*SERIES_KEY)
        .agg(expr("map_from_entries(collect_list(struct(year, monthly))) AS by_year"))
        # Add a forecast-year row even for series that ended earlier.
        .withColumn(
            "year", explode(expr(f"array_union(map_keys(by_year), array({year}))"))
        )
        .selectExpr(
            *SERIES_KEY,
            "year",
            f"coalesce(by_year[year], array_repeat(NULL, {len(MONTHS)})) AS monthly",
        )
    )
    return (
        estimate_rates(series_years, trains=lambda _: col("year") < year)
        .filter(f"year = {year} AND known_months >= {MIN_MONTHS_FOR_FORECAST}")
        .selectExpr(*SERIES_KEY, "month", "actual_mgd", "estimate_mgd AS forecast_mgd")
    )


def impute_masked_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute months that contain only no-data codes instead of treating them as zero usage."""
    return impute_months(load_table(spark, data_dir, "huc_monthly"))


def forecast_irrigation_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast of each watershed's monthly irrigation withdrawal on the last report year."""
    readings = filter_by_datasets(
        load_table(spark, data_dir, "huc_monthly"), IRRIGATION_WITHDRAWAL
    )
    return forecast_months(readings).drop("dataset")
