"""Seasonality, trends and concentration of water use by watershed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, expr

from aquatally.functions.numbers import sorted_median
from aquatally.functions.periods import MONTHS, days_in_year
from aquatally.operators.ranking import add_running_totals
from aquatally.plans.readings import SERIES_KEY, compute_watershed_volumes
from aquatally.sources.tables import load_table

SUMMER_MONTHS = (6, 7, 8)
MIN_YEARS_FOR_TREND = 5
# Smaller differences between annual rates are floating-point noise and are treated as zero.
MIN_CHANGE_MGD = 1e-9
CONCENTRATION_PERCENTS = (50, 90)
# Allows for rounding error when a running total lands exactly on a share threshold.
_SUM_TOLERANCE = 1e-12


def compute_monthly_normals(readings: DataFrame) -> DataFrame:
    """Compute ``normals`` (each calendar month's mean rate across years) for series that cover all twelve months.

    Also returns ``normals_sum`` (filtered to positive values), ``peak_mgd`` and ``peak_month`` (earliest on a tie).
    """
    indexes = range(len(MONTHS))
    return (
        compute_watershed_volumes(readings)
        .groupBy(*SERIES_KEY)
        .agg(
            expr(
                f"array({', '.join(f'avg(monthly[{index}])' for index in indexes)}) AS normals"
            )
        )
        .selectExpr(
            "*",
            f"{' + '.join(f'normals[{index}]' for index in indexes)} AS normals_sum",
            "array_max(normals) AS peak_mgd",
            "int(array_position(normals, array_max(normals))) AS peak_month",
        )
        .filter("normals_sum > 0")
    )


def summarize_seasonality(readings: DataFrame) -> DataFrame:
    """Compute the peak month, peak-to-mean ratio and summer share for each series."""
    summer_sum_sql = " + ".join(
        f"element_at(normals, {month})" for month in SUMMER_MONTHS
    )
    return compute_monthly_normals(readings).selectExpr(
        *SERIES_KEY,
        "peak_month",
        "peak_mgd",
        "peak_mgd / normals_sum * size(normals) AS peaking_factor",
        f"({summer_sum_sql}) / normals_sum AS summer_share",
        "size(filter(normals, normal -> normal > 0)) AS active_months",
    )


def estimate_trends(readings: DataFrame) -> DataFrame:
    """Compute the Mann-Kendall statistic and Theil-Sen slope (mgd per year) over each series' complete years.

    Both compare all pairs of years. A series has at most one rate per report year, so the pairwise differences
    are few enough to compute in an array without exploding them into rows.
    """
    slopes_sql = f"""sort_array(flatten(transform(years, (earlier, place) ->
        transform(slice(years, place + 2, size(years)), later ->
            if(abs(later.mgd - earlier.mgd) < {MIN_CHANGE_MGD}, 0D, later.mgd - earlier.mgd)
            / (later.year - earlier.year)))))"""
    return (
        compute_watershed_volumes(readings)
        .filter(col("months") == len(MONTHS))
        .withColumn("mgd", col("mgal") / days_in_year())
        .groupBy(*SERIES_KEY)
        .agg(
            expr("sort_array(collect_list(struct(year, mgd))) AS years"),
            expr("int(count(*)) AS complete_years"),
        )
        .filter(col("complete_years") >= MIN_YEARS_FOR_TREND)
        .withColumn("slopes", expr(slopes_sql))
        .select(
            *SERIES_KEY,
            "complete_years",
            expr(
                "aggregate(slopes, 0, (score, slope) -> score + int(signum(slope))) AS kendall_s"
            ),
            sorted_median(col("slopes")).alias("sen_slope"),
        )
    )


def measure_concentration(readings: DataFrame) -> DataFrame:
    """Compute the Gini index and the minimum number of watersheds to reach each share of use, per dataset and year.

    Only positive volumes are included. The index is computed from ranks to avoid pairwise comparisons.
    """
    group_cols = ["dataset", "year"]
    volumes = (
        compute_watershed_volumes(readings)
        .filter("mgal > 0")
        .select(*group_cols, "huc12", "mgal")
    )
    threshold_conditions = {
        f"watersheds_{percent}": col("sum_before")
        < col("group_sum") * (percent / 100 - _SUM_TOLERANCE)
        for percent in CONCENTRATION_PERCENTS
    }
    return (
        add_running_totals(volumes, group_cols, [desc("mgal"), asc("huc12")], "mgal")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("watersheds"),
            F.sum("mgal").alias("total_mgal"),
            *(
                count_if(condition).alias(name)
                for name, condition in threshold_conditions.items()
            ),
            expr(
                "(count(*) + 1 - 2 * sum(rank * mgal) / sum(mgal)) / count(*) AS gini"
            ),
        )
    )


def watershed_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each watershed's seasonal peak, which annual rates do not show."""
    return summarize_seasonality(load_table(spark, data_dir, "huc_monthly"))


def watershed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each watershed's long-term trend using statistics that are robust to outlier years."""
    return estimate_trends(load_table(spark, data_dir, "huc_monthly"))


def watershed_use_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated national water use is across watersheds, per dataset and year."""
    return measure_concentration(load_table(spark, data_dir, "huc_monthly"))
