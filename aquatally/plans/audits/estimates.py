"""Audits of the estimates: missing values, gaps, outliers and discrepancies between sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from aquatally.functions.aggregates import total
from aquatally.functions.numbers import (
    NO_DATA_CODES,
    finite_or_null,
    mask_no_data,
    sorted_median,
)
from aquatally.functions.periods import (
    MONTHS,
    REPORT_YEARS,
    days_in_month,
    month_index,
    month_index_start,
)
from aquatally.operators.annualize import explode_months
from aquatally.operators.columns import compute_once
from aquatally.operators.reshape import means_by_slot, union_by_name
from aquatally.plans.readings import (
    SERIES_KEY,
    filter_by_datasets,
    get_readings_with_rate,
    get_valid_readings,
)
from aquatally.sources.matrices import scan_matrices
from aquatally.sources.tables import TableCatalog, Tables, load_table, load_tables

MEASURES = {
    "huc_monthly": ("rate_mgd",),
    "huc_volume": ("ps_cu_m3_mtot",),
    "wsa_monthly": ("ps_cu_m3_mtot",),
    "wsa_annual": ("pop", "est_per_capita"),
    "plant_annual": ("cu_mgd", "wd_mgd"),
}

# Sectors that report a total alongside groundwater and surface water, and the tolerances for reconciling it.
SECTORS_WITH_TOTALS = ("ir", "ps")
TOTAL_TOLERANCE_MGD = 0.0001
TOTAL_TOLERANCE_SHARE = 0.01

# Modified z-score parameters (Iglewicz and Hoaglin, 1993), and the minimum history and MAD required for scoring.
MAD_TO_SIGMA = 0.6745
OUTLIER_SCORE = 3.5
MIN_YEARS_FOR_OUTLIERS = 8
MIN_MAD_MGD = 1e-9
# Each group's aggregation buffer takes about 450 bytes, and in the worst case every reading is its own group.
READINGS_PER_TASK = 500_000


def profile_no_data(tables: Tables) -> DataFrame:
    """Count missing values, no-data codes, zeros and negatives per table, measure, dataset and year."""
    source_dfs = []
    for source, measures in MEASURES.items():
        keys = ["dataset", "year"] if source == "huc_monthly" else ["year"]
        unpivoted = tables[source].unpivot(keys, list(measures), "measure", "value")
        source_dfs.append(unpivoted.withColumn("source", lit(source)))
    value = finite_or_null(col("value"))
    valid_value = mask_no_data(col("value"))
    return (
        union_by_name(source_dfs)
        .groupBy("source", "measure", "dataset", "year")
        .agg(
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing"),
            *(
                count_if(value == code).alias(f"code_{code:.0f}")
                for code in NO_DATA_CODES
            ),
            count_if(value == 0).alias("zeros"),
            count_if(value < 0).alias("negatives"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
        )
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive months without data in each series, excluding leading and trailing gaps.

    ``masked_months`` counts gap months that have only no-data readings. Each window partition holds one
    series, with at most one row per month of the report years.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("index")
    series_years = (
        get_valid_readings(readings)
        .withColumn("rated", isnotnull("rate_mgd").cast("double"))
        .groupBy(*SERIES_KEY, "year")
        .agg(means_by_slot("month", MONTHS, "rated").alias("monthly"))
        .repartition(*SERIES_KEY)
    )
    month_idx = col("index")
    row_num = col("delivered")
    return (
        explode_months(series_years, "monthly", "rated_share")
        .withColumn("index", month_index(col("year"), col("month")))
        .withColumn("delivered", row_number().over(series_window))
        .filter("rated_share > 0")
        .select(
            *SERIES_KEY,
            month_index_start(lag(month_idx).over(series_window) + 1).alias(
                "gap_start"
            ),
            month_index_start(month_idx - 1).alias("gap_end"),
            (month_idx - lag(month_idx).over(series_window) - 1).alias("months"),
            (row_num - lag(row_num).over(series_window) - 1).alias("masked_months"),
        )
        .filter("months > 0")
    )


def find_outliers(
    readings: DataFrame,
    years: range = REPORT_YEARS,
    readings_per_task: int = READINGS_PER_TASK,
) -> DataFrame:
    """Find monthly rates that are outliers relative to the watershed's median for that calendar month.

    Scores are based on the median absolute deviation (MAD), which is robust to outliers.

    Readings are repartitioned before aggregation, with the partition count scaled to the row count. Otherwise,
    map-side aggregation would fill each scan task with a sparse buffer for every watershed and month it reads.
    """
    num_partitions = max(
        readings.sparkSession.sparkContext.defaultParallelism,
        readings.count() // readings_per_task + 1,
    )
    histories = (
        get_readings_with_rate(readings, years)
        .repartition(num_partitions, *SERIES_KEY, "month")
        .groupBy(*SERIES_KEY, "month")
        .agg(means_by_slot("year", years, "rate_mgd").alias("yearly"))
    )
    deviations = transform("rates", lambda rate: F.abs(rate - col("median_mgd")))
    valid_mad = when(col("mad_mgd") > MIN_MAD_MGD, col("mad_mgd"))
    return (
        compute_once(histories, {"rates": sort_array(array_compact("yearly"))})
        .filter(size("rates") >= MIN_YEARS_FOR_OUTLIERS)
        .withColumn("median_mgd", sorted_median(col("rates")))
        .withColumn("deviations", sort_array(deviations))
        .withColumn("mad_mgd", sorted_median(col("deviations")))
        .selectExpr("*", "posexplode_outer(yearly) AS (offset, rate_mgd)")
        .withColumn("year", col("offset") + years[0])
        .withColumn(
            "score", MAD_TO_SIGMA * (col("rate_mgd") - col("median_mgd")) / valid_mad
        )
        .filter(F.abs("score") > OUTLIER_SCORE)
        .select(
            *SERIES_KEY, "year", "month", "rate_mgd", "median_mgd", "mad_mgd", "score"
        )
    )


def reconcile_sources(readings: DataFrame) -> DataFrame:
    """Find watershed-months where total withdrawal differs from groundwater plus surface water, or any is missing."""
    suffixes = {"gw_mgd": "gw", "sw_mgd": "sw", "total_mgd": "tot"}
    datasets = [
        f"{sector}_wd_{suffix}"
        for sector in SECTORS_WITH_TOTALS
        for suffix in suffixes.values()
    ]
    means = (
        f"avg(rate_mgd) FILTER (WHERE endswith(dataset, '{suffix}')) AS {name}"
        for name, suffix in suffixes.items()
    )
    abs_diff = expr("abs(total_mgd - (gw_mgd + sw_mgd))")
    tolerance = TOTAL_TOLERANCE_MGD + TOTAL_TOLERANCE_SHARE * F.abs("total_mgd")
    return (
        get_readings_with_rate(filter_by_datasets(readings, *datasets))
        .groupBy(
            substring_index("dataset", "_", 1).alias("sector"), "huc12", "year", "month"
        )
        .agg(*map(expr, means))
        .withColumn(
            "finding",
            when(abs_diff.isNull(), "incomplete").when(
                abs_diff > tolerance, "mismatch"
            ),
        )
        .filter("finding IS NOT NULL")
        .select("sector", "huc12", "year", "month", "finding", *suffixes)
    )


def compare_with_published(readings: DataFrame, matrix_lines: DataFrame) -> DataFrame:
    """Count watershed-months in one or both sources per dataset and year, and compare rates where they overlap."""
    keys = [*SERIES_KEY, "year", "month"]
    published = scan_matrices(matrix_lines, REPORT_YEARS).cells.selectExpr(
        *keys, "rate_mgd AS published"
    )
    provisional = get_readings_with_rate(readings).selectExpr(
        *keys, "rate_mgd AS provisional"
    )
    return (
        union_by_name([published, provisional])
        .groupBy(*SERIES_KEY, "year")
        .agg(
            *(
                means_by_slot("month", MONTHS, source).alias(source)
                for source in ("published", "provisional")
            )
        )
        .selectExpr("dataset", "year", "inline(arrays_zip(published, provisional))")
        .filter("coalesce(published, provisional) IS NOT NULL")
        .groupBy("dataset", "year")
        .agg(
            expr("count(published, provisional) AS in_both"),
            expr("count_if(provisional IS NULL) AS published_only"),
            expr("count_if(published IS NULL) AS provisional_only"),
            expr(
                "avg(published) FILTER (WHERE provisional IS NOT NULL) AS published_mgd"
            ),
            expr(
                "avg(provisional) FILTER (WHERE published IS NOT NULL) AS provisional_mgd"
            ),
            expr("avg(abs(published - provisional)) AS mean_abs_gap_mgd"),
        )
    )


def measure_revisions(readings: DataFrame) -> DataFrame:
    """Compute national volume per dataset and year from each watershed-month's first and latest readings."""
    reading = struct("received_at", "reading_id", "rate_mgd")
    versions = {"first": F.min(reading), "current": F.max(reading)}
    return (
        get_valid_readings(readings)
        .groupBy(*SERIES_KEY, "year", "month")
        .agg(*(version.alias(name) for name, version in versions.items()))
        .withColumn("days", days_in_month())
        .groupBy("dataset", "year")
        .agg(
            expr("count(*) AS watershed_months"),
            expr("count_if(first.reading_id <> current.reading_id) AS revised_months"),
            expr(
                "count_if(first.rate_mgd IS NOT NULL AND current.rate_mgd IS NULL) AS withdrawn_months"
            ),
            *(
                total(expr(f"{name}.rate_mgd * days")).alias(f"{name}_mgal")
                for name in versions
            ),
        )
    )


def no_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values are removed by no-data masking for each measure and year."""
    return profile_no_data(TableCatalog(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each watershed's monthly series, which annual rates treat as zero use."""
    return find_gaps(load_table(spark, data_dir, "huc_monthly"))


def monthly_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly rates that are outliers for their watershed and calendar month."""
    return find_outliers(load_table(spark, data_dir, "huc_monthly"))


def source_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watershed-months whose reported total does not match groundwater plus surface water."""
    return reconcile_sources(load_table(spark, data_dir, "huc_monthly"))


def provisional_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the provisional monthly rates with the published matrices, cell by cell."""
    return compare_with_published(
        *load_tables(spark, data_dir, "huc_monthly", "matrix_lines")
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how revisions have changed each annual total since the readings were first received."""
    return measure_revisions(load_table(spark, data_dir, "huc_monthly"))
