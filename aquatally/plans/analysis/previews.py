"""Fast approximations with known error: quantiles, distinct counts and sampled totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from aquatally.functions.aggregates import total
from aquatally.operators.annualize import compute_annual_volumes
from aquatally.plans.crosswalks import compute_state_weights
from aquatally.plans.readings import (
    SERIES_KEY,
    get_readings_with_rate,
    validate_readings,
)
from aquatally.sinks.files import store_table, write_table
from aquatally.sources.tables import load_table, load_tables
from aquatally.storage import new_temp_path

PERCENTILES = (50, 90, 99)
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1_000
ALL_YEARS = 0
# HyperLogLog with 2 ** 14 registers: at most about 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
SAMPLE_ONE_IN = 10
SAMPLE_SEED = 0


def estimate_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate percentiles of the raw positive rates per dataset and year, with an all-years rollup as year 0."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    return (
        _filter_positive_readings(readings)
        .withColumn("year", explode(array("year", lit(ALL_YEARS))))
        .groupBy("dataset", "year")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("rate_mgd", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {
                f"p{percent}": get("quantiles", index)
                for index, percent in enumerate(PERCENTILES)
            }
        )
        .drop("quantiles")
    )


def sketch_active_watersheds(readings: DataFrame, huc_state: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of watersheds with a positive rate, per dataset, state and year."""
    return (
        _filter_positive_readings(readings)
        .select(*SERIES_KEY, "year")
        .distinct()
        .join(compute_state_weights(huc_state), "huc12")
        .groupBy("dataset", "stusps", "year")
        .agg(hll_sketch_agg(xxhash64("huc12"), SKETCH_PRECISION).alias("sketch"))
    )


def count_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct watershed counts per dataset, state and year; a null state or year marks a rollup row."""
    dataset = col("dataset")
    state = col("stusps")
    year = col("year")
    grouping_sets = [
        [dataset, state, year],
        [dataset, state],
        [dataset, year],
        [dataset],
    ]
    return sketches.groupingSets(grouping_sets, dataset, state, year).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("watersheds")
    )


def in_sample(
    huc12: Column, num_buckets: int = SAMPLE_ONE_IN, seed: int = SAMPLE_SEED
) -> Column:
    """Return whether a watershed is sampled. Hashing its code makes the sample deterministic across runs."""
    return pmod(xxhash64(huc12, lit(seed)), num_buckets) == 0


def estimate_from_sample(
    readings: DataFrame, num_buckets: int = SAMPLE_ONE_IN, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Compute the Horvitz-Thompson estimate of national volume and its standard error, per dataset and year.

    Unsampled watersheds get a null code and are combined map-side. This keeps a row for every
    dataset and year while shuffling only the sample.
    """
    huc12 = col("huc12")
    sample = get_readings_with_rate(readings).withColumn(
        "huc12", when(in_sample(huc12, num_buckets, seed), huc12)
    )
    mgal = when(huc12.isNotNull(), col("mgal"))
    return (
        compute_annual_volumes(sample, SERIES_KEY, "rate_mgd")
        .groupBy("dataset", "year")
        .agg(
            count(huc12).alias("sampled"),
            (num_buckets * total(mgal)).alias("estimate_mgal"),
            sqrt(num_buckets * (num_buckets - 1) * total(mgal * mgal)).alias(
                "standard_error"
            ),
        )
    )


def _filter_positive_readings(readings: DataFrame) -> DataFrame:
    return get_readings_with_rate(readings).filter("rate_mgd > 0")


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of raw rates, for choosing map class breaks and plausibility thresholds."""
    return estimate_quantiles(load_table(spark, data_dir, "huc_monthly"))


def approx_active_watersheds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches of the watersheds that use water, and estimate their count by state, by year and overall."""
    output_dir = output_dir or new_temp_path(spark, "previews")
    sketches = sketch_active_watersheds(
        *load_tables(spark, data_dir, "huc_monthly", "huc_state")
    )
    return count_from_sketches(store_table(sketches, f"{output_dir}/sketches"))


def sampled_national_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate national annual volumes from a deterministic 10% sample of watersheds, and write the sampled codes."""
    output_dir = output_dir or new_temp_path(spark, "previews")
    readings = load_table(spark, data_dir, "huc_monthly")
    sampled_watersheds = (
        validate_readings(readings)
        .kept.filter(in_sample(col("huc12")))
        .select("huc12")
        .distinct()
    )
    write_table(sampled_watersheds, f"{output_dir}/sampled_watersheds")
    return estimate_from_sample(readings)
