"""Model a power plant's water consumption as a share of its withdrawal.

The share depends on the cooling system: a cooling tower evaporates most of its water, while a once-through
system evaporates almost none. When the cooling type is unknown, plant size is used as a proxy, since
once-through plants withdraw far more than others.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    rint,
    try_element_at,
    when,
)

from aquatally.execution import nested_literal, collect_bounded
from aquatally.functions.numbers import has_data, or_zero
from aquatally.functions.periods import PLANT_YEARS, within
from aquatally.sources.tables import load_table

LAST_TRAINING_YEAR = 2017
# Bin width (0.5%) of the log-scale histogram used to approximate medians.
_BIN_WIDTH = 0.005


def fit_consumed_shares(training_df: DataFrame) -> dict[str, float]:
    """Return the median consumed share per segment: each cooling type, each size class, and all plants.

    The median is weighted by withdrawal, which minimizes the absolute error in mgd. The histogram is
    aggregated map-side, so a dominant cooling type does not cause skew.
    """
    segment_window = Window.partitionBy("segment")
    # A zero share has a null logarithm, and nulls sort first.
    share_bin = rint(log(col("cu_mgd") / col("wd_mgd")) / _BIN_WIDTH)
    medians = (
        training_df.filter("wd_mgd > 0")
        .withColumn("segment", explode(array(*_segment_columns())))
        .filter("segment IS NOT NULL")
        .groupBy("segment", share_bin.alias("bin"))
        .agg(F.sum("wd_mgd").alias("withdrawn"), F.sum("cu_mgd").alias("consumed"))
        .withColumn(
            "reached",
            F.sum("withdrawn").over(segment_window.orderBy("bin"))
            / F.sum("withdrawn").over(segment_window),
        )
        .filter("reached >= 0.5")
        .groupBy("segment")
        .agg(expr("min(consumed / withdrawn) AS share"))
    )
    return {segment: share for segment, share in collect_bounded(medians)}


def estimate_consumption(plants: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Add ``estimate_cu_mgd`` using each plant's most specific segment that has a fitted share."""
    share_lookup = nested_literal(shares, "map<string, double>")
    share = coalesce(
        *(try_element_at(share_lookup, segment) for segment in _segment_columns())
    )
    return plants.withColumn("estimate_cu_mgd", col("wd_mgd") * or_zero(share))


def _segment_columns() -> list[Column]:
    """Return a plant's segment key expressions, from most to least specific."""
    return [
        expr("'cooling:' || cooling_type"),
        expr("'size:' || floor(log2(wd_mgd))"),
        lit("all"),
    ]


def model_consumption(
    plants: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Train through ``last_training_year``, then predict for later years and rows with missing consumption.

    No-data and negative values are treated as missing. Rows with missing withdrawal are dropped.
    """
    cleaned_columns = {
        name: when(has_data(col(name)) & (col(name) >= 0), col(name))
        for name in ("cu_mgd", "wd_mgd")
    }
    valid_plants = (
        plants.filter(within("year", PLANT_YEARS))
        .withColumns(cleaned_columns)
        .filter("wd_mgd IS NOT NULL")
    )
    is_training_row = (col("year") <= last_training_year) & isnotnull("cu_mgd")
    shares = fit_consumed_shares(valid_plants.filter(is_training_row))
    return estimate_consumption(
        valid_plants.filter(~is_training_row), shares
    ).selectExpr("row_ord", "cu_mgd AS actual_cu_mgd", "estimate_cu_mgd")


def plant_consumption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model plant consumption from withdrawal and cooling type, and impute masked values."""
    return model_consumption(load_table(spark, data_dir, "plant_annual"))
