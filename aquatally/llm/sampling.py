"""Bounded stratified sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    col,
    collect_list,
    greatest,
    lit,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from aquatally.execution import Store, nested_literal, collect_bounded

MAX_LABELS = 500


def sample_per_label(
    examples: DataFrame, label_col: str, text_col: str, sample_size: int, store: Store
) -> DataFrame:
    """Return up to ``sample_size`` distinct texts per label, choosing those with the smallest hashes.

    The sample is independent of partitioning and duplicates. An approximate distinct count sets a hash threshold
    that prefilters the shuffle input to about twice the sample size, regardless of table size.
    """
    normalized_hash = shiftrightunsigned(xxhash64(text_col), 11) / 2.0**53

    def filter_by_hash(df: DataFrame, threshold: Column) -> DataFrame:
        thresholds = dict(
            collect_bounded(df.groupBy(label_col).agg(threshold), MAX_LABELS)
        )
        return df.filter(
            normalized_hash
            <= nested_literal(thresholds, "map<string, double>")[col(label_col)]
        )

    oversample_fraction = (2 * sample_size + 100) / greatest(
        approx_count_distinct(text_col), lit(1)
    )
    candidates = store(
        filter_by_hash(
            examples.select(label_col, text_col), oversample_fraction
        ).distinct()
    )
    return filter_by_hash(
        candidates,
        array_max(F.slice(sort_array(collect_list(normalized_hash)), 1, sample_size)),
    )
