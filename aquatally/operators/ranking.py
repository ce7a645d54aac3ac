"""Ranks and running totals within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id

from aquatally.execution import materialize
from aquatally.functions.numbers import or_zero


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark also applies the limit map-side, which avoids shuffling entire groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add the exact 1-based ``rank``, exclusive running total (``sum_before``) and ``group_sum`` per ``keys``.

    ``order_by`` must have no ties within a group. Rows are range-partitioned evenly, ranked within each
    partition, and offset by the counts and sums of the preceding partitions. The partitions are
    materialized first, because the sampled range boundaries would differ between evaluations.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            "_slice",
            coalesce(F.sum("_rows").over(preceding_partitions), lit(0)).alias(
                "_rows_before"
            ),
            or_zero(F.sum("_sum").over(preceding_partitions)).alias("_sum_before"),
            F.sum("_sum").over(group_window).alias("group_sum"),
        )
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumns(
            {
                "rank": col("_rows_before") + F.row_number().over(partition_window),
                "sum_before": col("_sum_before")
                + or_zero(F.sum(value_col).over(preceding_rows)),
            }
        )
        .drop("_slice", "_rows_before", "_sum_before")
    )
