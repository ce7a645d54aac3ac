"""Helpers for jobs that run multiple Spark actions."""

import itertools
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from aquatally.storage import new_temp_path, scratch_folder

# Row limit for results collected to the driver: lists of datasets, states or years, and model parameters.
MAX_FETCHED_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_PARALLEL_ACTIONS = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage. The result survives executor loss and has a known size, so Spark
    broadcasts it only if it really is small.
    """
    return _materialize_to_parquet(frame, new_temp_path(frame.sparkSession, "step"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    A table's shuffle files are removed as soon as it is written, so a multi-step job only needs enough local
    disk for its largest step.
    """
    table_ids = itertools.count()

    def store(frame: DataFrame) -> DataFrame:
        with _eager_shuffle_cleanup(frame.sparkSession):
            return _materialize_to_parquet(frame, f"{temp_dir}/{next(table_ids)}")

    with scratch_folder(spark, "steps") as temp_dir:
        yield store


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether a materialized table is small enough to broadcast. Its size is measured, not estimated."""
    rows_df = frame.select(struct("*").alias("row"))
    return (
        rows_df.agg(F.sum(_size_in_bytes(col("row"), frame.schema))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Larger tables use a shuffle join."""
    return broadcast(frame) if fits_broadcast(frame) else frame


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it when the context exits."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def collect_bounded(frame: DataFrame, limit: int = MAX_FETCHED_ROWS) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of {', '.join(frame.columns)}")
    return rows


def distinct_values(frame: DataFrame, column: str) -> list[Any]:
    """Return the sorted, distinct non-null values of a low-cardinality column, such as dataset name or year."""
    return sorted(
        value
        for (value,) in collect_bounded(frame.select(column).distinct())
        if value is not None
    )


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Embed nested lists or dicts, such as model parameters, in the query plan as a single constant.

    Unlike a tree of literals, this avoids a JVM call per element, and the generated code stays the same when
    only the values change. Map keys become strings.
    """
    return from_json(lit(json.dumps(value)), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame embedded in the query plan. Unlike ``createDataFrame``, it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(records, ArrayType(row_type)))
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, unless the session already configures it.

    Spark otherwise keeps shuffle files until their plan is garbage-collected.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Return a value's size in Spark's row format: an 8-byte word plus any variable-length data."""
    word_size = lit(8).cast("bigint")
    match data_type:
        case StructType():
            return sum(
                (
                    _size_in_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                word_size,
            )
        case ArrayType():
            return coalesce(
                aggregate(
                    value,
                    word_size,
                    lambda acc, x: acc + _size_in_bytes(x, data_type.elementType),
                ),
                word_size,
            )
        case StringType() | BinaryType():
            return coalesce(word_size + octet_length(value), word_size)
    return word_size
