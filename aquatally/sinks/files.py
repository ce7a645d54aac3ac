"""Readers and writers for Parquet tables and CSV files.

Every write goes through Spark's output committer, so a lost executor leaves no partial file behind.
"""

from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from aquatally.execution import run_concurrently
from aquatally.storage import exists, list_names

# Standard CSV: embedded quotes are doubled, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Disable quoting and use a delimiter that never appears in the data.
_RAW_CSV_OPTIONS = {**_CSV_OPTIONS, "quote": "", "escape": "", "sep": "\x1f"}
# Distinguishes an empty field (null) from a quoted empty string when a file is read back.
_NULL_SENTINEL = "\0"

# The printable characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_CHARS = frozenset("\"#%'*/:=?[\\]^{")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Write a Parquet table, overwriting any existing one.

    ``keep_others`` enables dynamic partition overwrite, which preserves partitions with no rows in ``frame``.
    """
    _build_overwrite_writer(frame, path, partition_by, keep_others).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the types and column order of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def store_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that downstream actions do not recompute it."""
    write_table(frame, path)
    return read_table(frame.sparkSession, path, frame.schema)


def store_by_dataset(frame: DataFrame, path: str) -> DataFrame:
    """Like ``store_table``, but partitioned by dataset."""
    write_table(frame, path, ["dataset"])
    # Spark reads an empty-string partition value back as null.
    return read_table(frame.sparkSession, path, frame.schema).fillna("", ["dataset"])


def write_rejected(
    rejected: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write rejected rows, rebalancing to avoid small files because each scan task yields only a few rows.

    Partitions without rejected rows are left unchanged.
    """
    write_table(
        rejected.hint("rebalance", *partition_by), path, partition_by, keep_others=True
    )


def store_with_quarantine(
    store_valid: Callable[[], DataFrame], rejected: DataFrame, quarantine_path: str
) -> DataFrame:
    """Store valid rows with ``store_valid`` while concurrently writing rejected rows to ``quarantine_path``."""
    stored_df, _ = run_concurrently(
        rejected.sparkSession,
        [store_valid, partial(write_rejected, rejected, quarantine_path)],
    )
    return stored_df


def write_csv(
    frame: DataFrame,
    path: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write a report as one sorted CSV file, or one per partition, with a header and nulls as empty fields.

    Each file is written by a single task, so this is meant for small tables with one row per region.
    Partitions with no rows in ``frame`` are left unchanged.
    """
    repartitioned_df = (
        frame.repartition(*partition_by) if partition_by else frame.repartition(1)
    )
    sorted_df = repartitioned_df.sortWithinPartitions(
        *partition_by, *map(asc_nulls_last, order_by)
    )
    _build_overwrite_writer(sorted_df, path, partition_by, keep_others=True).options(
        **_CSV_OPTIONS
    ).csv(path, header=True)


def write_csv_lines(lines: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a single column of preformatted CSV lines to .csv files, overwriting existing output."""
    _build_overwrite_writer(lines, path, partition_by, keep_others=False).options(
        **_RAW_CSV_OPTIONS
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    header: bool = True,
) -> DataFrame:
    """Read the output of ``write_csv``. If ``header`` is false, each file's first line is treated as data."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, header=header, multiLine=True, nullValue=_NULL_SENTINEL)


def dataset_partition_path(path: str, dataset: str) -> str:
    """Return Spark's partition directory for ``dataset`` in a table partitioned by dataset."""
    escaped = "".join(
        (
            f"%{ord(c):02X}"
            if c in _PARTITION_ESCAPE_CHARS or (c.isascii() and not c.isprintable())
            else c
        )
        for c in dataset
    )
    return f"{path}/dataset={escaped or _DEFAULT_PARTITION_NAME}"


def parse_dataset_partition(dir_name: str) -> str:
    """The dataset that a folder such as ``dataset=ir_cu`` holds."""
    value = dir_name.removeprefix("dataset=")
    return "" if value == _DEFAULT_PARTITION_NAME else unquote(value)


def unescape_partition_value(escaped: Column) -> Column:
    """Decode a column of escaped partition values in the same way as ``parse_dataset_partition``."""
    url_encoded = replace(
        regexp_replace(escaped, "%(?![0-9A-Fa-f]{2})", "%25"), lit("+"), lit("%2B")
    )
    return (
        when(escaped == _DEFAULT_PARTITION_NAME, "")
        .when(escaped.contains("%"), url_decode(url_encoded))
        .otherwise(escaped)
    )


def _build_overwrite_writer(
    frame: DataFrame, path: str, partition_by: Sequence[str], keep_others: bool
) -> DataFrameWriter:
    """Build an overwrite-mode writer. Raise FileExistsError if ``path`` is non-empty and not previous output."""
    spark = frame.sparkSession
    if not exists(spark, f"{path}/_SUCCESS"):
        output_prefixes = ("part-", *(f"{column}=" for column in partition_by))
        if unexpected_names := [
            name
            for name in list_names(spark, path)
            if not name.startswith(output_prefixes)
        ]:
            raise FileExistsError(
                f"{path} is not earlier output: it holds {unexpected_names[0]}"
            )
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = frame.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    return writer.partitionBy(*partition_by) if partition_by else writer
