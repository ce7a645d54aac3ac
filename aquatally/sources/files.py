"""Read files into DataFrames, with one row per file or per line."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    instr,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)

from aquatally.execution import Store, broadcast_if_small, materialize
from aquatally.operators.reshape import union_by_name
from aquatally.session import copy_session
from aquatally.storage import exists, resolve_absolute_path, list_names

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_FILE_OPEN_COST = "64k"
_LISTING_TASKS_PER_CORE = 2


def create_small_file_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned to list and read many small files per task.

    By default Spark lists each path in a separate task and assumes a 4 MB open cost per file, so the
    task count scales with the number of files rather than their size. ``spark`` is not modified.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
    }
    return copy_session(spark, settings)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame from another session to ``spark``, preserving its input file partitioning."""
    return union_by_name([spark.range(0).select().limit(0), df])


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files matching a glob pattern as (file_path, content), with paths relative to ``folder``."""
    depth = pattern.count("/") + 1
    files = bind_to_session(
        spark,
        create_small_file_session(spark).read.load(f"{folder}/{pattern}", "binaryFile"),
    )
    return files.select(
        substring_index("path", "/", -depth).alias("file_path"), "content"
    )


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory tree as (file_path, content). If ``path`` does not exist, treat it as a glob.

    A .shp path also loads its sidecar files. Spark does not list empty files, so they are treated as missing.
    """
    pattern = escape_glob(path) if exists(spark, path) else path
    if pattern.endswith(".shp"):
        pattern = f"{pattern.removesuffix('.shp')}.{{shp,dbf,prj,cpg}}"
    files = bind_to_session(
        spark,
        create_small_file_session(spark).read.load(
            pattern, "binaryFile", recursiveFileLookup=True
        ),
    )
    return files.selectExpr("path AS file_path", "content")


def read_lines(
    spark: SparkSession,
    folder: str,
    partition_cols: Sequence[str],
    include_paths: Sequence[str] | None = None,
    store: Store = materialize,
) -> DataFrame:
    """Read the text files in a directory as (file_name, ``partition_cols``, 1-based line_no, line).

    ``partition_cols`` names the ``key=value`` directory levels. If ``include_paths`` is given, only those files or
    subdirectories are listed and read. file_name is the path relative to the innermost partition directory.
    """
    if include_paths == [] or not list_names(spark, folder):
        key_schema = "".join(
            f"{name} string, " for name in ("file_name", *partition_cols)
        )
        return spark.createDataFrame([], f"{key_schema}line_no bigint, line string")
    schema = ", ".join(f"`{name}` string" for name in ("value", *partition_cols))
    reader = (
        create_small_file_session(spark).read.schema(schema).option("basePath", folder)
    )
    lines = bind_to_session(
        spark, read_text(reader, [folder] if include_paths is None else include_paths)
    )
    file_name = regexp_extract("file_path", f".*/{partition_cols[-1]}=[^/]*/(.*)", 1)
    keyed_lines = lines.withColumn("file_name", file_name).fillna(
        "", list(partition_cols)
    )
    return number_lines(keyed_lines, ["file_name", *partition_cols], store)


def read_named_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory tree with ``read_text``, adding a file_name relative to the directory."""
    path_prefix = lit(f"{resolve_absolute_path(spark, path)}/")
    file_path = col("file_path")
    prefix_pos = instr("file_path", path_prefix)
    relative_path = when(
        prefix_pos > 0, substr(file_path, prefix_pos + length(path_prefix))
    )
    lines = read_text(spark.read.option("recursiveFileLookup", True), [path])
    return lines.withColumn(
        "file_name", coalesce(relative_path, substring_index(file_path, "/", -1))
    )


def read_text(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Read each line under ``paths`` with its file_path, ``split`` offset and ``serial`` ID within that split."""
    return with_sequence_id(
        with_split_metadata(
            reader.text([escape_glob(path) for path in paths], lineSep="\n")
        )
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a batch or streaming text source with its file_path and ``split`` start offset."""
    # Spark returns a URI-encoded path, where a plus sign is literal and must not be decoded as a space.
    uri = col("_metadata.file_path")
    decoded_path = url_decode(replace(uri, lit("+"), lit("%2B")))
    return text_df.select(
        when(uri.contains("%"), decoded_path).otherwise(uri).alias("file_path"),
        *text_df.columns[1:],
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def with_sequence_id(lines: DataFrame) -> DataFrame:
    """Add a ``serial`` ID, consecutive within each split, to the output of ``with_split_metadata``."""
    return lines.withColumn("serial", monotonically_increasing_id())


def number_lines(
    text_df: DataFrame, file_keys: Sequence[str], store: Store = materialize
) -> DataFrame:
    """Convert ``read_text`` output to (``file_keys``, 1-based line_no, line), where ``file_keys`` identify a file.

    Large files remain split across tasks, and each split's line numbers are offset by the line counts of the
    preceding splits. The text is read once and materialized to shared storage, because two scans would produce
    different splits if executors were added or removed in between.
    """
    lines = store(text_df.select(*file_keys, "split", "serial", "line"))
    split_window = Window.partitionBy(*file_keys).orderBy("split")
    line_offsets = store(
        lines.groupBy(*file_keys, "split")
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .withColumn("lines_before", F.sum("lines").over(split_window) - col("lines"))
        .select(*file_keys, "split", expr("lines_before - first_serial + 1 AS shift"))
    )
    line_no = expr("serial + shift AS line_no")
    return lines.join(broadcast_if_small(line_offsets), [*file_keys, "split"]).select(
        *file_keys, line_no, "line"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path)


def decode_text(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its decoded UTF-8 ``text``, stripping the byte order mark and trailing newline.

    Invalid UTF-8 bytes become the replacement character, so one bad byte does not fail a load.
    """
    text = ltrim(make_valid_utf8(col("content").cast("string")), lit(_BYTE_ORDER_MARK))
    return files.withColumn(
        "text", regexp_replace(text, r"\r(?=\n)|\r?\n?\z", "")
    ).drop("content")


def split_lines(text_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``line``, with a 1-based ``line_no``."""
    other_cols = [name for name in text_df.columns if name != "text"]
    lines = text_df.select(
        *other_cols, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", col("line_no").cast("bigint") + 1)
