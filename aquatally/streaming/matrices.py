"""Stream incoming CSV matrices into a long-format table and national monthly totals.

Output layout::

    matrix_cells/batch=N/dataset=NAME/   cells parsed from the batch's files
    quarantine/matrix_lines/batch=N/     the batch's rejected files and lines
    national_months/                     national monthly totals

Replays are idempotent: a batch overwrites its own two folders and the totals skip it, so each file is counted once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    instr,
    regexp_extract,
    substr,
    substring_index,
)

from aquatally.execution import working_tables
from aquatally.functions.aggregates import total
from aquatally.functions.periods import REPORT_YEARS
from aquatally.operators.reshape import union_by_name
from aquatally.session import copy_session
from aquatally.sinks.files import (
    unescape_partition_value,
    store_by_dataset,
    store_with_quarantine,
)
from aquatally.sinks.versioned import VersionedTable
from aquatally.sources.files import (
    bind_to_session,
    with_split_metadata,
    number_lines,
    create_small_file_session,
    with_sequence_id,
)
from aquatally.sources.matrices import FILE_KEY, MatrixScan, read_headers
from aquatally.streaming.live import StreamingTable, build_file_stream_reader

# Use large batches: most matrices are only a few kilobytes, and each batch has seconds of fixed overhead.
MATRICES_PER_BATCH = 25_000

# One open writer per dataset avoids sorting cells. A task falls back to sorting only above this many datasets.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_MONTH_KEY = ("dataset", "year", "month")
_SUM_COLUMNS = ("files", "cells", "filled_cells", "total_mgd")


def stream_matrix_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    files_per_batch: int = MATRICES_PER_BATCH,
) -> StreamingTable:
    """Ingest CSV files under ``folder/dataset=NAME/`` recursively. Files must be complete before being moved there.

    A file never spans batches. Small files share a task, and large files are split across tasks. The query runs
    in a separate session from ``create_small_file_session``, so it does not appear in ``spark.streams``.
    """
    reader = build_file_stream_reader(
        create_small_file_session(spark), "value string", files_per_batch
    )
    stream_df = with_split_metadata(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )
    writer_session = copy_session(spark, _CONCURRENT_WRITER_CONFIG)
    totals_table = VersionedTable(
        spark,
        f"{output_dir}/national_months",
        "dataset string, year int, month int, files bigint, cells bigint, filled_cells bigint, total_mgd double",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(spark) as materialize:
            lines_df = number_lines(
                _parse_dataset_paths(
                    with_sequence_id(bind_to_session(spark, batch_df))
                ),
                FILE_KEY,
                materialize,
            )
            scan = MatrixScan(
                lines_df, materialize(read_headers(lines_df)), REPORT_YEARS
            )
            unpivoted_df = bind_to_session(writer_session, scan.cells.drop("days"))
            write_cells = partial(
                store_by_dataset,
                unpivoted_df,
                f"{output_dir}/matrix_cells/batch={batch_id}",
            )
            quarantine_path = f"{output_dir}/quarantine/matrix_lines/batch={batch_id}"
            cells_df = bind_to_session(
                spark,
                store_with_quarantine(write_cells, scan.rejected, quarantine_path),
            )
            totals_table.merge(
                materialize(
                    _sum_by_month(
                        _aggregate_by_file_month(
                            union_by_name([cells_df, scan.lines_without_cells])
                        )
                    )
                ),
                _sum_by_month,
                batch_id,
            )

    return StreamingTable(totals_table, stream_df, process_batch)


def _parse_dataset_paths(lines_df: DataFrame) -> DataFrame:
    """Filter to files under a dataset partition, adding dataset and the partition-relative path as file_name."""
    dataset_path = col("place")
    matched_df = lines_df.withColumn(
        "place", regexp_extract("file_path", ".*/dataset=([^/]*/.*)", 1)
    ).filter(dataset_path != "")
    return matched_df.withColumns(
        {
            "file_name": substr(dataset_path, instr(dataset_path, "/") + 1),
            "dataset": unescape_partition_value(substring_index(dataset_path, "/", 1)),
        }
    )


def _aggregate_by_file_month(cells_df: DataFrame) -> DataFrame:
    """Aggregate cell counts and the total rate per file and month."""
    return cells_df.groupBy("file_name", *_MONTH_KEY).agg(
        expr("1L AS files"),
        count("huc12").alias("cells"),
        count("rate_mgd").alias("filled_cells"),
        total("rate_mgd").alias("total_mgd"),
    )


def _sum_by_month(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*_MONTH_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
