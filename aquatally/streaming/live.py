"""Read a folder as a file stream and write streams to versioned tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from aquatally.sinks.versioned import VersionedTable
from aquatally.sources.tables import SCHEMAS

# Split a large backlog into micro-batches so an interruption loses little work.
FILES_PER_BATCH = 1_000
# By default Spark ignores files over a week older than the newest it has seen. Moved files keep their
# modification time, so a backfill would be silently skipped.
_UNLIMITED_FILE_AGE = "365000d"
# Hash bucket for tables with one row per watershed and year, so a late reading rewrites only a small part of its year.
WATERSHED_BUCKET = "pmod(hash(huc12), 64)"


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Build a reader that processes each file in a folder exactly once, regardless of its age on arrival."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using an input table's declared schema."""
    return build_file_stream_reader(
        spark, SCHEMAS[table_name].ddl, files_per_batch
    ).parquet(folder)


@dataclass(frozen=True)
class StreamingTable:
    """A target table, its change stream, and the function that applies each micro-batch.

    Progress is checkpointed in the table's folder. Spark replays an unfinished batch on restart, so
    ``apply`` must be idempotent.
    """

    table: VersionedTable
    changes: DataFrame
    apply: Callable[[DataFrame, int], object]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that updates the table every ``interval`` until stopped."""
        return self._run(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self._run(availableNow=True).awaitTermination()
        return self.table.read()

    def _run(self, **trigger_options: str | bool) -> StreamingQuery:
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger_options)
        )
        return writer.start(checkpointLocation=f"{self.table.path}/checkpoint")
