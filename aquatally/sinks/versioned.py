"""A versioned Parquet table with atomic partition-level updates and snapshot reads."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit
from pyspark.sql.types import IntegralType

from aquatally.execution import cached, distinct_values, collect_bounded
from aquatally.storage import exists, list_names, read_marker, write_marker

# Partition names, such as "2020/ir_cu/7". A year on its own selects all of that year's partitions.
PartitionKeys = Sequence[str | int]


def get_partition_years(partitions: PartitionKeys) -> list[int]:
    """Return the sorted, distinct years of the given partitions."""
    return sorted({_parse_partition_year(partition) for partition in partitions})


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: str = ""
    folders: dict[str, str] = field(default_factory=dict)
    touched: list[str] = field(default_factory=list)
    batch_id: int | None = None


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table, logically partitioned by its year column and the SQL expressions in ``split_by``.

    An update writes the affected partitions to a new directory under ``data/``, then adds a marker to
    ``commits/`` that maps every partition to its current directory. Readers see the previous version until
    that marker exists, so an interrupted update is safe to retry.

    Partitions from the same year and update share files, sorted by partition. Large loads therefore produce few
    files, and Parquet statistics still let later reads skip the partitions they do not need.
    """

    spark: SparkSession
    path: str
    schema: str
    split_by: Sequence[str] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table for reading, using the schema from its latest commit."""
        if not (schema := cls(spark, path, "")._latest_commit().schema):
            raise FileNotFoundError(f"Nothing has been committed to {path}")
        return cls(spark, path, schema)

    def read(self, partitions: PartitionKeys | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or all by default. Later updates do not change the result."""
        folders = self._latest_commit().folders
        if not (
            folders := (
                folders
                if partitions is None
                else _filter_partitions(folders, partitions)
            )
        ):
            return self._no_rows
        # An older directory may also contain stale rows from a partition that has since been rewritten.
        is_current = _is_in(
            "write || _part",
            (
                _parse_write_id(folder) + partition
                for partition, folder in folders.items()
            ),
        )
        predicate = (
            is_current if partitions is None else _is_in("_part", folders) & is_current
        )
        return (
            self._scan(folders.values()).filter(predicate).select(self._no_rows.columns)
        )

    def replace(
        self, df: DataFrame, partitions: PartitionKeys, batch_id: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``. A listed partition with no rows in ``df`` becomes empty."""
        previous_commit = self._latest_commit()
        version = previous_commit.version + 1
        write_dir = f"write={version:08d}-{uuid.uuid4().hex}"
        sorted_df = self._with_part(df).sortWithinPartitions("year", "_part")
        sorted_df.write.partitionBy("year").parquet(f"{self._data}/{write_dir}")
        replaced = _filter_partitions(previous_commit.folders, partitions)
        folders = {
            partition: folder
            for partition, folder in previous_commit.folders.items()
            if partition not in replaced
        }
        folders |= {
            partition: f"{write_dir}/year={_parse_partition_year(partition)}"
            for partition in self._parts_in(write_dir)
        }
        commit = _Commit(
            version,
            self.schema,
            folders,
            [str(partition) for partition in partitions],
            batch_id,
        )
        write_marker(self.spark, self._marker(version), asdict(commit))

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[str]:
        """Merge ``changes`` with their partitions' existing rows using ``combine``; return those partitions.

        If ``combine`` is additive, pass a ``batch_id`` so that a replayed micro-batch is skipped.
        """
        if (
            batch_id is not None
            and (latest_commit := self._latest_commit()).batch_id == batch_id
        ):
            return latest_commit.touched
        if partitions := self._parts_of(changes):
            unioned_df = self.read(partitions).unionByName(
                changes, allowMissingColumns=True
            )
            self.replace(combine(unioned_df), partitions, batch_id)
        return partitions

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> list[str]:
        """Upsert ``changes``, which must be unique on ``keys``, and return the affected partitions.

        A change that does not satisfy ``keep`` deletes its key. Key matching is null-safe.
        """

        def apply_changes(df: DataFrame) -> DataFrame:
            counted_df = df.withColumn(
                "_versions", count("*").over(Window.partitionBy(*keys))
            )
            latest_df = counted_df.filter("_changed OR _versions = 1").drop(
                "_changed", "_versions"
            )
            return latest_df if keep is None else latest_df.filter(keep)

        # The union rebinds a stateful stream's micro-batch to the table's session, where AQE is enabled.
        with cached(
            self._no_rows.unionByName(changes).withColumn("_changed", lit(True))
        ) as flagged_changes:
            return self.merge(flagged_changes, apply_changes)

    def superseded_folders(self) -> list[str]:
        """List the directories that the current version does not reference, for a retention job to remove.

        Nothing is deleted here, because a reader of an older version may still be running.
        """
        commit = self._latest_commit()
        next_write_prefix = f"write={commit.version + 1:08d}"
        active_folders = set(commit.folders.values())
        return [
            f"{self._data}/{write_dir}/{year_dir}"
            for write_dir in list_names(self.spark, self._data)
            for year_dir in list_names(self.spark, f"{self._data}/{write_dir}")
            if write_dir < next_write_prefix
            and f"{write_dir}/{year_dir}" not in active_folders
        ]

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet()

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_part", _partition_name(df, ["year", *self.split_by]))

    def _parts_of(self, df: DataFrame) -> list[str]:
        """Return the sorted partition names in ``df``, deduplicating first to avoid building a name per row."""
        partition_exprs = (
            f"{expr} AS level_{level}"
            for level, expr in enumerate(("year", *self.split_by))
        )
        keys_df = df.selectExpr(*partition_exprs).distinct()
        return sorted(
            {
                partition
                for (partition,) in collect_bounded(
                    keys_df.select(_partition_name(keys_df, keys_df.columns))
                )
            }
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _part string, write string"
        ).option("basePath", self._data)
        return reader.parquet(*sorted({f"{self._data}/{folder}" for folder in folders}))

    def _parts_in(self, write_dir: str) -> list[str]:
        years = [
            name.removeprefix("year=")
            for name in list_names(self.spark, f"{self._data}/{write_dir}")
        ]
        return (
            distinct_values(self._scan([write_dir]), "_part")
            if years and self.split_by
            else years
        )

    def _marker(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"

    def _latest_commit(self) -> _Commit:
        """Find the latest commit by exponential search, since a stream writes too many markers to list per batch."""

        def is_uncommitted(version: int) -> bool:
            return not exists(self.spark, self._marker(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
        return (
            _Commit(**read_marker(self.spark, self._marker(latest_version)))
            if latest_version
            else _Commit()
        )


def _parse_partition_year(partition: str | int) -> int:
    return int(str(partition).partition("/")[0])


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix("write=")


def _partition_name(df: DataFrame, exprs: Sequence[str]) -> Column:
    """Build a URL-encoded partition name from SQL expressions over ``df``. Integers need no encoding."""
    encoded_exprs = (
        (
            f"string({expr})"
            if isinstance(column.dataType, IntegralType)
            else f"url_encode(string({expr}))"
        )
        for expr, column in zip(exprs, df.selectExpr(*exprs).schema, strict=True)
    )
    return concat_ws(
        "/", *(F.expr(f"coalesce({encoded}, '%')") for encoded in encoded_exprs)
    )


def _filter_partitions(
    folders: dict[str, str], partitions: PartitionKeys
) -> dict[str, str]:
    requested = set(map(str, partitions))
    return {
        partition: folder
        for partition, folder in folders.items()
        if partition in requested or str(_parse_partition_year(partition)) in requested
    }


def _is_in(expr: str, names: Iterable[str]) -> Column:
    """Build an IN predicate as SQL, so any number of names takes one JVM call. Encoded names contain no quotes."""
    return F.expr(f"{expr} IN ({', '.join(map(repr, names))})")
