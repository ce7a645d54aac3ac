"""Helpers for building small test tables and comparing results."""

import csv
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from aquatally.functions.periods import REPORT_YEARS
from aquatally.sources.tables import SCHEMAS, TableSchema

NAN = float("nan")
INF = float("inf")
M3_PER_MGAL = 3785.41178

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DDL = {name: schema.ddl for name, schema in SCHEMAS.items()}
_DDL["huc_county"] += "".join(f", frac_area_{year} double" for year in REPORT_YEARS)


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as sf0.01."""
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}/",
            pytrace=False,
        )
    return str(Path(base_dir) / scale_factor)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is an input table name or a DDL string."""
    types = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in TableSchema(_DDL.get(schema, schema)).types.items()
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given input tables to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_reading_rows(readings: Iterable[Sequence]) -> list[tuple]:
    """Build huc_monthly rows from (dataset, huc12, year, month, rate), all with the same received timestamp."""
    return [
        (index, *reading, parse_utc("2021-01-01"))
        for index, reading in enumerate(readings)
    ]


def make_matrix_rows(file_name: str, dataset: str, text: str) -> list[tuple]:
    return [
        (file_name, dataset, line_no, line)
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]


def make_huc_county_row(
    huc12: str | None, geoid: str | None, name: str | None, fraction: float | None
) -> tuple:
    """Build a huc_county row with the same fraction for every report year."""
    return (huc12, geoid, name, *[fraction] * len(REPORT_YEARS))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows(
    df: DataFrame, columns: str, expected: Sequence[Sequence], rel: float = 1e-6
) -> None:
    """Assert that the columns match ``expected``, which must be sorted. Floats use relative tolerance ``rel``."""
    approx_rows = [
        tuple(pytest.approx(v, rel=rel) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert collect_sorted_rows(df, *columns.split()) == approx_rows


def read_csv_rows(directory: Path) -> list[list[str]]:
    """Read the rows of the only CSV file in a directory."""
    (path,) = directory.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_last_written_rows(
    spark: SparkSession, table_path: Path, columns: str
) -> list[tuple]:
    """Read the rows written by the latest update to a versioned table."""
    return collect_sorted_rows(
        spark.read.parquet(str(max(table_path.glob("data/write=*")))), *columns.split()
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the query result, in any order.

    Doubles are compared with a tolerance because summation order can differ.
    """
    assert_tables_equal(df.toArrow(), run_sql(query, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    if array_columns := [
        field.name for field in actual.schema if pa.types.is_list(field.type)
    ]:
        assert_tables_equal(
            actual.drop_columns(array_columns), expected.drop_columns(array_columns)
        )
        return assert_tables_equal(
            _explode_arrays(actual, array_columns),
            _explode_arrays(expected, array_columns),
        )
    types = {field.name: field.type for field in actual.schema}
    assert types == {field.name: field.type for field in expected.schema}
    assert actual.num_rows == expected.num_rows
    if map_columns := [name for name, dtype in types.items() if pa.types.is_map(dtype)]:
        return assert_tables_equal(
            _explode_map(actual, map_columns[0]), _explode_map(expected, map_columns[0])
        )
    sort_keys = [
        (name, "ascending")
        for name in sorted(types, key=lambda name: types[name] == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        assert actual[name].is_null() == expected[name].is_null(), name
        if types[name] == pa.float64():
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _explode_map(table: pa.Table, column: str) -> pa.Table:
    """Explode a map column into one row per entry."""
    rows = [
        {**row, column: key, f"{column}_value": value}
        for row in table.to_pylist()
        for key, value in row[column]
    ]
    return pa.Table.from_pylist(rows)


def _explode_arrays(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Explode array columns of equal length into one row per position."""
    rows = [
        {**row, **dict(zip(columns, items, strict=True)), "position": position}
        for row in table.to_pylist()
        for position, items in enumerate(
            zip(*(row[column] for column in columns), strict=True)
        )
    ]
    return pa.Table.from_pylist(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_writes(inspect: Callable[[str], object]) -> Iterator[None]:
    """Call ``inspect`` with the DataFrame's physical plan before each Parquet write inside the block."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        inspect(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


@contextmanager
def few_tasks(spark: SparkSession) -> Iterator[None]:
    """Fail if any stage inside the block has more than four tasks per core, assuming at least eight cores."""
    sc = spark.sparkContext

    def probe_stage_id() -> int:
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = probe_stage_id()
    yield
    stages = map(
        sc.statusTracker().getStageInfo, range(first_stage_id, probe_stage_id())
    )
    assert max(stage.numTasks for stage in stages if stage) <= 4 * max(
        sc.defaultParallelism, 8
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
