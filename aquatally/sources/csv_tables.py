"""Read a table from CSV files of any size, each with a header and one record per line.

Spark's CSV reader pads short lines, truncates long ones and expects identical headers. This module reads the files
as text, still split across tasks, so that each is parsed with its own header and malformed lines are rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    min_by,
    rtrim,
    size,
    split,
    transform,
    when,
)

from aquatally.execution import literal_dataframe, collect_bounded
from aquatally.functions.text import (
    count_character,
    header_name,
    split_csv,
    unquote_csv,
)
from aquatally.operators.columns import SchemaError, compute_once
from aquatally.operators.screening import RowValidator
from aquatally.sources.files import number_lines, read_text
from aquatally.sources.records import RecordScan

# row_ord packs the line index into this many low bits and the file index into the high bits.
_LINE_BITS = 40


def scan_csv_table(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str],
    add_row_ord: bool = False,
) -> RecordScan:
    """Read a CSV file or directory into string columns with normalized names. Empty fields become null.

    Column order may differ between files, and a column missing from a file is null in its rows. Raises SchemaError
    if a header is missing any of ``required_cols`` or has duplicate names. Lines with an unclosed quote or a field
    count that differs from their header are rejected as (file_name, line, reason). Empty lines and repeated headers
    are skipped. With ``add_row_ord``, a table without a row_ord column gets one, ordered by path and line.
    """
    raw_lines = read_text(spark.read.option("recursiveFileLookup", True), [path])
    raw_lines = raw_lines.withColumn("line", rtrim(make_valid_utf8("line"), lit("\r")))
    headers = _read_headers(raw_lines)
    for file_path, _, names in headers:
        _check_header(file_path, names, required_cols)
    columns = list(
        dict.fromkeys(
            [
                *(name for header in headers for name in header.names if name),
                *required_cols,
            ]
        )
    )
    layouts = literal_dataframe(
        spark,
        (
            (
                file_path,
                file_index,
                line,
                len(names),
                [names.index(name) if name in names else None for name in columns],
            )
            for file_index, (file_path, line, names) in enumerate(headers)
        ),
        "file_path string, place bigint, header string, width int, positions array<int>",
    )
    output_cols = [
        expr(f"nullif(get(fields, positions[{index}]), '')").alias(name)
        for index, name in enumerate(columns)
    ]
    if add_row_ord and "row_ord" not in columns:
        raw_lines = number_lines(raw_lines, ["file_path"])
        output_cols.append(
            expr(f"shiftleft(place, {_LINE_BITS}) + line_no - 2 AS row_ord")
        )

    # Safe to broadcast: there is one layout per file, and the file count was checked when collecting the headers.
    data_lines = raw_lines.join(broadcast(layouts), "file_path").filter(
        "line <> '' AND line <> header"
    )
    validator = RowValidator(
        compute_once(data_lines, {"fields": _fields(col("line"))}),
        {
            "open_quote": count_character(col("line"), '"') % 2 == 0,
            "ragged_line": size("fields") == col("width"),
        },
    )
    rejected = validator.rejected.selectExpr("file_path AS file_name", "line", "reason")
    return RecordScan(validator.kept.select(output_cols), rejected)


def _read_headers(lines: DataFrame) -> list[Row]:
    """Collect each non-empty file's header as (file_path, line, names), sorted by path."""
    lines_by_file = lines.filter("split = 0 AND line <> ''").groupBy("file_path")
    header_lines = lines_by_file.agg(min_by("line", "serial").alias("line"))
    return sorted(
        collect_bounded(
            header_lines.withColumn(
                "names", transform(split_csv(col("line")), header_name)
            )
        )
    )


def _check_header(
    file_path: str, names: list[str], required_cols: Sequence[str]
) -> None:
    if missing := [name for name in required_cols if name not in names]:
        raise SchemaError(f"{file_path} lacks the column(s) {', '.join(missing)}")
    if duplicates := sorted({name for name in names if name and names.count(name) > 1}):
        raise SchemaError(
            f"Column names of {file_path} repeat once normalized: {', '.join(duplicates)}"
        )


def _fields(line: Column) -> Column:
    return when(line.contains('"'), transform(split_csv(line), unquote_csv)).otherwise(
        split(line, ",")
    )
