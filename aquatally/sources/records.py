"""Parse CSV deliveries whose headers differ from file to file.

Spark's CSV reader applies one header to all files and does not number lines. Deliveries need per-file
headers because column order varies, and line numbers because the last line for a key takes precedence.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    lit,
    nullif,
    size,
    substring_index,
    transform,
)

from aquatally.execution import Store
from aquatally.functions.text import (
    count_character,
    header_name,
    split_csv,
    unquote_csv,
)
from aquatally.operators.columns import compute_once
from aquatally.operators.screening import first_failure_reason
from aquatally.sources.files import decode_text, split_lines


class RecordScan(NamedTuple):
    """Parsed records, plus (file_path, line_no, line, reason) for each rejected line."""

    records: DataFrame
    rejected: DataFrame


def scan_records(
    files_df: DataFrame, columns: Sequence[str], store: Store | None = None
) -> RecordScan:
    """Parse (file_path, content) rows of UTF-8 CSV into one record per line, using each file's own header.

    Each record has file_path, line_no and ``columns`` as raw strings; empty fields become null.
    Files missing any of ``columns`` or with duplicate column names are rejected, as are lines that are
    empty, have an unclosed quote or do not match the header's field count.

    If ``store`` is given, it materializes the parsed lines, and both outputs are read from that result.
    """
    column_names, line = col("names"), col("line")
    header_checks = {
        "missing_column": ~array_contains("positions", 0),
        "repeated_name": size(array_distinct(column_names)) == size(column_names),
    }
    decoded_df = (
        decode_text(files_df)
        .withColumn(
            "names", transform(split_csv(substring_index("text", "\n", 1)), header_name)
        )
        .withColumn(
            "positions",
            array(*(array_position(column_names, name) for name in columns)),
        )
        .select(
            "file_path",
            col("positions").cast("array<int>"),
            size(column_names).alias("width"),
            first_failure_reason(header_checks).alias("fault"),
            "text",
        )
    )
    line_checks = {
        "empty_line": line != "",
        "open_quote": count_character(line, '"') % 2 == 0,
        "ragged_line": size("fields") == col("width"),
    }
    # Split each file into lines in the task that reads it, then repartition to parse fields in parallel.
    lines_df = split_lines(decoded_df).repartition("file_path", "line_no")
    fields = transform(
        split_csv(line), lambda field: nullif(unquote_csv(field), lit(""))
    )
    lines_df = compute_once(lines_df, {"fields": fields}).withColumn(
        "reason", coalesce("fault", first_failure_reason(line_checks))
    )
    column_exprs = (
        f"if(reason IS NULL, element_at(fields, positions[{index}]), NULL) AS `{name}`"
        for index, name in enumerate(columns)
    )
    parsed_df = lines_df.selectExpr(
        "file_path",
        "line_no",
        "if(reason IS NULL, NULL, line) AS line",
        "reason",
        *column_exprs,
    )
    parsed_df = store(parsed_df) if store else parsed_df
    return RecordScan(
        records=parsed_df.filter("reason IS NULL AND line_no > 1").drop(
            "line", "reason"
        ),
        rejected=parsed_df.filter("reason IS NOT NULL").select(
            "file_path", "line_no", "line", "reason"
        ),
    )
