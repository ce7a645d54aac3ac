"""Unpivot month-by-watershed CSV matrices of any width into long format.

A matrix has year and month columns, in any position, and one column per watershed. It is parsed from rows
of (file_name, dataset, line_no, line), so a wide matrix never produces a wide Spark schema, and
each file is parsed using its own header. Cells must not contain commas.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    transform,
    when,
)

from aquatally.execution import collect_bounded, materialize
from aquatally.functions.numbers import (
    finite_or_null,
    mask_no_data,
    parse_number,
    whole_number,
)
from aquatally.functions.periods import CALENDAR_YEARS, MONTHS, days_in_month, within
from aquatally.functions.text import (
    count_character,
    header_name,
    pad_code,
    strip_quotes,
    trim_white_space,
)
from aquatally.operators.columns import compute_once
from aquatally.operators.reshape import union_by_name
from aquatally.operators.screening import RowValidator, first_failure_reason

FILE_KEY = ("file_name", "dataset")
PERIOD_COLUMNS = ("year", "month")
RAGGED_LINE = "ragged_line"
BAD_PERIOD = "bad_period"

# Header metadata (a name and a few numbers per file) is broadcast for up to this many files. Above that,
# lines are matched to their headers with a shuffle join.
MAX_BROADCAST_FILES = 500_000
# Files are shuffled in tiles of about this many cells by lines, to spread very wide or long files across tasks.
CELLS_PER_BLOCK = 128
LINES_PER_BAND = 4_096
_BLOCK_PATTERN = rf",([^,]*+(?:,[^,]*+){{0,{CELLS_PER_BLOCK - 1}}}+)"
_LAST_BAND = f"data_lines DIV {LINES_PER_BAND}"
_NO_WATERSHEDS_PREDICATE = f"fault IS NULL AND width = {len(PERIOD_COLUMNS)}"


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its parsed header and ``data_lines`` count.

    ``names`` holds the lowercase column names, with watershed codes zero-padded. ``year_at`` and
    ``month_at`` are 1-based positions. ``fault`` is missing_column, repeated_name or null.

    Line text is read only for line 1, using predicate pushdown. Other lines are counted from their keys alone.
    """

    def pad_watershed_code(name: Column) -> Column:
        return when(name.isin(*PERIOD_COLUMNS), name).otherwise(pad_code(name))

    column_names = transform(
        transform(split("header", ","), header_name), pad_watershed_code
    )
    header_checks = {
        "missing_column": expr("year_at > 0 AND month_at > 0"),
        "repeated_name": expr("size(array_distinct(names)) = width"),
    }
    # Including the header in the grouping key lets the first aggregation, over all lines, use a hash aggregate.
    grouped_lines = union_by_name(
        [lines_df.filter("line_no = 1"), lines_df.filter("line_no <> 1").drop("line")]
    ).groupBy(*FILE_KEY, "line")
    return (
        grouped_lines.agg(count_if(col("line_no") != 1).alias("data_lines"))
        .groupBy(*FILE_KEY)
        .agg(F.max("line").alias("header"), F.sum("data_lines").alias("data_lines"))
        .select(*FILE_KEY, "data_lines", column_names.alias("names"))
        .selectExpr(
            "*",
            "size(names) AS width",
            "int(array_position(names, 'year')) AS year_at",
            "int(array_position(names, 'month')) AS month_at",
        )
        .withColumn("fault", first_failure_reason(header_checks))
    )


@dataclass(frozen=True)
class MatrixScan:
    """Parsed matrix cells for a range of years, along with the rejected files and lines."""

    lines: DataFrame
    headers: DataFrame
    years: range = CALENDAR_YEARS

    @cached_property
    def screen(self) -> RowValidator:
        """A validator for the data lines, each with its year, month and its file's ``width`` and ``fault``.

        Year and month are extracted without splitting the line, which keeps this step cheap for wide lines.
        """

        def parse_period(name: str) -> Column:
            cell = expr(
                f"substring_index(substring_index(line, ',', {name}_at), ',', -1)"
            )
            return parse_number(strip_quotes(cell))

        header_metadata_df = self.headers.drop("names")
        if sum(row.files for row in self._file_counts) <= MAX_BROADCAST_FILES:
            header_metadata_df = broadcast(header_metadata_df)
        lines_df = (
            self.lines.filter("line_no <> 1")
            .join(header_metadata_df, list(FILE_KEY))
            .withColumns({name: parse_period(name) for name in PERIOD_COLUMNS})
        )
        with_period_df = compute_once(
            lines_df, {name: whole_number(col(name)) for name in PERIOD_COLUMNS}
        )
        return RowValidator(
            with_period_df,
            {
                "skipped_file": isnull("fault"),
                RAGGED_LINE: count_character(col("line"), ",") + 1 == col("width"),
                BAD_PERIOD: within("year", self.years) & within("month", MONTHS),
            },
        )

    @property
    def datasets(self) -> list[str]:
        """The sorted names of datasets with at least one file, valid or not."""
        return sorted(
            row.dataset for row in self._file_counts if row.dataset is not None
        )

    @property
    def columns(self) -> DataFrame:
        """(file_name, dataset, huc12) for every watershed column in a file with a valid header."""
        columns_df = self.headers.filter("fault IS NULL").select(
            *FILE_KEY, explode("names").alias("huc12")
        )
        return columns_df.filter(~col("huc12").isin(*PERIOD_COLUMNS))

    @property
    def lines_without_cells(self) -> DataFrame:
        """The file key and period of valid lines with no watershed columns. These still count toward month coverage."""
        lines_df = self.screen.kept.filter(_NO_WATERSHEDS_PREDICATE).select(
            *FILE_KEY, *PERIOD_COLUMNS
        )
        return (
            lines_df
            if any(row.without_watersheds for row in self._file_counts)
            else lines_df.limit(0)
        )

    @cached_property
    def cells(self) -> DataFrame:
        """One row per valid line and watershed column, with the number of ``days`` in the line's month.

        ``rate_mgd`` is null for no-data codes and for values that are not finite decimal numbers. In
        the latter case, any non-empty text is preserved in ``unparsed``.

        Only compact text is shuffled. A sort-merge join with the column names co-locates each tile's lines
        before they are exploded, so downstream per-column sums are mostly aggregated map-side.
        """
        cell, number = col("cell"), col("number")
        trimmed_cell = trim_white_space(cell)
        return (
            self._line_blocks()
            .join(self._name_blocks().hint("merge"), [*FILE_KEY, "block", "band"])
            .selectExpr(
                "*", "inline(arrays_zip(names, split(text, ','))) AS (huc12, cell)"
            )
            .filter(~col("huc12").isin(*PERIOD_COLUMNS))
            # Fast path: most cells are a literal "0" and need no parsing.
            .withColumn("number", when(cell == "0", 0.0).otherwise(parse_number(cell)))
            .select(
                "file_name",
                "line_no",
                "huc12",
                "dataset",
                *PERIOD_COLUMNS,
                "days",
                mask_no_data(number).alias("rate_mgd"),
                when(
                    finite_or_null(number).isNull() & (trimmed_cell != ""), trimmed_cell
                ).alias("unparsed"),
            )
        )

    @property
    def rejected(self) -> DataFrame:
        """(file_name, dataset, line_no, line, reason) for each rejected line and each invalid header."""
        invalid_headers_df = self.headers.filter(
            "fault IS NOT NULL AND names IS NOT NULL"
        ).selectExpr(
            *FILE_KEY,
            "1L AS line_no",
            "array_join(names, ',') AS line",
            "fault AS reason",
        )
        return invalid_headers_df.unionByName(
            self.screen.rejected.select(invalid_headers_df.columns)
        )

    def _line_blocks(self) -> DataFrame:
        blocks = regexp_extract_all(
            concat(lit(","), strip_quotes(col("line"))), lit(_BLOCK_PATTERN), 1
        )
        band = expr(f"pmod(line_no DIV {LINES_PER_BAND}, {_LAST_BAND} + 1)")
        return self.screen.kept.withColumns(
            {"days": days_in_month(), "band": band}
        ).select(
            *FILE_KEY,
            "line_no",
            *PERIOD_COLUMNS,
            "days",
            "band",
            posexplode(blocks).alias("block", "text"),
        )

    def _name_blocks(self) -> DataFrame:
        blocks_sql = f"transform(sequence(1, width, {CELLS_PER_BLOCK}), start -> slice(names, start, {CELLS_PER_BLOCK}))"
        return (
            self.headers.filter("fault IS NULL")
            .selectExpr(
                *FILE_KEY, "data_lines", f"posexplode({blocks_sql}) AS (block, names)"
            )
            .selectExpr(
                *FILE_KEY,
                "block",
                "names",
                f"explode(sequence(0L, {_LAST_BAND})) AS band",
            )
        )

    @cached_property
    def _file_counts(self) -> list[Row]:
        count_exprs = expr("count(*) AS files"), expr(
            f"count_if({_NO_WATERSHEDS_PREDICATE}) AS without_watersheds"
        )
        return collect_bounded(self.headers.groupBy("dataset").agg(*count_exprs))


def scan_matrices(lines_df: DataFrame, years: range = CALENDAR_YEARS) -> MatrixScan:
    """Create a ``MatrixScan``, eagerly materializing the headers so all of its views reuse them."""
    return MatrixScan(lines_df, materialize(read_headers(lines_df)), years)
