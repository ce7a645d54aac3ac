"""Write monthly rates as month-by-watershed CSV matrices of any width."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    explode,
    expr,
    lit,
    size,
    sort_array,
    substring,
    transform,
)

from aquatally.execution import materialize
from aquatally.functions.text import quote_csv
from aquatally.sinks.files import write_csv_lines

# Lines are assembled from blocks of watersheds whose codes share a prefix of this length. With
# twelve-digit codes, a block has at most 10,000 cells.
_BLOCK_PREFIX_LENGTH = 8


def write_matrices(rates: DataFrame, partition_cols: Sequence[str], path: str) -> None:
    """Write one CSV matrix per ``partition_cols`` key, each in its own directory, overwriting existing output.

    ``rates`` has one row per ``partition_cols``, huc12 and year, with the twelve rates in ``monthly``. Watersheds
    are sorted by code and months chronologically. Null rates become empty cells, months with no rates are omitted,
    and rates keep their full precision.

    Cells are positioned and formatted in small blocks across the cluster. Only formatted text is shuffled into
    lines and then files, as the format requires. Choose ``partition_cols`` so that each file fits in one task.
    """
    block_key = substring("huc12", 1, _BLOCK_PREFIX_LENGTH).alias("run")
    rates = materialize(
        rates.select(*partition_cols, block_key, "huc12", "year", "monthly")
    )
    blocks = materialize(_compute_block_positions(rates, partition_cols))
    # The header is assembled like any other line, with a null year and month.
    header = blocks.withColumns(
        {"text": array_join(transform("codes", quote_csv), ","), "filled": lit(True)}
    )
    formatted_blocks = header.unionByName(
        _format_blocks(rates, blocks, partition_cols), allowMissingColumns=True
    )
    lines = (
        _concat_blocks(formatted_blocks, partition_cols)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "year", "month")
    )
    write_csv_lines(lines.select(*partition_cols, "line"), path, partition_cols)


def _compute_block_positions(
    rates: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return each block's sorted ``codes``, its ``first`` and ``last`` column positions, and its file's ``width``."""
    file_window = Window.partitionBy(*partition_cols)
    return (
        rates.groupBy(*partition_cols, "run")
        .agg(sort_array(collect_set("huc12")).alias("codes"))
        .withColumn("width", F.sum(size("codes")).over(file_window).cast("int"))
        .withColumn(
            "last", F.sum(size("codes")).over(file_window.orderBy("run")).cast("int")
        )
        .withColumn("first", expr("last - size(codes) + 1"))
    )


def _format_blocks(
    rates: DataFrame, blocks: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Format each block as CSV ``text`` per year and month, setting ``filled`` if any cell has a value."""
    padding_sql = "transform(array_except(codes, present.huc12), code -> (code AS huc12, NULL AS monthly))"
    return (
        rates.groupBy(*partition_cols, "run", "year")
        .agg(expr("collect_list(struct(huc12, monthly)) AS present"))
        .join(blocks, [*partition_cols, "run"])
        .withColumn("columns", expr(f"sort_array(present || {padding_sql}).monthly"))
        .withColumn("month", explode(expr("sequence(1, 12)")))
        .withColumn(
            "text",
            expr(
                "array_join(transform(columns, rates -> string(rates[month - 1])), ',', '')"
            ),
        )
        .withColumn("filled", expr("octet_length(text) > last - first"))
    )


def _concat_blocks(
    formatted_blocks: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Concatenate formatted blocks into each CSV ``line``, padding missing blocks with empty cells."""
    line_sql = """concat(
        coalesce(year || ',' || month, 'year,month'),
        array_join(transform(runs, (run, i) ->
            repeat(',', run.first - coalesce(get(runs, i - 1).last, 0)) || run.text), ''),
        repeat(',', width - element_at(runs, -1).last))"""
    return (
        formatted_blocks.groupBy(*partition_cols, "width", "year", "month")
        .agg(
            expr("sort_array(collect_list(struct(first, last, text))) AS runs"),
            F.max("filled").alias("filled"),
        )
        .filter("filled")
        .withColumn("line", expr(line_sql))
    )
