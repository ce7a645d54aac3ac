"""Column validation, renaming and type casting."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, struct

from aquatally.functions.numbers import parse_number, whole_number


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has duplicate columns."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lowercase column names and strip quotes and surrounding whitespace."""
    names = [
        name.replace('"', "").replace("'", "").strip().lower() for name in df.columns
    ]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(
            f"Column names repeat once normalized: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source: str = "The input"
) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``SchemaError`` listing all missing columns."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise SchemaError(f"{source} lacks the column(s) {', '.join(missing_cols)}")
    return df


def rename_checked(
    df: DataFrame, renames: Mapping[str, str], source: str = "The input"
) -> DataFrame:
    """Rename columns, raising ``SchemaError`` for missing columns that Spark would silently ignore.

    An existing column that collides with a new name is dropped, unless it is also being renamed.
    """
    conflicting_cols = set(renames.values()) - set(renames)
    return (
        require_columns(df, renames, source)
        .drop(*conflicting_cols)
        .withColumnsRenamed(dict(renames))
    )


def conform_schema(
    df: DataFrame, target_types: Mapping[str, str], source: str = "The input"
) -> DataFrame:
    """Require the columns in ``target_types`` and cast them; other columns pass through.

    Values that cannot be cast become null. "2000.0" is accepted as an integer, and an ID stored
    as a number is cast to a string of plain digits.
    """
    source_types = dict(require_columns(df, target_types, source).dtypes)
    casts = {
        name: _cast_value(df[name], source_types[name], target_type)
        for name, target_type in target_types.items()
        if source_types[name] != target_type
    }
    return df.withColumns(casts) if casts else df


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but prevent downstream filters from re-evaluating expensive expressions.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference.
    Generator output cannot be inlined, so the columns are emitted through a single-row generator.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, inline(array(row)))


def geometry_as_hex(df: DataFrame) -> DataFrame:
    """Replace the binary ``geometry`` column with ``geometry_hex``, which can be printed and compared."""
    return df.withColumn("geometry", F.hex("geometry")).withColumnRenamed(
        "geometry", "geometry_hex"
    )


def _cast_value(value: Column, source_type: str, target_type: str) -> Column:
    is_string = source_type == "string"
    is_float = source_type in ("float", "double")
    if target_type == "double" and is_string:
        return parse_number(value)
    if target_type in ("int", "bigint") and is_string:
        return coalesce(
            value.try_cast(target_type), whole_number(parse_number(value), target_type)
        )
    if target_type in ("int", "bigint") and is_float:
        return whole_number(value, target_type)
    if target_type == "string" and is_float:
        return whole_number(value, "bigint").cast("string")
    return value.try_cast(target_type)
