"""Column expressions for cleaning CSV fields, codes and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    greatest,
    left,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

WATERSHED_CODE_LENGTH = 12
COUNTY_CODE_LENGTH = 5
WHITE_SPACE = " \t\n\r\f\v"

# Matches a CSV field and its trailing comma. Commas inside double quotes are part of the field.
_CSV_FIELD = r'((?:"[^"]*+"|[^",]++)*+),'


def strip_quotes(text: Column) -> Column:
    """Remove every double quote and apostrophe."""
    return replace(replace(text, lit('"')), lit("'"))


def strip_quotes_and_commas(text: Column) -> Column:
    """Remove quotes and commas to match CSV parsing under the original rules, where O'Brien becomes OBrien."""
    return replace(strip_quotes(text), lit(","))


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def header_name(cell: Column) -> Column:
    """Normalize a header cell to a lowercase column name without quotes or surrounding whitespace."""
    return lower(trim_white_space(strip_quotes(cell)))


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character without splitting the string."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def pad_code(code: Column, length: int = WATERSHED_CODE_LENGTH) -> Column:
    """Left-pad a code with zeros. Unlike plain ``lpad``, this never truncates a longer code."""
    return lpad(code, greatest(F.length(code), lit(length)), "0")


def watershed_code(code: Column) -> Column:
    """A watershed code that has been through a number, such as 10100000001.0, in twelve digits."""
    return pad_code(
        when(code.endswith(".0"), left(code, F.length(code) - 2)).otherwise(code)
    )


def plain_county_name(name: Column) -> Column:
    """Normalize a county name to lowercase letters and digits, dropping a "County" suffix and preserving accents."""
    return regexp_replace(trim(lower(name)), r" county\z|[^\p{L}\p{N}]", "")


def split_csv(line: Column) -> Column:
    """Split a CSV line with balanced quotes into fields, preserving the quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)


def unquote_csv(field: Column) -> Column:
    """Remove a CSV field's enclosing quotes and unescape doubled inner quotes."""
    unquoted = replace(substring(field, 2, F.length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def quote_csv(text: Column) -> Column:
    """Format a string as a CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
