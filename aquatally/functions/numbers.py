"""Column expressions for parsing numbers, masking missing values and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, rint, shiftright, size, when

# Sentinel values that mean "no data" in the estimates.
NO_DATA_CODES = (999.0, 888.0)

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "NaN" and "Infinity".
_DECIMAL = r"^\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails because Spark orders it above infinity; null returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate through sums."""
    return when(is_finite(value), value)


def has_data(value: Column) -> Column:
    """Check whether a value is finite and not a no-data code. Null input returns null."""
    return is_finite(value) & ~value.isin(*NO_DATA_CODES)


def mask_no_data(value: Column) -> Column:
    """Replace no-data codes and non-finite values with null."""
    return when(has_data(value), value)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0.0))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    A sign, an exponent and surrounding whitespace are allowed. Values outside the range of a double
    overflow to infinity, so mask the result before summing it.
    """
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def whole_number(value: Column, data_type: str = "int") -> Column:
    """Cast a double with no fractional part, such as 2000.0, to an integer; otherwise return null."""
    return when(value == rint(value), value.try_cast(data_type))


def round_half_even(value: Column, places: int = 4) -> Column:
    """Scale, round to the nearest integer with ties to even, and scale back.

    Unlike ``bround``, this operates on the binary value, matching how the published rates were rounded.
    """
    scale = 10.0**places
    return rint(value * scale) / scale


def sorted_median(values: Column) -> Column:
    """Return the exact median of an ascending array without nulls, or null if it is empty."""
    count = size(values)
    return (
        get(values, shiftright(count - 1, 1)) + get(values, shiftright(count, 1))
    ) / 2
