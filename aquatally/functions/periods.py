"""Column expressions for calendar periods, using the Gregorian calendar and UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofyear,
    floor,
    last_day,
    lit,
    make_date,
    pmod,
    unix_seconds,
    weekday,
)

MONTHS = range(1, 13)
# Default reporting years, years with plant estimates, and all plausible years.
REPORT_YEARS = range(2000, 2021)
PLANT_YEARS = range(2008, 2021)
CALENDAR_YEARS = range(1900, 3000)

_SECONDS_PER_DAY = 86_400
_WATER_YEAR_FIRST_MONTH = 10


def within(value: Column | str, valid_range: range) -> Column:
    """Check whether a year or month is in a range, using two comparisons that allow predicate pushdown."""
    column = col(value) if isinstance(value, str) else value
    return column.between(valid_range[0], valid_range[-1])


def month_start(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Return the first day of a valid month."""
    return make_date(year, month, lit(1))


def days_in_month(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Return the number of days in a valid month, accounting for leap years."""
    return dayofmonth(last_day(month_start(year, month)))


def days_in_year(year: Column | str = "year") -> Column:
    """Return the number of days in a year: 365, or 366 in a leap year."""
    return dayofyear(make_date(year, lit(12), lit(31)))


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return year * 12 + month - 1


def month_index_start(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return month_start(floor(index / 12).cast("int"), index % 12 + 1)


def water_year(year: Column, month: Column) -> Column:
    """Return a month's water year (October to September), labelled by the calendar year in which it ends."""
    return year + (month >= _WATER_YEAR_FIRST_MONTH).cast("int")


def water_month(month: Column) -> Column:
    """Return the month number within the water year, from 1 for October to 12 for September."""
    return pmod(month - _WATER_YEAR_FIRST_MONTH, 12) + 1


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(date, weekday(date))
