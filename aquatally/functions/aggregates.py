"""Order-independent aggregates that support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct, when

from aquatally.functions.numbers import or_zero


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if they are all null."""
    return or_zero(F.sum(value))


def first_label(label: Column, order_by: Column) -> Column:
    """Return the non-null label with the lowest ``order_by`` value, or null if the group has no label."""
    return min_by(label, when(label.isNotNull(), order_by))


def latest_record(*columns: Column | str) -> Column:
    """Return the group's maximum struct of ``columns``, comparing fields from left to right.

    Unlike a ranking window, this avoids shuffling every revision of a key to a single task.
    """
    return F.max(struct(*columns))
