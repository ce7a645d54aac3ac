"""Split rows into valid and rejected sets, so that no row is dropped silently."""

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, when

from aquatally.functions.periods import MONTHS, within


@dataclass(frozen=True)
class RowValidator:
    """Validates a DataFrame's rows against conditions keyed by rejection reason."""

    frame: DataFrame
    conditions: Mapping[str, Column]

    @property
    def kept(self) -> DataFrame:
        """Rows that pass every condition, selected with a plain filter that can be pushed down to the scan."""
        return self.frame.filter(
            functools.reduce(operator.and_, self.conditions.values())
        )

    @property
    def rejected(self) -> DataFrame:
        """Rows that fail validation, with the first failed condition in ``reason``."""
        return self.frame.withColumn(
            "reason", first_failure_reason(self.conditions)
        ).filter("reason IS NOT NULL")


def first_failure_reason(conditions: Mapping[str, Column]) -> Column:
    """Return the key of the first condition that is false or null, or null if all pass."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in conditions.items()
        )
    )


def validate_annual(
    df: DataFrame, id_cols: Sequence[str], years: range
) -> RowValidator:
    """Validate that annual rows have non-null ``id_cols`` and a year in ``years``."""
    conditions = {f"missing_{name}": isnotnull(name) for name in id_cols}
    return RowValidator(df, {**conditions, "year_out_of_range": within("year", years)})


def validate_monthly(
    df: DataFrame, id_cols: Sequence[str], years: range
) -> RowValidator:
    """Validate that monthly rows have non-null ``id_cols``, a year in ``years`` and a valid month."""
    conditions = validate_annual(df, id_cols, years).conditions
    return RowValidator(df, {**conditions, "invalid_month": within("month", MONTHS)})
