"""Joins with special handling for nulls, unmatched rows or data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from aquatally.execution import nested_literal
from aquatally.operators.columns import SchemaError, require_columns


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on all shared columns using null-safe equality.

    n duplicates on each side produce n squared rows, so pre-aggregate heavily duplicated rows into counts.
    """
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise SchemaError("The two inputs share no column to join on")
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_reports(
    left: DataFrame, right: DataFrame, region_cols: Sequence[str]
) -> DataFrame:
    """Left join two reports on ``region_cols``, adding the right report's year columns."""
    conflicting_cols = sorted(set(left.columns) & set(right.columns) - set(region_cols))
    if conflicting_cols:
        raise SchemaError(
            f"Both reports have the column(s) {', '.join(conflicting_cols)}"
        )
    return left.join(right, list(region_cols), "left")


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_id_col: str,
    how: str = "left",
    num_salts: int = 16,
) -> DataFrame:
    """Run a salted left, inner or anti join for rows that have skewed keys and cannot be pre-aggregated.

    Each key's rows are spread over ``num_salts`` partitions by a hash of ``row_id_col``, so partitioning is
    deterministic across task retries. Adaptive query execution can split those partitions further.
    """
    salted = df.withColumn("_salt", pmod(F.hash(row_id_col), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def attach_geometry(
    report: DataFrame, boundaries: DataFrame, on: Sequence[str], datasets: Sequence[str]
) -> DataFrame:
    """Build one map layer per dataset by left joining the boundaries to the report.

    Unmatched regions keep their geometry and get null report values. Non-key report columns that collide with
    boundary columns are prefixed with ``report_``. Geometry is joined only here, after all aggregation, so it
    is never shuffled with the fact rows.
    """
    renames = {name: f"report_{name}" for name in boundaries.columns if name not in on}
    layers = require_columns(boundaries, on, "The boundary layer").withColumn(
        "dataset", explode(nested_literal(list(datasets), "array<string>"))
    )
    return layers.join(report.withColumnsRenamed(renames), ["dataset", *on], "left")
