"""Text column expressions and helpers for joining operator results back to the input rows."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from aquatally.execution import distinct_values, fits_broadcast

# A key is hot if its row count exceeds both this threshold and the total row count divided by NUM_SALTS.
HOT_KEY_ROWS = 100_000
NUM_SALTS = 1_000


def words(text: Column) -> Column:
    """Split text on ASCII whitespace without normalizing the words. Null text gives an empty array."""
    # Most texts can be split on a single character, which is twice as fast as a regular expression.
    has_rare_whitespace = reduce(
        operator.or_, (text.contains(character) for character in "\t\v\f\r")
    )
    single_line = replace(coalesce(text, lit("")), lit("\n"), lit(" "))
    regex_words = regexp_extract_all(text, lit(r"\S+"), 0)
    split_words = array_remove(split(single_line, " "), "")
    return when(has_rare_whitespace, regex_words).otherwise(split_words)


def lines(text: Column) -> Column:
    """Split text on line feeds. Null text gives a single empty line."""
    return split(coalesce(text, lit("")), "\n")


def has_word(text: Column) -> Column:
    """Check whether text contains a non-whitespace character."""
    return text.rlike(r"\S")


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` consecutive items. ``items`` should be bound by ``let``."""
    first_items = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(
        first_items,
        lambda first, i: combine(
            first, *(items[i + offset] for offset in range(1, width))
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark otherwise re-evaluates an expression at every reference, and for every element inside a lambda.
    """
    return transform(array(value), body)[0]


def record(**fields: Column) -> Column:
    """Build a struct with named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def document_key() -> dict[str, Column]:
    """Return the composite document key. The id alone is not enough, as it may be null or shared by several texts."""
    return {"doc_id": col("doc_id").cast("bigint"), "text_hash": xxhash64("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only doc_id, text_hash and text, to avoid name collisions with intermediate columns."""
    return docs.select(
        *(value.alias(name) for name, value in document_key().items()), "text"
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, replacing any with the same names. The struct is evaluated once per row."""
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(
            _quote_identifier(name)
            for name in df.columns
            if name.lower() not in field_names
        ),
        fields,
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    salt: Column | None = None,
) -> tuple[DataFrame, str]:
    """Left join a materialized lookup table as a struct column; return the result and that column's name.

    ``join_keys`` maps the key columns of ``lookup_df`` to expressions on ``df``. The join is null-safe, and
    unmatched rows get a null struct. A small lookup table is broadcast to avoid shuffling ``df``. A larger one
    uses a shuffle join, where the hash of ``salt``, if given, spreads the rows of each hot key across tasks.
    """
    struct_name = "_fact"
    while struct_name in map(str.lower, df.columns):
        struct_name += "_"
    can_broadcast = fits_broadcast(lookup_df)
    if salt is not None and not can_broadcast:
        lookup_df, join_keys = _salt_hot_keys(df, lookup_df, join_keys, salt)
    struct_df = lookup_df.select(F.struct("*").alias(struct_name))
    join_conditions = [
        value.eqNullSafe(col(struct_name)[key]) for key, value in join_keys.items()
    ]
    return (
        df.join(
            broadcast(struct_df) if can_broadcast else struct_df,
            join_conditions,
            "left",
        ),
        struct_name,
    )


def join_document_results(
    docs: DataFrame, results_df: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results_df`` on the document key and add the fields of the struct from ``build_output``.

    ``build_output`` receives the matching row as a struct, or null if the document has no match.
    """
    joined_df, struct_name = join_lookup(docs, results_df, document_key())
    return with_struct_fields(joined_df, build_output(col(struct_name))).drop(
        struct_name
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column], salt: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Salt the join keys. Lookup rows are replicated only for hot keys, of which there are fewer than NUM_SALTS."""
    row_key_hash = xxhash64(
        *(
            value.try_cast(lookup_df.schema[key].dataType)
            for key, value in join_keys.items()
        )
    )
    key_counts_df = df.groupBy(row_key_hash.alias("key")).count()
    hot_keys = distinct_values(
        key_counts_df.filter(col("count") > max(HOT_KEY_ROWS, df.count() // NUM_SALTS)),
        "key",
    )

    def get_salt_count(key_hash: Column) -> Column:
        return when(key_hash.isin(hot_keys), NUM_SALTS).otherwise(1)

    salted_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), get_salt_count(xxhash64(*join_keys)) - 1))
    )
    return salted_df, {
        **join_keys,
        "salt": pmod(F.hash(salt), get_salt_count(row_key_hash)),
    }


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
