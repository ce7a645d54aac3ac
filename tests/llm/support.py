"""Helpers for building synthetic test documents."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

PYTHON_PLAN_NODE_PATTERN = re.compile("Python|Pandas|Arrow|ExistingRDD")


def make_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with the given number of partitions."""
    return frame(spark, "doc_id bigint, text string", rows).repartition(partitions)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba ke li mo nu pra sé tö ví zu",
) -> list[str]:
    """Generate random words from the given syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_sentence(seed: object, num_words: int) -> str:
    """Generate a sentence of synthetic words that is deterministic for a given seed."""
    return " ".join(generate_words(random.Random(str(seed)), num_words)) + "."


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
