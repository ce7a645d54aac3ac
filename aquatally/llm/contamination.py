"""Detect benchmark contamination using exact and approximate substring matching.

Benchmark items are split into overlapping passages. A document is contaminated if one of its substrings is within
a passage's maximum edit distance. ``qgrams.PassageIndex`` runs the search inside each task.

The search never shuffles the corpus. Distinct passages are sent to the executors in blocks of bounded size, and
the corpus is scanned once per block, so a benchmark of any size is searched in full.
"""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from aquatally.execution import (
    Store,
    broadcast_if_small,
    collect_bounded,
    materialize,
    working_tables,
)
from aquatally.llm import arrays
from aquatally.llm.columns import select_keyed_texts, record, join_document_results
from aquatally.llm.qgrams import PassageIndex

# Target number of passage characters per block. The index uses about 20 bytes per character.
BLOCK_CHARS = 2_000_000

_SLICE_BYTES = 1 << 20


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_chars: int = 75,
    error_rate: float = 0.1,
    min_chars: int = 30,
    passage_words: int = 8,
) -> DataFrame:
    """Flag documents that contain an exact or approximate match of a benchmark passage.

    Adds contaminated, item_ids (sorted ids of matched items) and edits (minimum edit distance, null if no match).

    ``benchmark`` has the columns item_id and text. Texts are lowercased and whitespace-normalized before comparison.
    Every n-gram of ``passage_words`` words in an item is a passage, extended to ``min_chars`` characters or truncated
    to ``passage_chars`` as needed, so the ends of a quotation still match if its middle was removed. Windows of
    ``passage_chars`` characters, or the whole item if shorter, are also passages: they tolerate more edits in one
    place and support scripts without spaces. An exact copy of any such n-gram or window is found at any offset.

    A passage's maximum edit distance is ``error_rate`` times its length, counting character insertions, deletions
    and substitutions. Null items are ignored, as are items shorter than ``min_chars``, which could match by chance.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Each row is evaluated on its own
    text, regardless of its id. An item with a null id still flags documents but is omitted from item_ids.
    """
    if not 0 <= error_rate < 0.5 or not 1 <= min_chars <= passage_chars:
        raise ValueError(
            "error_rate must be from 0 to below 0.5, and min_chars from 1 to passage_chars"
        )
    if passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    texts_df = select_keyed_texts(docs).filter("text IS NOT NULL")
    with working_tables(docs.sparkSession) as store:
        item_passages_df = store(
            _passages(benchmark, passage_words, passage_chars, min_chars)
        )
        passages_df = store(item_passages_df.select("key", "passage").distinct())
        block_rows = max(1, BLOCK_CHARS // passage_chars)
        num_blocks = max(1, -(-passages_df.count() // block_rows))
        match_dfs = [
            _match_passages(
                texts_df,
                passages_df.filter(pmod("key", lit(num_blocks)) == block),
                block_rows,
                error_rate,
                store,
            )
            for block in range(num_blocks)
        ]
        contaminated_df = materialize(
            reduce(DataFrame.union, match_dfs)
            .join(broadcast_if_small(item_passages_df.select("key", "item_id")), "key")
            .groupBy("doc_id", "text_hash")
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                F.min("edits").alias("edits"),
            )
        )

    def build_output(match: Column) -> Column:
        item_ids = coalesce(match["item_ids"], array())
        return record(
            contaminated=match.isNotNull(), item_ids=item_ids, edits=match["edits"]
        )

    return join_document_results(docs, contaminated_df, build_output)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return arrays.join_words(*arrays.split_words(pc.utf8_lower(texts)))


def _passages(
    benchmark: DataFrame, passage_words: int, passage_chars: int, min_chars: int
) -> DataFrame:
    def explode_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_bytes(
                batch["text"], _SLICE_BYTES // passage_chars
            ):
                texts = _normalize_texts(batch["text"][chunk]).to_pylist()
                passages = pa.array(
                    [
                        sorted(
                            set(
                                _extract_passages(
                                    text, passage_words, passage_chars, min_chars
                                )
                            )
                        )
                        for text in texts
                    ],
                    pa.list_(pa.string()),
                )
                item_ids = (
                    batch[chunk]
                    .select(["item_id"])
                    .take(pc.list_parent_indices(passages))
                )
                yield item_ids.append_column(
                    "passage", passages.flatten().cast(batch["text"].type)
                )

    items_df = benchmark.select("item_id", col("text").cast("string"))
    return items_df.mapInArrow(
        explode_passages, items_df.toDF("item_id", "passage").schema
    ).withColumn("key", xxhash64("passage"))


def _extract_passages(
    text: str, passage_words: int, passage_chars: int, min_chars: int
) -> Iterator[str]:
    """Yield the word n-grams of a normalized item, followed by its character windows."""
    if len(text) < min_chars:
        return
    words = list(re.finditer("[^ ]+", text))
    covered_starts = set()
    for first, last in zip(words, words[passage_words - 1 :], strict=False):
        length = min(max(last.end() - first.start(), min_chars), passage_chars)
        start = min(first.start(), len(text) - length)
        covered_starts.update(range(start + length - passage_chars, start + 1))
        yield text[start : start + length]
    last_start = max(len(text) - passage_chars, 0)
    for start in range(last_start + 1):
        # Windows that contain a full n-gram already match through it, so a quarter-window stride is enough for them.
        if (
            start not in covered_starts
            or start % max(1, passage_chars // 4) == 0
            or start == last_start
        ):
            yield text[start : start + passage_chars]


def _match_passages(
    texts_df: DataFrame,
    passages_df: DataFrame,
    block_rows: int,
    error_rate: float,
    store: Store,
) -> DataFrame:
    """Return one row per matching (document, passage) pair in a block, with the minimum edit distance."""
    # Blocks are hash-partitioned, so allow for some variation in size.
    rows = collect_bounded(passages_df, 2 * block_rows + 100)
    keys = np.array([row.key for row in rows], np.int64)
    passage_texts = [row.passage for row in rows]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(passage_texts, error_rate)
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["text"], _SLICE_BYTES):
                text_idx, passage_idx, edits = index.search(
                    _normalize_texts(batch["text"][chunk]).to_pylist()
                )
                matched_docs = (
                    batch[chunk].select(["doc_id", "text_hash"]).take(text_idx)
                )
                yield matched_docs.append_column(
                    "key", keys[passage_idx]
                ).append_column("edits", edits.astype(np.int32))

    return store(
        texts_df.mapInArrow(
            search, "doc_id bigint, text_hash bigint, key bigint, edits int"
        )
    )
