"""Near-duplicate document detection using SimHash and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR
2012). Fingerprints are split into segments, each with its own hash table and search radius, so that two similar
fingerprints are within the radius in at least one segment. Each fingerprint probes the Hamming ball around each of
its segments, and the candidates are verified on all 64 bits. The search has no false negatives.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Skewed buckets are split into blocks
that are distributed across tasks, and each task reduces its edges to a spanning forest before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from aquatally.execution import (
    Store,
    broadcast_if_small,
    nested_literal,
    materialize,
    working_tables,
)
from aquatally.llm import arrays
from aquatally.llm.columns import document_key, select_keyed_texts, join_lookup, record
from aquatally.operators.components import connected_components

SEED = 42
BLOCK_SIZE = 256
# Above this many fingerprints, false candidates from three short segments cost more than probing two long ones.
MOST_FOR_THREE_SEGMENTS = 1 << 30

_SLICE_BYTES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint (a signed 64-bit integer) and component_id for each document.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and component_id is the smallest
    doc_id in the connected component. Null and empty texts have fingerprint 0, which is linked like any other. Rows
    with a null or duplicate id are linked by their own text; component_id is null only if every id in the group is
    null. Columns other than doc_id and text are ignored.
    """
    members = _assign_duplicate_groups(docs, shingle, max_distance, materialize)
    return members.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest doc_id, nulls last. Ties are broken by text hash, then by the remaining columns.
    """
    with working_tables(docs.sparkSession) as store:
        is_first = col("first") == _dedup_rank()
        decisions = materialize(
            _assign_duplicate_groups(docs, shingle, max_distance, store)
            .groupBy("doc_id", "text_hash")
            .agg(bool_and(is_first).alias("stays"), F.count("*").alias("rows"))
            .filter("NOT stays OR rows > 1")
        )
    joined, decision_col = join_lookup(docs, decisions, document_key())
    retained = joined.filter(col(decision_col).isNull()).drop(decision_col)
    if decisions.filter("stays").isEmpty():
        return retained
    tiebreak_window = Window.partitionBy(decision_col).orderBy(to_json(struct("*")))
    ranked = joined.filter(col(decision_col)["stays"]).withColumn(
        decision_col, row_number().over(tiebreak_window)
    )
    return retained.union(ranked.filter(col(decision_col) == 1).drop(decision_col))


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """Compute a text's SimHash: the bits set in over half of its XXH64 shingle hashes, after ASCII lowercasing.

    A text with fewer than ``shingle`` words is a single shingle. A text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_bytes(texts, _SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [
                    _majority_bits(*_shingle_hashes(texts[chunk], shingle))
                    for chunk in chunks
                ]
            )
        )

    return simhash_udf(text)


@dataclass(frozen=True)
class Segment:
    """A contiguous bit range of a fingerprint and its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most ``radius`` bits of the segment."""
        bit_positions = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return [sum(1 << bit for bit in bits) for bits in bit_positions]

    def value_in(self, bits: Column) -> Column:
        """Extract this segment's value from a fingerprint."""
        return shiftrightunsigned(bits, self.shift).bitwiseAND((1 << self.width) - 1)


def build_segments(max_distance: int, count: int) -> list[Segment]:
    """Build up to ``count`` segments so that any pair within ``max_distance`` is within some segment's radius."""
    widths = [len(range(index, 64, count)) for index in range(count)]
    radii = [len(range(index, max_distance + 1, count)) - 1 for index in range(count)]
    return [
        Segment(sum(widths[:index]), widths[index], radii[index])
        for index in range(count)
        if radii[index] >= 0
    ]


def link_fingerprints(
    df: DataFrame, max_distance: int, segments: int, store: Store = materialize
) -> DataFrame:
    """Return edges (fingerprint, other) with the same components as all distinct pairs within ``max_distance``."""
    simhash = col("fingerprint")
    tables = build_segments(max_distance, segments)
    segment_values = posexplode(
        array(*(table.value_in(simhash) for table in tables))
    ).alias("table", "value")
    entries = df.select(simhash, segment_values)
    bucket_sizes = entries.groupBy("table", "value").agg(
        ceil(F.count("*") / BLOCK_SIZE).alias("blocks")
    )
    skewed_buckets = broadcast_if_small(store(bucket_sizes.filter("blocks > 1")))
    n_blocks = coalesce("blocks", lit(1))
    index = (
        entries.join(skewed_buckets, ["table", "value"], "left")
        .groupBy("table", "value", pmod(xxhash64(simhash), n_blocks).alias("block"))
        .agg(collect_list(simhash).alias("others"))
    )
    probe_masks = nested_literal(
        [table.ball() for table in tables], "array<array<bigint>>"
    )
    probes = (
        entries.withColumn("flips", explode(probe_masks[col("table")]))
        # Matching is symmetric, so only the larger of two segment values needs to probe for the smaller.
        .filter("value ^ flips <= value")
        .selectExpr("fingerprint", "table", "value ^ flips AS value")
        .join(skewed_buckets, ["table", "value"], "left")
        .select(
            simhash,
            "table",
            "value",
            explode(sequence(lit(0), n_blocks - 1)).alias("block"),
        )
    )

    def is_neighbor(other: Column) -> Column:
        return bit_count(simhash.bitwiseXOR(other)).between(1, max_distance)

    matched = probes.join(index.hint("merge"), ["table", "value", "block"]).filter(
        exists("others", is_neighbor)
    )
    neighbors = matched.select(simhash, F.filter("others", is_neighbor).alias("others"))
    return neighbors.mapInArrow(
        _build_spanning_forests, "fingerprint bigint, other bigint"
    )


def _dedup_rank() -> Column:
    return record(
        nameless=col("doc_id").isNull(),
        doc_id=col("doc_id"),
        text_hash=col("text_hash"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle: int, max_distance: int, keep: Store
) -> DataFrame:
    """Return each row's key and fingerprint, with the lowest dedup rank in its group as ``first``."""
    if shingle < 1 or not 0 <= max_distance < 64:
        raise ValueError("shingle must be at least 1, and max_distance from 0 to 63")
    df = keep(
        select_keyed_texts(docs)
        .withColumn("fingerprint", fingerprint(col("text"), shingle))
        .drop("text")
    )
    with working_tables(docs.sparkSession) as store:
        nodes = store(
            df.groupBy("fingerprint").agg(
                F.min(_dedup_rank()).alias("first"), F.count("*").alias("rows")
            )
        )
        segments = 3 if nodes.count() <= MOST_FOR_THREE_SEGMENTS else 2
        edges = link_fingerprints(nodes, max_distance, segments, store)
        components = connected_components(edges, "fingerprint", "other", store)
        node_roots = components.union(
            components.select("root", "root").distinct()
        ).toDF("fingerprint", "root")
        duplicates = store(
            nodes.join(node_roots, "fingerprint", "left")
            .filter("rows > 1 OR root IS NOT NULL")
            .select(
                "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
            )
        )
        min_ranks = store(duplicates.groupBy("root").agg(F.min("first").alias("first")))
        joined, group_col = join_lookup(
            duplicates, min_ranks, {"root": col("root")}, salt=col("fingerprint")
        )
        groups = keep(joined.select("fingerprint", f"{group_col}.first"))
    joined, group_col = join_lookup(
        df, groups, {"fingerprint": col("fingerprint")}, salt=_dedup_rank()
    )
    return joined.select(
        *df.columns, coalesce(f"{group_col}.first", _dedup_rank()).alias("first")
    )


def _shingle_hashes(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count per text."""
    words, n_words = arrays.split_words(pc.ascii_lower(texts))
    text_bytes = (
        arrays.join_words(words, np.array([len(words)]))[0].as_buffer().to_pybytes()
    )
    word_offsets = arrays.sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    counts = np.maximum(n_words - shingle + 1, n_words > 0)
    starts = arrays.concat_ranges(arrays.sizes_to_offsets(n_words)[:-1], counts)
    ends = starts + np.repeat(np.minimum(n_words, shingle), counts)
    spans = map(
        slice, memoryview(word_offsets[starts]), memoryview(word_offsets[ends] - 1)
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(text_bytes.__getitem__, spans), repeat(SEED)
    )
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each text's hashes, counting one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = arrays.segment_ids(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
    ).view("<i8")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one edge from each non-root fingerprint to the smallest fingerprint in its component."""
    for batch in batches:
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), arrays.list_sizes(batch["others"])
        )
        nodes, endpoints = np.unique(
            np.concatenate((sources, batch["others"].flatten())), return_inverse=True
        )
        left, right = np.split(endpoints, 2)
        roots = np.arange(len(nodes))
        while (is_unmerged := left != right).any():
            left = left[is_unmerged]
            right = right[is_unmerged]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"fingerprint": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )
