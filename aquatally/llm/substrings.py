"""Substring deduplication: remove long passages that occur in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions land on cover positions after
a common shift smaller than the period. Anchors are n-grams of ``window - period + 1`` words that start at cover
positions, so identical windows share an anchor at the same offset, regardless of alignment. The algorithm is:

1. Shuffle the anchor hashes, about one per five words, and keep those that occur more than once.
2. Expand each shared anchor left and right into all the windows that contain it.
3. Shuffle those window hashes, and keep the ones that also occur under a smaller doc_id.

Occurrences are never compared pairwise. Hashes are deduplicated map-side, with only the first occurrence shuffled
by hash, so a passage shared by a third of all documents does not create a skewed partition. Anchors only generate
candidates; windows are compared by 96-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    shiftright,
    struct,
)

from aquatally.execution import materialize, working_tables
from aquatally.llm import arrays
from aquatally.llm.columns import select_keyed_texts, join_lookup, join_document_results

# Perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_SLICE_BYTES = 2 << 20
_HASHED_BYTES = 1 << 17
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
# "settled" flags an occurrence already identified as a duplicate map-side. Its hash is then only a shuffle salt.
_OCCURRENCE_SCHEMA = "hash bigint, check int, settled boolean, doc_id bigint, text_hash bigint, position int"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept_text string"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller doc_id.

    Adds n_words, n_removed, removed_spans (zero-based, end-exclusive word positions) and kept_text (the remaining
    words, joined by single spaces). Matching uses the original input, so a removed passage still matches later copies.

    Nothing is removed from texts that are null, empty, shorter than the window or only repeat themselves. Rows with
    the same id are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    with working_tables(docs.sparkSession) as store:
        anchors = texts.mapInArrow(
            partial(_extract_anchors, window=window), _OCCURRENCE_SCHEMA
        )
        shared_anchors = store(
            _repeated_position_bitmaps(
                anchors.drop("check"), count("*").over(Window.partitionBy("hash")) > 1
            )
        )

        joined, lookup_col = join_lookup(
            texts, shared_anchors, {key: col(key) for key in ("doc_id", "text_hash")}
        )
        candidate_docs = joined.filter(col(lookup_col).isNotNull()).select(
            *texts.columns, f"{lookup_col}.positions"
        )
        candidate_windows = candidate_docs.mapInArrow(
            partial(_expand_anchors, window=window), _OCCURRENCE_SCHEMA
        )
        min_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "check"))
        duplicates = materialize(
            _repeated_position_bitmaps(candidate_windows, col("doc_id") > min_doc_id)
        )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_windows_udf(batch: pa.Array, positions: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_bytes(batch, _SLICE_BYTES)
        return pa.concat_arrays(
            [
                _remove_windows(batch[chunk], positions[chunk], window)
                for chunk in chunks
            ]
        )

    return join_document_results(
        docs, duplicates, lambda result: remove_windows_udf("text", result["positions"])
    )


def choose_cover_period(window: int) -> int:
    """Return the largest period that keeps anchors at least a third of a window long, to limit false candidates."""
    return max(
        period
        for period in DIFFERENCE_COVERS
        if period == 1 or 3 * period <= 2 * window
    )


def _repeated_position_bitmaps(
    occurrences: DataFrame, is_duplicate: Column
) -> DataFrame:
    """Aggregate each document's duplicate positions into 64-bit bitmaps."""
    return (
        occurrences.withColumn("repeated", col("settled") | is_duplicate)
        .filter("repeated")
        .groupBy("doc_id", "text_hash", shiftright("position", 6).alias("block"))
        .agg(expr("bit_or(shiftleft(1L, position & 63)) AS bits"))
        .groupBy("doc_id", "text_hash")
        .agg(collect_list(struct("block", "bits")).alias("positions"))
    )


class _FlatWords:
    """The words of a batch of texts, flattened into one array."""

    def __init__(self, texts: pa.Array) -> None:
        self.strings, self.counts = arrays.split_words(texts)
        self.text = arrays.segment_ids(self.counts)
        self.position = arrays.concat_ranges(0, self.counts)

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full n-gram of ``width`` words within their text."""
        return self.position + width <= self.counts[self.text]

    def marked(self, positions: pa.Array) -> np.ndarray:
        """Decode per-text position bitmaps into a boolean mask over the words."""
        blocks = positions.flatten()
        text_offsets = np.repeat(
            arrays.sizes_to_offsets(self.counts)[:-1], arrays.list_sizes(positions)
        )
        bits = np.unpackbits(
            blocks.field("bits").to_numpy().astype("<i8").view(np.uint8),
            bitorder="little",
        )
        block_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
        mask = np.zeros(len(self.text), bool)
        mask[
            (text_offsets + 64 * blocks.field("block").to_numpy())[block_idx] + bit_idx
        ] = True
        return mask

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = np.empty(len(self.strings), np.uint64)
        for chunk in arrays.slice_by_bytes(self.strings, _HASHED_BYTES):
            hashes[chunk] = _word_hashes(self.strings[chunk])
        return hashes


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by mixing each byte with its position and summing the results."""
    data, offsets = arrays.to_byte_buffer(words)
    terms = (arrays.concat_ranges(1, np.diff(offsets)) << 8 | data).view(np.uint64)
    for multiplier in _MULTIPLIERS:
        terms *= np.uint64(multiplier)
        terms ^= terms >> np.uint64(29)
    return np.add.reduceat(terms, offsets[:-1])


def _rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, base: int
) -> np.ndarray:
    """Compute polynomial hashes, modulo 2^64, of the n-grams of ``width`` words at ``starts``."""
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverses = np.full(len(hashes), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return (
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64)


def _rolling_any(mask: np.ndarray, width: int) -> np.ndarray:
    """Return whether any value is true in the trailing window of ``width`` elements ending at each position."""
    prefix_sums = np.concatenate((np.zeros(width, np.int64), np.cumsum(mask)))
    return prefix_sums[width:] > prefix_sums[:-width]


def _iter_sorted_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.slice_by_bytes(batch["text"], _SLICE_BYTES):
            yield batch[chunk].sort_by(
                [("doc_id", "ascending"), ("text_hash", "ascending")]
            )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    period = choose_cover_period(window)
    width = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    for docs in _iter_sorted_slices(batches):
        words = _FlatWords(docs["text"])
        starts = np.flatnonzero(
            in_cover[words.position % period] & words.has_room(width)
        )
        hashes = _rolling_hashes(words.hashes(), starts, width, _MULTIPLIERS[0])
        unique, first_idx, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        yield _build_occurrence_batch(docs, words, starts[first_idx], unique)
        yield _build_occurrence_batch(docs, words, starts[counts[inverse] > 1])


def _expand_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that contain a shared anchor, keeping only each window's first occurrence per text."""
    for docs in _iter_sorted_slices(batches):
        words = _FlatWords(docs["text"])
        has_anchor = _rolling_any(
            words.marked(docs["positions"])[::-1], choose_cover_period(window)
        )[::-1]
        starts, hashes, checksums = _sorted_windows(words, has_anchor, window)
        doc_ids, text_hashes = (
            docs[key].to_numpy()[words.text[starts]] for key in ("doc_id", "text_hash")
        )
        is_new_window = arrays.changes(hashes, checksums)
        in_later_doc = doc_ids > doc_ids[is_new_window][np.cumsum(is_new_window) - 1]
        is_first_in_text = arrays.changes(hashes, checksums, doc_ids, text_hashes)
        is_earliest = is_first_in_text & ~in_later_doc
        yield _build_occurrence_batch(
            docs,
            words,
            starts[is_earliest],
            hashes[is_earliest],
            checksums[is_earliest],
        )
        yield _build_occurrence_batch(
            docs, words, starts[is_first_in_text & in_later_doc]
        )


def _sorted_windows(
    words: _FlatWords, mask: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, hashes and checksums of the windows selected by ``mask``, stably sorted by both hashes."""
    starts = np.flatnonzero(mask & words.has_room(window))
    word_hashes = words.hashes()
    hashes, checksums = (
        _rolling_hashes(word_hashes, starts, window, base) for base in _MULTIPLIERS
    )
    order = np.lexsort((checksums, hashes))
    return starts[order], hashes[order], checksums[order] >> 32


def _build_occurrence_batch(
    docs: pa.RecordBatch,
    words: _FlatWords,
    starts: np.ndarray,
    hashes: np.ndarray | None = None,
    checksums: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Build occurrence rows for the n-grams at ``starts``, flagged as ``settled`` if ``hashes`` is omitted."""
    keys = docs.select(["doc_id", "text_hash"]).take(words.text[starts])
    positions = words.position[starts]
    is_known_duplicate = hashes is None
    if is_known_duplicate:
        hashes = (
            keys["text_hash"].to_numpy() + (keys["doc_id"].to_numpy() << 24) + positions
        )
    return pa.record_batch(
        {
            "hash": hashes,
            "check": np.broadcast_to(checksums, len(starts)).astype(np.int32),
            "settled": np.full(len(starts), is_known_duplicate),
            "doc_id": keys["doc_id"],
            "text_hash": keys["text_hash"],
            "position": positions.astype(np.int32),
        }
    )


def _remove_windows(texts: pa.Array, positions: pa.Array, window: int) -> pa.Array:
    """Remove the windows at ``positions``, along with their other occurrences in the same text."""
    words = _FlatWords(texts)
    is_duplicate = words.marked(positions)
    has_duplicates = arrays.list_sizes(positions) > 0
    candidate_words = _FlatWords(texts.filter(has_duplicates))
    starts, hashes, checksums = _sorted_windows(candidate_words, np.True_, window)
    group_ids = np.cumsum(
        arrays.changes(hashes, checksums, candidate_words.text[starts])
    )
    starts = np.flatnonzero(has_duplicates[words.text])[starts]
    is_duplicate[starts] = np.isin(group_ids, group_ids[is_duplicate[starts]])

    is_removed = _rolling_any(is_duplicate, window)
    n_removed = np.bincount(words.text[is_removed], minlength=len(texts))
    runs = np.flatnonzero(arrays.changes(is_removed, words.text))
    offsets = runs[is_removed[runs]]
    lengths = np.diff(runs, append=len(is_removed))[is_removed[runs]]
    spans = pa.StructArray.from_arrays(
        [words.position[offsets], words.position[offsets] + lengths], ["start", "end"]
    )
    return pa.record_batch(
        {
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed_spans": arrays.to_list_array(
                spans, np.bincount(words.text[offsets], minlength=len(texts))
            ),
            "kept_text": arrays.join_words(
                words.strings.filter(~is_removed), words.counts - n_removed
            ),
        }
    ).to_struct_array()
