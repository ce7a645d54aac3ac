"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that are too long.

Pieces longer than a third of the capacity are considered large, and at most two fit in a sequence. They are paired
greedily: the longest is matched with the longest remaining piece that fits. Smaller pieces are then packed using
best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned from a histogram of lengths, and each piece
is assigned a position by its rank within its length. This is equivalent to a single pass over the whole corpus,
wastes no space at partition boundaries, and collects at most ``capacity`` counts to the driver.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aquatally.execution import (
    broadcast_if_small,
    literal_dataframe,
    distinct_values,
    collect_bounded,
    materialize,
)

# Rank pieces of the same length in shards, so that a common length does not skew a single task.
MIN_SHARDS = 64
PIECES_PER_SHARD = 1 << 17


class Placement(NamedTuple):
    """Assigns ``count`` equal-length pieces, from ``first_rank`` on, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add a contiguous, zero-based sequence_id and an offset within that sequence to each piece.

    The input needs the columns doc_id, piece and length, as produced by ``tokenize_and_chunk``. Pieces of equal
    length are ranked by a hash of doc_id and piece, so the result is independent of partitioning. Duplicate rows
    and rows with a null id each get their own position; their order depends on the storage layout only under heavy
    skew. Raises ValueError if a length is null or outside the range 1 to ``capacity``.
    """
    pieces = materialize(pieces)
    counts = dict(collect_bounded(pieces.groupBy("length").count(), capacity))
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    shard = _shard_id(pieces, max(counts.values(), default=0))
    sharded = pieces.select(struct("*").alias("row"), "length", shard.alias("shard"))
    offset_window = (
        Window.partitionBy("length")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_offsets = materialize(
        sharded.groupBy("length", "shard")
        .count()
        .select(
            "length",
            "shard",
            coalesce(F.sum("count").over(offset_window), lit(0)).alias("before"),
        )
    )
    rank_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = (
        sharded.withColumn("place", row_number().over(rank_window))
        .join(broadcast_if_small(shard_offsets), ["length", "shard"])
        .selectExpr("row", "length", "before + place - 1 AS rank")
    )

    # Each length produces only a few runs, so the number of placements is bounded by the capacity alone.
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    placements = literal_dataframe(
        pieces.sparkSession, plan_placements(counts, capacity), schema
    )
    assigned = ranked.join(broadcast(placements), "length").filter(
        "rank >= first_rank AND rank < first_rank + count"
    )
    row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + (rank - first_rank) div each"))
        .withField("offset", expr("first_offset + (rank - first_rank) % each * length"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ids, length, and the ordered doc_ids and offsets of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_placements(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the bin-packing plan from the number of pieces of each length."""
    pending, placements, runs = Counter(counts), [], []
    n_sequences = 0

    def assign(length: int, run: _SequenceRun, per_sequence: int) -> _SequenceRun:
        count = run.count * per_sequence
        placements.append(
            Placement(
                length,
                counts[length] - pending[length],
                count,
                run.first,
                per_sequence,
                capacity - run.gap,
            )
        )
        pending[length] -= count
        return run._replace(gap=run.gap - per_sequence * length)

    def allocate_run(count: int) -> _SequenceRun:
        nonlocal n_sequences
        n_sequences += count
        return _SequenceRun(capacity, n_sequences - count, count)

    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    while large_lengths:
        length = large_lengths.pop()
        if 2 * length <= capacity and pending[length] > 1:
            insort(runs, assign(length, allocate_run(pending[length] // 2), 2))
        while pending[length] and (
            n_candidates := bisect_left(large_lengths, capacity - length + 1)
        ):
            pair_length = large_lengths[n_candidates - 1]
            insort(
                runs,
                assign(
                    pair_length,
                    assign(
                        length,
                        allocate_run(min(pending[length], pending[pair_length])),
                        1,
                    ),
                    1,
                ),
            )
            if not pending[pair_length]:
                del large_lengths[n_candidates - 1]
        if pending[length]:
            insort(runs, assign(length, allocate_run(pending[length]), 1))

    for length in sorted(+pending, reverse=True):
        while pending[length]:
            # The best-fit sequence remains the best fit after receiving a piece, so assign as many as it can hold.
            best_fit = bisect_left(runs, (length,))
            run = (
                runs.pop(best_fit)
                if best_fit < len(runs)
                else allocate_run(-(-pending[length] // (capacity // length)))
            )
            per_sequence = min(run.gap // length, pending[length])
            n_filled = min(run.count, pending[length] // per_sequence)
            insort(runs, assign(length, run._replace(count=n_filled), per_sequence))
            if n_filled < run.count:
                insort(
                    runs,
                    _SequenceRun(run.gap, run.first + n_filled, run.count - n_filled),
                )
    return placements


def _shard_id(pieces: DataFrame, max_pieces_per_length: int) -> Column:
    """Shard materialized pieces by key hash, or by file name and row index for lengths skewed by duplicate keys."""
    n_shards = lit(max(MIN_SHARDS, max_pieces_per_length // PIECES_PER_SHARD))
    key_shard = pmod(xxhash64("doc_id", "piece"), n_shards)
    limit = 4 * PIECES_PER_SHARD
    if max_pieces_per_length <= limit:
        return key_shard
    skewed_lengths = distinct_values(
        pieces.groupBy("length", key_shard).count().filter(col("count") > limit),
        "length",
    )
    file_metadata = pieces.metadataColumn("_metadata")
    position_shard = pmod(
        xxhash64(file_metadata["file_name"], file_metadata["row_index"]), n_shards
    )
    return when(col("length").isin(skewed_lengths), position_shard).otherwise(key_shard)
