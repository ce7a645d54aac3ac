import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aquatally.execution import materialize
from aquatally.llm import packing, tokens
from aquatally.llm.packing import assemble_sequences, pack_pieces, plan_placements
from aquatally.llm.queries import TOKENIZER, packed_pieces, read_table
from aquatally.llm.tokens import tokenize_and_chunk, get_vocabulary_path
from tests.llm.support import make_docs_df, sort_rows, generate_sentence
from tests.support import frame, collect_sorted_rows, get_sample_data_dir, setting


def pack_sequentially(lengths, capacity):
    """Pack pieces into bins one at a time, as a reference implementation of the algorithm."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            bins[-1].append(large_lengths.pop(len(candidates) - 1))
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            bin_items for bin_items in bins if sum(bin_items) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def reference_chunks(rows, capacity, tokenizer_name=TOKENIZER):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence_id, offset, length) rows, asserting there are no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=90)
        )
    )
)
def test_histogram_packing_matches_sequential_packing(case):
    capacity, lengths = case
    placements, ranks = [], []
    for (
        length,
        first_rank,
        count,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_placements(Counter(lengths), capacity):
        placements += [
            (
                first_sequence + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for i in range(count)
        ]
        ranks += [(length, first_rank + i) for i in range(count)]
    assert sorted(ranks) == sorted(
        (length, lengths[:i].count(length)) for i, length in enumerate(lengths)
    )
    assert get_sequence_lengths(placements) == sorted(
        map(sum, pack_sequentially(lengths, capacity))
    )


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_for_mixed_whitespace_and_scripts(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5_000)
    rng = random.Random(2)
    fragments = [
        *"    \n\t\r\x00\x1c\x85\u00a0\u1680\u2003\u3000’'.é水😀",
        "'s",
        "'ll",
        "word",
        "42",
        "<|endoftext|>",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 30)))) for i in range(1_500)
    ]
    rows += [
        (None, None),
        (1, rows[1][1]),
        (-1, generate_sentence("long", 20_000)),
        (-2, "x" * 9_000),
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"):
        pieces = collect_sorted_rows(
            tokenize_and_chunk(
                make_docs_df(spark, rows), get_vocabulary_path(name), capacity=16
            )
        )
    assert pieces == sort_rows(reference_chunks(rows, 16, name))


def test_assembled_sequences_preserve_all_rows_including_duplicates(spark):
    rows = (
        [(i, generate_sentence(i, i % 23)) for i in range(60)]
        + [(7, "again")] * 30
        + [(None, None)] * 2
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(
            make_docs_df(spark, rows), get_vocabulary_path(TOKENIZER), 32
        ),
        32,
    )
    actual = []
    for _, ids, length, doc_ids, offsets in collect_sorted_rows(
        assemble_sequences(packed_df)
    ):
        assert len(ids) == 4 * length <= 4 * 32
        ends = [*offsets[1:], length]
        actual += [
            (doc_id, ids[4 * start : 4 * end])
            for doc_id, start, end in zip(doc_ids, offsets, ends, strict=True)
        ]
    assert sort_rows(actual) == sort_rows(
        (piece[0], piece[-1]) for piece in reference_chunks(rows, 32)
    )


def test_placements_are_independent_of_partitioning_and_extra_columns(spark):
    rows = [(i, 0, i * i % 10 + 1, "kept", "replaced") for i in range(300)]
    pieces = frame(
        spark,
        "doc_id bigint, piece int, length bigint, rank string, Offset string",
        rows,
    )
    single_partition_result, multi_partition_result = (
        pack_pieces(pieces.repartition(n), 10) for n in (1, 5)
    )
    assert single_partition_result.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "offset",
        "sequence_id",
    ]
    assert collect_sorted_rows(single_partition_result) == collect_sorted_rows(
        multi_partition_result
    )


def test_skewed_key_is_spread_across_shards_and_fully_packed(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 10)
    pieces = materialize(
        frame(
            spark,
            "doc_id bigint, piece int, length bigint",
            [(None, 0, 5)] * 400 + [(1, 0, 9)],
        )
    )
    assert pieces.select(packing._shard_id(pieces, 400)).distinct().count() > 50
    assert (
        get_sequence_lengths(
            collect_sorted_rows(
                pack_pieces(pieces, 10), "sequence_id", "offset", "length"
            )
        )
        == [9] + [10] * 200
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            frame(spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]),
            10,
        )


def test_query_matches_sequential_packing_on_sample_data(spark):
    docs = collect_sorted_rows(
        read_table(spark, get_sample_data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in reference_chunks(docs, 1024)
    ]
    result = packed_pieces(spark, get_sample_data_dir("sf0.001"))
    assert (
        collect_sorted_rows(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = get_sequence_lengths(
        collect_sorted_rows(result, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == sorted(
        map(sum, pack_sequentially([piece[3] for piece in expected], 1024))
    )
