"""Tests for contamination detection, using synthetic benchmark items and corrupted excerpts of them."""

import random
from itertools import product

import numpy as np
import pytest

from aquatally.llm import contamination, qgrams
from aquatally.llm.contamination import flag_contaminated
from aquatally.llm.lines import remove_similar_lines
from aquatally.llm.qgrams import PassageIndex
from aquatally.llm.queries import benchmark_quotations, read_table
from tests.llm.support import make_docs_df, generate_sentence
from tests.support import frame, collect_sorted_rows, get_sample_data_dir


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using the full DP table."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(passage, start=1):
        row = np.concatenate(
            ([i], np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char))))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def corrupt_text(rng, text, num_edits, edit_ops):
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(text)), rng.choice(
            edit_ops
        )
        text = text[:pos] + num_inserted * "#" + text[pos + num_deleted :]
    return text


def make_benchmark_df(spark, items):
    return frame(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize("error_rate", [0.0, 0.1, 0.25])
@pytest.mark.parametrize("small_steps", [False, True])
def test_index_returns_exactly_the_matches_within_max_edit_distance(
    monkeypatch, error_rate, small_steps
):
    if small_steps:
        for name, size in {
            "_SPAN_CHARS": 900,
            "_SPAN_HITS": 50,
            "_ALIGNED_AT_ONCE": 64,
        }.items():
            monkeypatch.setattr(qgrams, name, size)
    rng = random.Random(7)
    passages = [
        generate_sentence(length, 60)[:length]
        for length in (9, 30, 39, 40, 64, 99, 100)
    ] + ["ab" * 25]
    texts = ["", "ab" * 400, passages[-2][:50], passages[-2][50:]]
    for passage in passages:
        for edit_ops in ([(1, 0)], [(0, 1)], [(1, 1)], [(1, 0), (0, 1), (1, 1)]):
            corrupted = corrupt_text(
                rng,
                passage,
                int(len(passage) * error_rate) + rng.randint(0, 1),
                edit_ops,
            )
            texts.append(
                generate_sentence(rng.random(), rng.randint(0, 9))[:-1]
                + corrupted
                + rng.choice(["", " and more"])
            )
    pairs = product(enumerate(texts), enumerate(passages))
    distances = [
        (t, p, min_substring_edit_distance(passage, text))
        for (t, text), (p, passage) in pairs
    ]
    expected = [
        (t, p, edits)
        for t, p, edits in distances
        if edits <= len(passages[p]) * error_rate + 1e-9
    ]
    assert (
        list(zip(*PassageIndex(passages, error_rate).search(texts), strict=True))
        == expected
    )


def test_index_finds_match_with_worst_case_qgram_corruption():
    passage = generate_sentence("even", 60)[:100]
    corrupted = "".join(
        "#" if pos % 9 == 8 and pos < 90 else char for pos, char in enumerate(passage)
    )
    assert [
        values.tolist() for values in PassageIndex([passage], 0.1).search([corrupted])
    ] == [[0], [0], [10]]


@pytest.mark.parametrize("block_chars", [contamination.BLOCK_CHARS, 2_000])
def test_flags_only_full_partial_and_fuzzy_matches(spark, monkeypatch, block_chars):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
    short_item = generate_sentence("short", 12)
    long_item = generate_sentence("long", 200)
    null_id_item = generate_sentence("nameless", 12)
    items = [
        (1, short_item),
        (2, long_item),
        (3, short_item),
        (3, short_item),
        (4, "the"),
        (5, None),
        (None, null_id_item),
    ]
    rows = [
        (
            1,
            f"{generate_sentence('filler', 200_000)} {short_item.upper().replace(' ', ' \n ')}",
        ),
        (2, f"the {long_item[333:490]}"),
        (3, f"{short_item[:20]}##{short_item[21:]} {long_item[:60]}"),
        (4, f"the {generate_sentence('clean', 500)}"),
        (4, null_id_item),
        # This excerpt contains no full 75-character window, but does contain a full word n-gram.
        (5, long_item[333:413]),
        (None, long_item),
    ]
    flagged = flag_contaminated(
        make_docs_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(
        flagged, "doc_id", "contaminated", "item_ids", "edits"
    ) == [
        (None, True, [2], 0),
        (1, True, [1, 3], 0),
        (2, True, [2], 0),
        (3, True, [1, 2, 3], 0),
        (4, False, [], None),
        (4, True, [], 0),
        (5, True, [2], 0),
    ]


def test_flags_every_eight_word_ngram_but_no_clean_text(spark):
    item = generate_sentence("runs", 60)
    words = item.split()
    ngrams = [" ".join(words[start : start + 8]) for start in range(len(words) - 7)]
    clean_texts = [generate_sentence(seed, 300) for seed in range(50)] + [
        " ".join(words[:4]),
        " ".join(reversed(words)),
    ]
    flagged = flag_contaminated(
        make_docs_df(spark, list(enumerate(ngrams + clean_texts))),
        make_benchmark_df(spark, [(1, item)]),
    )
    # Passages are extended to at least 30 characters, so a shorter n-gram costs one edit per missing character.
    expected = [max(0, 30 - len(ngram)) for ngram in ngrams] + [None] * len(clean_texts)
    assert collect_sorted_rows(flagged, "doc_id", "edits") == list(enumerate(expected))


def test_detects_item_after_line_dedup_removes_its_middle_line(spark):
    head = generate_sentence("head", 4)
    middle = generate_sentence("middle", 30)
    tail = generate_sentence("tail", 8)
    item = f"{head}\n{middle}\n{tail}"
    rows = [
        (
            doc_id,
            f"{generate_sentence(doc_id, 40)} {item} {generate_sentence(-doc_id, 40)}",
        )
        for doc_id in (1, 2)
    ] + [(3, generate_sentence(3, 80))]
    deduplicated = remove_similar_lines(make_docs_df(spark, rows))
    flagged = flag_contaminated(deduplicated, make_benchmark_df(spark, [(7, item)]))
    assert collect_sorted_rows(flagged, "doc_id", "n_removed", "item_ids") == [
        (1, 0, [7]),
        (2, 1, [7]),
        (3, 0, []),
    ]


def test_detects_short_word_and_unspaced_excerpts_at_any_offset(spark):
    rng = random.Random(7)
    short_word_item = " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60))
    unspaced_item = "".join(chr(0x4E00 + rng.randrange(2_000)) for _ in range(150))
    rows = [
        (1, short_word_item[start : start + 31])
        for start in range(0, len(short_word_item) - 30, 2)
    ]
    rows += [(2, unspaced_item[start : start + 75]) for start in range(76)] + [
        (3, short_word_item[:15])
    ]
    flagged = flag_contaminated(
        make_docs_df(spark, rows),
        make_benchmark_df(spark, [(1, short_word_item), (2, unspaced_item)]),
    )
    assert set(collect_sorted_rows(flagged, "doc_id", "edits")) == {
        (1, 0),
        (2, 0),
        (3, None),
    }


def test_word_ngrams_and_character_windows_have_separate_edit_thresholds(spark):
    item = " ".join(letter * 5 for letter in "abcdefghijklmnopqrstuvwxyz")
    cases = [(47, 2), (47, 4), (47, 5), (75, 7), (75, 8)]
    rows = [
        (edits, item[:36] + "#" * edits + item[36 + edits : length])
        for length, edits in cases
    ]
    flagged = flag_contaminated(
        make_docs_df(spark, rows), make_benchmark_df(spark, [(1, item)])
    )
    assert collect_sorted_rows(flagged, "doc_id", "edits") == [
        (2, 2),
        (4, 4),
        (5, None),
        (7, 7),
        (8, None),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    flagged = flag_contaminated(
        make_docs_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(flagged, "contaminated") == [(False,)]


def test_query_flags_contaminated_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    items = [
        text
        for (text,) in collect_sorted_rows(
            read_table(spark, data_dir, "benchmark"), "text"
        )
    ]
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            benchmark_quotations(spark, data_dir).filter("contaminated"), "doc_id"
        )
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert len(flagged_ids - exact_match_ids) <= 0.1 * len(exact_match_ids)
