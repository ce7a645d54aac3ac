import random

import pytest

from aquatally.llm.substrings import (
    DIFFERENCE_COVERS,
    choose_cover_period,
    remove_repeated_passages,
)
from tests.llm.support import (
    make_docs_df,
    sort_rows,
    generate_words,
    generate_sentence,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows, setting


def deduplicate_substrings_brute_force(rows, window):
    def get_ngrams(text):
        words = split_on_whitespace(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in reversed(sort_rows(row for row in rows if row[0] is not None)):
        min_doc_ids |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = [
            word
            for i, word in enumerate(split_on_whitespace(text))
            if i not in removed_positions
        ]
        yield doc_id, len(kept_words) + len(removed_positions), len(
            removed_positions
        ), " ".join(kept_words)


def check(spark, rows, window, partitions=3):
    result = remove_repeated_passages(make_docs_df(spark, rows, partitions), window)
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == sort_rows(deduplicate_substrings_brute_force(rows, window))
    return result


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_detects_window_length_passage_at_every_offset_pair(spark):
    rng = random.Random(1)
    period = choose_cover_period(50)
    rows = []
    for pair_index in range(period * period):
        passage = generate_words(rng, 50)
        for copy_index, offset in enumerate(divmod(pair_index, period)):
            rows.append(
                (
                    2 * pair_index + copy_index,
                    " ".join([f"{pair_index}.{copy_index}"] * offset + passage),
                )
            )
    assert collect_sorted_rows(check(spark, rows, 50).groupBy("n_removed").count()) == [
        (0, 961),
        (50, 961),
    ]


def test_keeps_passage_shorter_than_window_and_reports_removed_spans(spark):
    short_text = generate_sentence("short", 49)
    long_text = generate_sentence("long", 60)
    exact_text = generate_sentence("other", 50)
    result = check(
        spark,
        [
            (1, f"{short_text} x {long_text} y {exact_text}"),
            (2, f"{exact_text} {short_text}\n{long_text} end"),
        ],
        50,
    )
    expected_spans = [{"start": 0, "end": 50}, {"start": 99, "end": 159}]
    assert collect_sorted_rows(result, "doc_id", "removed_spans") == [
        (1, []),
        (2, expected_spans),
    ]


@pytest.mark.parametrize(
    ("window", "partitions"), [(1, 2), (5, 1), (12, 5), (50, 1), (50, 7)]
)
def test_spliced_and_repetitive_texts_match_brute_force(spark, window, partitions):
    rng = random.Random(window)
    word_pool = generate_words(rng, 600) + ["la"] * 120 + ["di", "da"] * 60
    rows = []
    for doc_id in rng.sample(range(-50, 50), 60):
        parts = [
            word_pool[
                (start := rng.randrange(len(word_pool))) : start + rng.randint(1, 130)
            ]
            for _ in range(3)
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", " ", "\n", "\t\r "])
                    for part in parts
                    for word in part
                ),
            )
        )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        check(spark, rows, window, partitions)


@pytest.mark.parametrize("partitions", [1, 6])
def test_rows_with_equal_or_null_ids_are_not_deduplicated_against_each_other(
    spark, partitions
):
    passage = generate_sentence("shared", 70)
    other_passage = generate_sentence("own", 70)
    rows = [
        (None, passage),
        (None, other_passage),
        (5, passage),
        (5, passage),
        (5, f"also {passage}"),
        (6, f"{other_passage} {other_passage}"),
    ]
    result = check(
        spark,
        [*rows, (7, f"{passage} and {passage}"), (7, f"{passage} and {passage}")],
        50,
        partitions,
    )
    assert collect_sorted_rows(
        result.filter("n_removed > 0"), "doc_id", "kept_text"
    ) == [(7, "and"), (7, "and")]


def test_splits_only_on_ascii_whitespace_and_does_not_truncate_long_texts(spark):
    suffix = generate_sentence("end", 50)
    check(
        spark,
        [
            (1, suffix),
            (2, suffix.replace(" ", "\u00a0", 1)),
            (3, f"{generate_sentence('long', 400_000)} {suffix}"),
        ],
        50,
    )
