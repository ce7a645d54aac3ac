import random
from fractions import Fraction
from itertools import combinations

import pytest

from aquatally.execution import materialize
from aquatally.llm import lines
from aquatally.llm.columns import select_keyed_texts
from aquatally.llm.lines import remove_similar_lines
from tests.llm.support import make_docs_df, generate_words, split_on_whitespace
from tests.support import collect_sorted_rows


def deduplicate_lines_brute_force(rows, threshold):
    seen_sets = []
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = set(split_on_whitespace(line))
            if words and any(
                len(words & other) >= Fraction(str(threshold)) * len(words | other)
                for other in seen_sets
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen_sets.append(words)
        yield doc_id, "\n".join(kept_lines), removed_indices


def check(spark, rows, threshold=0.8):
    result = remove_similar_lines(make_docs_df(spark, rows), threshold)
    assert collect_sorted_rows(result, "doc_id", "text", "removed_lines") == list(
        deduplicate_lines_brute_force(rows, threshold)
    )


@pytest.mark.parametrize(
    ("threshold", "frequent"),
    [(0.5, None), (0.8, None), (1.0, None), (0.5, 1), (0.8, 32)],
)
def test_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, threshold, frequent
):
    monkeypatch.setattr(
        lines, "FREQUENT_WORD_LINES", frequent or lines.FREQUENT_WORD_LINES
    )
    rng = random.Random(threshold)
    base_lines = [
        generate_words(rng, size, "a b c")
        for size in (1, 2, 4, 5, 9, 10, 20, 45, 90, 300)
    ]

    def generate_variant():
        words = [word for word in rng.choice(base_lines) if rng.random() > 0.15]
        words += generate_words(rng, rng.randint(0, 2))
        return rng.choice([" ", "\t "]).join(rng.sample(words, len(words)))

    check(
        spark,
        [
            (doc_id, "\n".join(generate_variant() for _ in range(5)))
            for doc_id in range(80)
        ],
        threshold,
    )


def get_posting_keys(spark, texts, threshold):
    """Return the set of posting keys for each line. The lines must be distinct."""
    jaccard = lines.JaccardThreshold(*Fraction(str(threshold)).as_integer_ratio())
    signatures = lines._compute_signatures(
        select_keyed_texts(make_docs_df(spark, list(enumerate(texts)))),
        jaccard,
        materialize,
    )
    postings = lines._build_postings(signatures, jaccard).join(
        signatures.select("digest", "doc_id"), "digest"
    )
    return [
        set(keys)
        for _, keys in collect_sorted_rows(
            postings.groupBy("doc_id").agg({"word": "collect_set"})
        )
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_sets_share_posting_key_across_paired_prefix_limit(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(lines, "FREQUENT_WORD_LINES", 1)
    monkeypatch.setattr(lines, "MAX_PAIRED_PREFIX", 3)
    word_sets = [set(range(*bounds)) for bounds in combinations(range(25), 2)]
    keys = get_posting_keys(
        spark,
        [" ".join(f"w{i}" for i in word_set) for word_set in word_sets],
        threshold,
    )
    min_similarity = Fraction(str(threshold))
    for (left, left_keys), (right, right_keys) in combinations(
        zip(word_sets, keys, strict=True), 2
    ):
        assert left_keys & right_keys or len(left & right) < min_similarity * len(
            left | right
        )


def test_frequent_prefix_word_postings_are_split_by_next_word(spark, monkeypatch):
    monkeypatch.setattr(lines, "FREQUENT_WORD_LINES", 16)
    texts = [f"w{i} w{j}" for i, j in combinations(range(40), 2)]
    assert len(set().union(*get_posting_keys(spark, texts, 0.8))) == len(texts)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [(1, "a b c d"), (2, "a b c d e\n\n  \na b c"), (3, "b c d e")]
    expected = [(1, "a b c d", 1, 0), (2, "\n  \na b c", 2, 1), (3, "", 1, 1)]
    assert (
        collect_sorted_rows(
            remove_similar_lines(make_docs_df(spark, rows)),
            "doc_id",
            "text",
            "n_lines",
            "n_removed",
        )
        == expected
    )


def test_long_lines_are_compared_without_truncation(spark):
    def make_line(start):
        return " ".join(f"w{i}" for i in range(start, start + 9_000))

    check(spark, [(1, make_line(1_001)), (2, make_line(0)), (3, make_line(2_001))])


def test_duplicate_rows_count_as_one_document_and_null_ids_are_skipped(spark):
    rows = [
        (None, "x y\nx y"),
        (1, "x y\nx y"),
        (1, "x y\nx y"),
        (2, "p q\none"),
        (2, "p q\ntwo"),
    ]
    result = remove_similar_lines(make_docs_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "removed_lines") == [
        (None, []),
        (1, [1]),
        (1, [1]),
        (2, []),
        (2, [0]),
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = lines._verified
    pair_counts = []
    num_copies = 3_000

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(lines, "_verified", count_and_verify)
    common_prefix = " ".join(f"w{i}" for i in range(30))
    result = remove_similar_lines(
        make_docs_df(spark, [(i, f"{common_prefix} {i}") for i in range(num_copies)])
    )
    assert collect_sorted_rows(result.filter("n_removed = 0"), "doc_id") == [(0,)]
    assert sum(pair_counts) < 10 * num_copies


def test_duplicate_document_rows_are_verified_once(spark, monkeypatch):
    original_verify = lines._verified
    match_counts = []

    def verify_and_count(*args):
        match_counts.append(original_verify(*args).count())
        return original_verify(*args)

    monkeypatch.setattr(lines, "_verified", verify_and_count)
    result = remove_similar_lines(
        make_docs_df(spark, [(1, "a b c d\na b c d e")] * 300)
    )
    assert collect_sorted_rows(result.groupBy("text").count()) == [("a b c d", 300)]
    assert match_counts == [1]
