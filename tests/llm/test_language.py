"""Tests for language identification. The unit tests use two synthetic languages."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from aquatally.llm.language import fit_language_model, identify_language
from aquatally.llm.lattice import CHUNK_BYTES, Lattice, PieceTrie
from aquatally.llm.queries import LANGUAGE_VOCABULARY, document_languages, read_table
from aquatally.llm.tokens import read_vocabulary, get_vocabulary_path
from tests.llm.support import make_docs_df, generate_words
from tests.support import frame, collect_sorted_rows, get_sample_data_dir

PIECES = (
    [bytes([byte]) for byte in range(256)]
    + "ab aba ba aa abab bcde é".encode().split()
    + [b"\xff\x00"]
)
SYLLABLES = {"north": "kra vik sten holm bjø", "south": "la mi so ta rí"}


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def generate_text(lang, seed, num_words):
    return " ".join(generate_words(random.Random(seed), num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, seed, 40), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    edge_cases = [*rows[:3], (None, "north"), ("123", "digits"), ("la", None)]
    return frame(spark, "text string, lang string", rows + edge_cases)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(
        labelled, read_vocabulary(get_vocabulary_path(LANGUAGE_VOCABULARY))
    )


def test_lattice_matches_brute_force_enumeration():
    words = [
        b"a",
        b"ababaab",
        b"ab",
        b"abcdabcde",
        b"aaaaaaa",
        "xéy".encode(),
        b"\xff\x00\xff",
    ]
    weights = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T)
    word_counts = np.arange(1, len(words) + 1)
    likelihoods = []
    piece_counts = np.zeros(len(PIECES))
    for word, count in zip(words, word_counts, strict=True):
        probs = np.array(
            [
                np.exp(weights[piece_ids].sum(axis=0))
                for piece_ids in enumerate_segmentations(word)
            ]
        )
        likelihoods.append(probs.sum(axis=0))
        for piece_ids, prob in zip(
            enumerate_segmentations(word), probs[:, 0], strict=True
        ):
            np.add.at(piece_counts, piece_ids, count * prob / likelihoods[-1][0])
    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    np.testing.assert_allclose(lattice.log_likelihoods(weights), np.log(likelihoods))
    np.testing.assert_allclose(
        lattice.expected_counts(weights[:, 0], word_counts), piece_counts
    )


def test_long_word_sums_all_segmentations_without_underflow():
    num_segmentations, next_num_segmentations = 1, 1
    for _ in range(3_000):
        num_segmentations, next_num_segmentations = (
            next_num_segmentations,
            num_segmentations + next_num_segmentations,
        )
    weights = -9.0 * np.array([[len(piece)] for piece in PIECES])
    actual = Lattice(PieceTrie(PIECES), pa.array([b"a" * 3_000])).log_likelihoods(
        weights
    )
    assert actual.item() == pytest.approx(math.log(num_segmentations) - 27_000)


def test_oversized_word_is_scored_in_chunks_without_truncation():
    weights = -9.0 * np.array([[len(piece)] for piece in PIECES])
    lattice = Lattice(
        PieceTrie(PIECES), pa.array([b"a" * CHUNK_BYTES, b"a" * 250 * CHUNK_BYTES])
    )
    single_chunk_score, multi_chunk_score = lattice.log_likelihoods(weights)[:, 0]
    assert multi_chunk_score == pytest.approx(250 * single_chunk_score)


def test_predicts_language_or_undetermined_for_text_without_letters(spark, model):
    mostly_south = (
        f"{generate_text('north', 1, 3_000)} {generate_text('south', 2, 200_000)}"
    )
    south_with_hex = f"{generate_text('south', 99, 9)} {'7f3a' * 500}"
    texts = [
        generate_text("north", 99, 5).upper(),
        south_with_hex,
        mostly_south,
        None,
        "",
        "42 ?!",
    ]
    actual = collect_sorted_rows(
        identify_language(make_docs_df(spark, enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    high_score = pytest.approx(1.0, abs=0.01)
    assert [row[1:] for row in actual] == [
        ("north", high_score),
        ("south", high_score),
        ("south", high_score),
        *[("und", 0.0)] * 3,
    ]


def test_unseen_language_scores_low(spark, model):
    docs = make_docs_df(
        spark,
        [(1, "Это предложение написано на языке, которого модель никогда не видела.")],
    )
    ((lang, score),) = collect_sorted_rows(
        identify_language(docs, model), "lang_pred", "score"
    )
    assert lang in SYLLABLES
    assert score < 0.5


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    labelled,
):
    sampled_model, duplicated_model, full_model = (
        fit_language_model(train_df, PIECES, texts_per_language=sample_size, passes=1)
        for train_df, sample_size in (
            (labelled, 4),
            (labelled.union(labelled).repartition(5), 4),
            (labelled, 20),
        )
    )
    assert sampled_model.languages == ("north", "south")
    np.testing.assert_allclose(sampled_model.weights, duplicated_model.weights)
    assert not np.allclose(sampled_model.weights, full_model.weights)


def test_predicts_first_language_on_tie_and_undetermined_without_labels(spark):
    tied_df = frame(
        spark, "text string, lang string", [("abab aba", "b"), ("abab aba", "a")]
    )
    for train_df, expected in (
        (tied_df, ("a", pytest.approx(0.5, abs=0.01))),
        (tied_df.limit(0), ("und", 0.0)),
    ):
        predictions = identify_language(
            make_docs_df(spark, [(1, "abab aba")]),
            fit_language_model(train_df, PIECES, passes=1),
        )
        assert collect_sorted_rows(predictions, "lang_pred", "score") == [expected]


def test_query_is_accurate_on_holdout_set_without_label_leakage(spark, tmp_path):
    docs = read_table(spark, get_sample_data_dir("sf0.01"), "documents")
    holdout_predicate = expr("crc32(string(doc_id)) % 4 = 2")
    mislabelled = docs.withColumn(
        "lang", when(holdout_predicate, "wrong").otherwise(col("lang"))
    )
    mislabelled.write.parquet(f"{tmp_path}/documents.parquet")
    result = (
        document_languages(spark, str(tmp_path))
        .join(docs, "doc_id")
        .filter(col("held_out") == holdout_predicate)
    )
    outcomes = collect_sorted_rows(
        result.selectExpr("held_out", "lang = lang_pred AND score BETWEEN 0.5 AND 1")
    )
    assert len(outcomes) == docs.count()
    assert (
        np.mean([is_correct for is_held_out, is_correct in outcomes if is_held_out])
        >= 0.99
    )
