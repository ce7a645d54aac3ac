"""Test quality scoring. The low-quality texts are synthetic."""

import random
from collections import Counter

import pytest

from aquatally.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    QualityRule,
    estimate_label_model,
    fit_label_model,
    score_quality,
    compute_text_metrics,
)
from tests.llm.support import make_docs_df, generate_words, split_on_whitespace
from tests.support import collect_sorted_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_sentence(seed, num_words=90):
    words = generate_words(random.Random(seed), num_words)
    return " ".join("the" if i % 4 == 1 else word for i, word in enumerate(words)) + "."


def judged(spark, texts):
    metrics_df = compute_text_metrics(make_docs_df(spark, enumerate(texts)))
    return score_quality(metrics_df, fit_label_model(metrics_df))


def test_base_metrics_match_reference(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        "x\nx\nx \n\n\nx\r",
        "😀 é\u00a0<b> 5$ \x1c",
    ]
    texts += ["a b c " * 60_000]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t"], k=rng.randint(0, 70)))
        for _ in range(200)
    ]
    actual = collect_sorted_rows(
        compute_text_metrics(make_docs_df(spark, enumerate(texts))),
        "doc_id",
        *BASE_METRICS,
    )
    assert [row[1:] for row in actual] == [reference_metrics(text) for text in texts]


def test_label_model_recovers_rule_accuracies_without_ground_truth():
    rng = random.Random(5)
    accuracies = {"sharp": 0.95, "sound": 0.85, "fair": 0.75, "dull": 0.55}

    def sample_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        )
        return tuple(vote if rng.random() < 0.7 else ABSTAIN for vote in votes)

    pattern_counts = Counter(
        sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(50_000)
    )
    model = estimate_label_model(
        pattern_counts, [QualityRule(name, "false") for name in accuracies]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_drops_low_quality_documents_but_tolerates_one_unreliable_rule_failure(spark):
    texts_by_category = {
        "clean": [generate_sentence(seed) for seed in range(150)],
        "unfinished": [generate_sentence(seed)[:-1] for seed in range(30)],
        "shouted": [
            generate_sentence(seed).upper().replace(" ", "!! ") for seed in range(8)
        ],
        "symbols": [generate_sentence(seed).replace(" ", "$$$ ") for seed in range(8)],
        "menu": [
            generate_sentence(seed).replace(" the", "").replace(" ", " | ")
            for seed in range(8)
        ],
    }
    corpus = [text for texts in texts_by_category.values() for text in texts]
    actual = collect_sorted_rows(judged(spark, corpus), "doc_id", "kept", "objections")
    assert [is_kept for _, is_kept, _ in actual] == [True] * 180 + [False] * 24
    assert actual[150][2] == ["sentences"]


def test_clean_corpus_keeps_all_documents_that_pass_base_check(spark):
    repeated_phrase = "one two three four five"
    at_limit, over_limit = (
        f"{repeated_phrase} {generate_sentence(1, num_words)} {repeated_phrase}"
        for num_words in (40, 39)
    )
    texts = [
        None,
        "",
        generate_sentence(0, 9),
        over_limit,
        generate_sentence(0, 10),
        at_limit,
        *(generate_sentence(seed) for seed in range(40)),
    ]
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            judged(spark, texts), "doc_id", "base_failed", "kept"
        )
    ]
    assert actual == [(True, False)] * 4 + [(False, True)] * 42
