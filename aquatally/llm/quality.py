"""Score document quality with weak supervision, using only DataFrame functions.

Each rule votes good, votes bad, or abstains. No labels are needed: each rule's vote probabilities on good and bad
documents are estimated from the agreement between rules, using the expectation-maximization algorithm of Dawid and
Skene (1979). Documents are then filtered on their posterior probability of being good, so a single noisy rule does
not drop a document, as it would if all rules had to pass.

The model is fitted without sampling. It needs only the document count for each vote pattern, and n rules produce
at most 3 ** n patterns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    right,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from aquatally.execution import collect_bounded
from aquatally.llm.columns import (
    has_word,
    let,
    lines,
    record,
    sliding_windows,
    with_struct_fields,
    words,
)

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it was with as be on "
    "der die und den von zu das mit des ist nicht im dem ein eine "
    "de la le et les en un du une que est pour qui dans "
    "el y los del se las por con no una su para"
).split()

_CAPITAL_WORD = r"[^\s\p{L}]*+\p{Lu}[^\s\p{Ll}]++"
_PLAIN_WORD = r"""["'(“„«¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?"')”»]{0,3}+"""
_SENTENCE_END = r"""[.!?。！？]["')”»]*\s*$"""


@dataclass(frozen=True)
class QualityRule:
    """A labelling function defined by SQL conditions on text metrics. ``bad_if`` takes precedence if both hold."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote: -1 (bad), 0 (abstain) or 1 (good)."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words + 2"),
    QualityRule("capitals", "n_capital_words > 0.5 * n_words"),
    QualityRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    QualityRule(
        "plain_words",
        "n_plain_words < 0.6 * n_words - 3",
        "n_plain_words > 0.8 * n_words",
    ),
    QualityRule(
        "stop_words",
        "n_words >= 50 AND n_stop_words < 0.05 * n_words",
        "n_stop_words > 0.15 * n_words",
    ),
    QualityRule(
        "sentences", "n_ended_lines < 0.5 * n_lines", "n_ended_lines > 0.9 * n_lines"
    ),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_words", "n_repeat_words > 0.2 * n_words"),
    QualityRule("variety", "n_distinct_words < pow(n_words, 0.75)"),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the text metrics used by the quality rules. All are 0 for null or empty text.

    - n_words, and word_chars, their total length in code points;
    - n_distinct_words, n_stop_words, n_capital_words (uppercase with no lowercase letters) and n_plain_words
      (alphabetic, at most the first letter uppercase, with optional surrounding punctuation);
    - n_symbols, the number of ``#*$%&|<>`` characters;
    - n_lines containing a word, of which n_ended_lines end a sentence and n_dup_lines duplicate an earlier line;
    - n_repeat_words, the number of words covered by 5-grams that occur more than once in the text.
    """
    text = coalesce("text", lit(""))

    def count_words(pattern: str) -> Column:
        return regexp_count(text, lit(rf"(?<!\S){pattern}(?!\S)"))

    def build_metrics(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(concat_ws("", parts.words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": let(
                sliding_windows(parts.words, REPEAT_WINDOW, xxhash64),
                _count_repeated_ngram_words,
            ),
            "n_distinct_words": size(array_distinct(parts.words)),
            "n_stop_words": size(
                F.filter(parts.words, lambda word: word.isin(STOP_WORDS))
            ),
            "n_capital_words": count_words(_CAPITAL_WORD),
            "n_plain_words": count_words(_PLAIN_WORD),
            "n_lines": size(parts.lines),
            "n_ended_lines": size(
                F.filter(
                    parts.lines, lambda line: right(line, lit(8)).rlike(_SENTENCE_END)
                )
            ),
        }
        return record(**{name: count.cast("bigint") for name, count in counts.items()})

    return with_struct_fields(
        docs,
        let(
            record(words=words(text), lines=F.filter(lines(text), has_word)),
            build_metrics,
        ),
    )


def fails_base_check() -> Column:
    """Return whether the text metrics mark a document as too short or too repetitive, regardless of rule votes."""
    return expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's vote probabilities on good and bad documents."""

    rules: Sequence[QualityRule]
    good_share: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        accuracy_by_rule = {}
        for rule, good, bad in zip(self.rules, self.on_good, self.on_bad, strict=True):
            p_correct = self.good_share * good[GOOD] + (1 - self.good_share) * bad[BAD]
            p_incorrect = (
                self.good_share * good[BAD] + (1 - self.good_share) * bad[GOOD]
            )
            accuracy_by_rule[rule.name] = p_correct / (p_correct + p_incorrect)
        return accuracy_by_rule

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good to bad) of each possible vote, per rule."""
        likelihoods = zip(self.on_good, self.on_bad, strict=True)
        return [
            {vote: math.log(good[vote] / bad[vote]) for vote in VOTES}
            for good, bad in likelihoods
        ]

    def prior_log_odds(self) -> float:
        """Return the prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))


def fit_label_model(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from the text metrics of all documents that pass the base check."""
    pattern_counts = (
        metrics.filter(~fails_base_check())
        .groupBy(array(*(rule.vote() for rule in rules)))
        .count()
    )
    return estimate_label_model(
        {tuple(pattern): count for pattern, count in collect_bounded(pattern_counts)},
        rules,
    )


def estimate_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rules: Sequence[QualityRule]
) -> LabelModel:
    """Run expectation-maximization on the document counts per vote pattern until convergence.

    A pattern is initialized as good if no rule votes bad. Returns the prior if there are no documents.
    """
    p_good = {pattern: float(BAD not in pattern) for pattern in pattern_counts}
    while True:
        model = _maximization_step(pattern_counts, p_good, rules)
        prior, evidence = model.prior_log_odds(), model.evidence()
        previous, p_good = p_good, {
            p: _sigmoid(prior + sum(e[v] for e, v in zip(evidence, p, strict=True)))
            for p in p_good
        }
        if all(
            abs(p_good[pattern] - previous[pattern]) < 1e-6
            for pattern in pattern_counts
        ):
            return model


def score_quality(
    metrics: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add base_failed, kept, quality (the posterior probability) and objections (the rules that voted bad).

    A document is kept if it passes the base check and its quality is at least ``min_quality``. Null and empty texts
    fail that check. Only the metric columns are used, so ids may be null or duplicated.
    """
    log_odds = lit(model.prior_log_odds())
    for rule, evidence in zip(model.rules, model.evidence(), strict=True):
        log_odds += array(*(lit(evidence[vote]) for vote in VOTES))[rule.vote() + 1]
    quality = 1 / (1 + exp(-log_odds))
    result = record(
        base_failed=fails_base_check(),
        kept=~fails_base_check() & (quality >= min_quality),
        quality=quality,
        objections=array_compact(
            array(*(when(rule.vote() == BAD, rule.name) for rule in model.rules))
        ),
    )
    return with_struct_fields(metrics, result)


def _count_repeated_ngram_words(hashes: Column) -> Column:
    """Count the words covered by n-grams with duplicate hashes. The sort is skipped if all hashes are unique."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(ngrams, i - 1).hash == ngram.hash) | (
                get(ngrams, i + 1).hash == ngram.hash
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    sorted_ngrams = sort_array(
        transform(hashes, lambda ngram_hash, i: record(hash=ngram_hash, start=i))
    )
    all_unique = size(array_distinct(hashes)) == size(hashes)
    return when(all_unique, 0).otherwise(
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )


def _maximization_step(
    pattern_counts: Mapping[tuple[int, ...], int],
    p_good: Mapping[tuple[int, ...], float],
    rules: Sequence[QualityRule],
) -> LabelModel:
    """Re-estimate the model parameters from each vote pattern's posterior probability of being good."""

    def estimate_likelihoods(
        true_label: int, class_counts: Mapping[tuple[int, ...], float]
    ) -> list[dict[int, float]]:
        # Pseudocounts favour the correct vote, which breaks the symmetry between the two classes.
        vote_counts = [{true_label: 1.0, ABSTAIN: 1.0, -true_label: 0.1} for _ in rules]
        for pattern, count in class_counts.items():
            for counts, vote in zip(vote_counts, pattern, strict=True):
                counts[vote] += count
        return [
            {vote: count / sum(counts.values()) for vote, count in counts.items()}
            for counts in vote_counts
        ]

    good_counts = {
        pattern: count * p_good[pattern] for pattern, count in pattern_counts.items()
    }
    bad_counts = {
        pattern: count - good_counts[pattern]
        for pattern, count in pattern_counts.items()
    }
    prior = (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2)
    return LabelModel(
        tuple(rules),
        prior,
        estimate_likelihoods(GOOD, good_counts),
        estimate_likelihoods(BAD, bad_counts),
    )


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
