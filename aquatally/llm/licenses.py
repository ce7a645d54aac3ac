"""Detect license notices in documents with a trained paragraph classifier.

A multinomial logistic regression on binary unigram and bigram features labels each paragraph as a license family,
an unknown license, or non-license text. It is trained on standard notices, with paragraphs sampled from the corpus
as negative examples. A held-out set calibrates the softmax temperature and a minimum confidence that keeps unseen
licenses from being assigned to a known family. A family is reported only if the paragraph also contains most of
one of its templates. All other notices are reported as unknown.

The scan is a single per-row Spark SQL expression with the weights embedded as a literal, so it needs no shuffle.
"""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    col,
    collect_list,
    concat_ws,
    crc32,
    exists,
    exp,
    explode,
    lit,
    log,
    lower,
    percentile,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from aquatally.execution import (
    Store,
    nested_literal,
    literal_dataframe,
    distinct_values,
    collect_bounded,
    working_tables,
)
from aquatally.llm.columns import (
    let,
    lines,
    record,
    sliding_windows,
    with_struct_fields,
)
from aquatally.llm.notices import (
    LICENSE_FAMILIES,
    NONE,
    UNKNOWN,
    LicenseFamily,
    generate_labelled_notices,
)
from aquatally.llm.sampling import sample_per_label

# Minimum fraction of a template's unigrams and bigrams that a paragraph must contain to match it.
MIN_TEMPLATE_MATCH = 0.7
# Fraction of unseen licenses that the calibrated confidence threshold must exclude from the known families.
UNKNOWN_RECALL = 0.95

# Stop words. N-grams made up only of these words are too common to use as features.
_FUNCTION_WORDS = frozenset(
    "a all an and any are as at be by c de for has have in into is it los may no not of on or s that the this to v"
    " was with you 0 1 2 3 4".split()
)
# The corpus sample is unlabelled, so paragraphs that could be notices are excluded from the negative examples.
_NOTICE_CANDIDATE_PATTERN = r"(?i)licen[cs]|copyright|©|rights|rechte|droits|derechos|permission|redistribut|public domain|spdx"
_TEMPERATURES = [2 ** (step / 4) for step in range(-4, 9)]


@dataclass(frozen=True)
class LicenseModel:
    """A license classifier. ``weights`` maps each feature to its coefficients, one per entry in ``labels``."""

    labels: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]
    temperature: float = 1.0
    min_confidence: float = 0.5

    def classify(self, paragraph: Column) -> Column:
        """Return the license (a family or "unknown"), confidence and template_match, or null for non-license text."""
        # Every feature contains one of these words, and a paragraph with no features is non-license text.
        vocabulary = sorted(
            {word for ngram in self.weights for word in ngram.split()} - _FUNCTION_WORDS
        )

        def classify_ngrams(ngrams: Column) -> Column:
            prediction = let(self.logits(ngrams), self.best_guess)
            return let(
                prediction,
                lambda pred: when(pred.label != NONE, self._confirmed(pred, ngrams)),
            )

        def classify_tokens(tokens: Column) -> Column:
            return when(
                exists(tokens, lambda token: token.isin(vocabulary)),
                let(_unigrams_and_bigrams(tokens), classify_ngrams),
            )

        return let(_tokenize(paragraph), classify_tokens)

    def logits(self, ngrams: Column) -> Column:
        """Compute the logit for each label from a paragraph's distinct unigrams and bigrams."""
        # Spark map lookups are linear scans, so hash the weights into many small buckets.
        buckets: list[dict[str, Sequence[float]]] = [
            {} for _ in range(len(self.weights))
        ]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        lookup = nested_literal(buckets, "array<map<string, array<double>>>")
        coefs = transform(
            ngrams,
            lambda ngram: lookup[(crc32(ngram) % len(buckets)).cast("int")][ngram],
        )
        intercepts = nested_literal(list(self.intercepts), "array<double>")
        return aggregate(
            array_compact(coefs),
            intercepts,
            lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
        )

    def best_guess(self, logits: Column) -> Column:
        """Return the most likely label and its calibrated probability."""
        label = nested_literal(list(self.labels), "array<string>")[
            array_position(logits, array_max(logits)) - 1
        ]
        return record(
            label=label,
            confidence=1
            / _inverse_probability(logits, array_max(logits), self.temperature),
        )

    def _confirmed(self, prediction: Column, ngrams: Column) -> Column:
        def apply_thresholds(match_score: Column) -> Column:
            is_accepted = (prediction.confidence >= self.min_confidence) & (
                match_score >= MIN_TEMPLATE_MATCH
            )
            name = when(is_accepted, prediction.label).otherwise(UNKNOWN)
            return record(
                license=name,
                confidence=prediction.confidence,
                template_match=match_score,
            )

        templates = nested_literal(self.templates, "map<string, array<array<string>>>")[
            prediction.label
        ]
        scores = transform(
            templates,
            lambda template: size(array_intersect(ngrams, template)) / size(template),
        )
        return let(array_max(scores), apply_thresholds)


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_negatives: int = 2_000,
) -> LicenseModel:
    """Train on notices from ``families``, with up to ``max_negatives`` paragraphs from ``docs`` as negative examples.

    Paragraphs are sampled by hash. If ``docs`` is empty, only the few built-in negative examples are used.
    """
    spark = docs.sparkSession
    labels = [NONE, UNKNOWN, *families]
    ngrams = let(_tokenize(col("paragraph")), _unigrams_and_bigrams)
    template_rows = [
        (name, template)
        for name, family in families.items()
        for template in family.templates
    ]
    by_family = literal_dataframe(
        spark, template_rows, "name string, paragraph string"
    ).groupBy("name")
    templates = dict(collect_bounded(by_family.agg(collect_list(ngrams))))
    with working_tables(spark) as store:
        examples = store(
            literal_dataframe(
                spark,
                list(generate_labelled_notices(families)),
                "name string, paragraph string, group string",
            )
            .union(
                _sample_background_paragraphs(docs, max_negatives, store).select(
                    "name", "paragraph", "paragraph"
                )
            )
            .select(
                (
                    array_position(nested_literal(labels, "array<string>"), col("name"))
                    - 1
                )
                .cast("int")
                .alias("label"),
                ngrams.alias("grams"),
                (crc32("group") % 4 == 1).alias("held_out"),
            )
        )
        model = LicenseModel(
            labels,
            *_fit_logistic_regression(examples.filter("NOT held_out")),
            templates,
        )
        held_out = examples.filter("held_out").select(
            "label", model.logits(col("grams")).alias("logits")
        )
        return _calibrate_model(model, store(held_out))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add license, licenses (all declared licenses, sorted) and notices, treating each line as a paragraph.

    Each notice holds its license, the confidence and template_match of the top prediction, and the zero-based
    paragraph index. The document's license comes from its highest-confidence notice of a known family, with ties
    going to the earliest. It is "unknown" if all notices are unknown, and null if there are no notices, including
    when the text is null or empty.
    """

    def detect_notice(paragraph: Column, index: Column) -> Column:
        return let(
            model.classify(paragraph),
            lambda notice: notice.withField("paragraph", index),
        )

    def sort_key(notice: Column) -> Column:
        return struct(
            notice.license == UNKNOWN,
            -notice.confidence,
            notice.paragraph,
            notice.license.alias("license"),
        )

    def summarize(notices: Column) -> Column:
        licenses = sort_array(array_distinct(notices.license))
        return record(
            license=array_min(transform(notices, sort_key))["license"],
            licenses=licenses,
            notices=notices,
        )

    return with_struct_fields(
        docs,
        let(array_compact(transform(lines(col("text")), detect_notice)), summarize),
    )


def _tokenize(paragraph: Column) -> Column:
    return regexp_extract_all(lower(paragraph), lit(r"[\p{L}\d]+"), 0)


def _unigrams_and_bigrams(tokens: Column) -> Column:
    return array_union(
        tokens,
        sliding_windows(tokens, 2, lambda first, second: concat_ws(" ", first, second)),
    )


def _inverse_probability(logits: Column, logit: Column, temperature: float) -> Column:
    return aggregate(
        logits, lit(0.0), lambda acc, x: acc + exp((x - logit) / temperature)
    )


def _sample_background_paragraphs(
    docs: DataFrame, sample_size: int, store: Store
) -> DataFrame:
    paragraphs = docs.select(
        lit(NONE).alias("name"), explode(lines(col("text"))).alias("paragraph")
    )
    sample = sample_per_label(paragraphs, "name", "paragraph", sample_size, store)
    return sample.filter(~col("paragraph").rlike(_NOTICE_CANDIDATE_PATTERN))


def _fit_logistic_regression(
    examples: DataFrame,
) -> tuple[list[float], dict[str, list[float]]]:
    """Return fitted intercepts and weights. Features come only from notices, so they do not grow with the corpus."""
    notice_ngrams = distinct_values(
        examples.filter("label > 0").select(explode("grams").alias("gram")), "gram"
    )
    features = [
        ngram for ngram in notice_ngrams if not set(ngram.split()) <= _FUNCTION_WORDS
    ]
    vectors = CountVectorizerModel.from_vocabulary(
        features, "grams", "features", binary=True
    ).transform(examples)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    model = estimator.fit(vectors)
    weights = model.coefficientMatrix.toArray().T.round(3).tolist()
    return model.interceptVector.toArray().round(3).tolist(), dict(
        zip(features, weights, strict=True)
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Select the temperature that minimizes log loss, then the confidence threshold that rejects unseen licenses."""
    logits, label = col("logits"), col("label")
    losses = held_out.agg(
        *(
            F.sum(log(_inverse_probability(logits, logits[label], t)))
            for t in _TEMPERATURES
        )
    )
    model = replace(
        model, temperature=min(zip(losses.first(), _TEMPERATURES, strict=True))[1]
    )
    predictions = with_struct_fields(
        held_out.filter(label == model.labels.index(UNKNOWN)), model.best_guess(logits)
    )
    false_positive_confidence = when(label.isin(NONE, UNKNOWN), 0.0).otherwise(
        col("confidence")
    )
    (threshold,) = predictions.agg(
        percentile(false_positive_confidence, UNKNOWN_RECALL)
    ).first()
    return replace(model, min_confidence=max(model.min_confidence, threshold))
