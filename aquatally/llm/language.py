"""Language identification with unigram models over a fixed vocabulary, marginalized over all segmentations.

Each language assigns a probability to every subword piece in a shared public vocabulary. The forward algorithm sums
a word's likelihood over all of its segmentations, which avoids any tokenizer bias toward a particular language.
The probabilities are fitted by expectation-maximization (EM), as in Kudo, "Subword Regularization" (2018).

A uniform background model represents languages not seen in training. It is included in the posterior, so text in an
unseen language gets a low score. It is also mixed into each language's word likelihoods with a small weight, so a
quotation or a long number cannot dominate the prediction for the surrounding text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct, when

from aquatally.execution import distinct_values, collect_bounded, working_tables
from aquatally.llm import arrays
from aquatally.llm.columns import with_struct_fields
from aquatally.llm.lattice import Lattice, PieceTrie
from aquatally.llm.sampling import MAX_LABELS, sample_per_label

UNDETERMINED = "und"
# Additive smoothing: the pseudocount added to every piece in every language.
SMOOTHING = 0.01
# Expected fraction of foreign words in each language, used as the background model's mixture weight.
FOREIGN_SHARE = 0.05

_SLICE_BYTES = 8 << 20
_LATTICE_CELLS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``weights`` holds log probabilities with shape (pieces, languages)."""

    trie: PieceTrie
    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods with shape (texts, languages + 1). The last column is the background model."""
        words, word_ids, text_ids = _distinct_words(texts)
        weights = np.column_stack(
            [self.weights, np.full(self.trie.size, -np.log(self.trie.size))]
        )
        scores = np.empty((len(words), weights.shape[1]), np.float32)
        for chunk in arrays.slice_by_bytes(words, _LATTICE_CELLS // weights.shape[1]):
            log_p = Lattice(self.trie, words[chunk]).log_likelihoods(weights)
            scores[chunk] = np.logaddexp(
                log_p + np.log1p(-FOREIGN_SHARE), log_p[:, -1:] + np.log(FOREIGN_SHARE)
            )
        return np.stack(
            [
                np.bincount(text_ids, column[word_ids], len(texts))
                for column in scores.T
            ],
            axis=1,
        )


def fit_language_model(
    labelled_df: DataFrame,
    pieces: Sequence[bytes],
    texts_per_language: int = 1_000,
    passes: int = 3,
) -> LanguageModel:
    """Fit a model on the text and lang columns, skipping rows with a null lang or no letters in the text.

    Samples up to ``texts_per_language`` distinct, untruncated texts per language by hash.
    ``pieces`` is a byte-level vocabulary. Returns a model with no languages if there are no usable rows.
    Raises ValueError if there are more than ``MAX_LABELS`` languages.
    """
    trie = PieceTrie(pieces)
    examples = labelled_df.select(
        col("lang").cast("string").alias("lang"), "text"
    ).filter("lang IS NOT NULL")
    with working_tables(labelled_df.sparkSession) as store:
        sample = sample_per_label(
            examples.filter(has_letter(col("text"))),
            "lang",
            "text",
            texts_per_language,
            store,
        )
        partial_counts = sample.mapInArrow(
            _count_words, "lang string, word string, uses bigint"
        )
        word_counts = store(
            partial_counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
        )
        languages = tuple(distinct_values(word_counts, "lang"))
        model = LanguageModel(
            trie, languages, np.full((trie.size, len(languages)), -np.log(trie.size))
        )
        for _ in range(passes):
            model = _run_em_step(model, word_counts)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred (the most likely trained language for the full text) and score (its posterior probability).

    Predictions use only the text column, with a uniform prior over languages and ties broken alphabetically.
    Texts that are null or contain no letters get "und" and 0, as does every text if the model has no languages.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.vstack(
            [
                model.log_likelihoods(texts[chunk])
                for chunk in arrays.slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        can_predict = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
            model.languages
        )
        best_idx = np.where(
            can_predict,
            scores[:, : max(1, len(model.languages))].argmax(axis=1),
            len(model.languages),
        )
        posterior = np.where(
            can_predict, odds[np.arange(len(texts)), best_idx] / odds.sum(axis=1), 0.0
        )
        labels = pa.array([*model.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, posterior], ["lang_pred", "score"])

    return with_struct_fields(docs, predict(when(has_letter(col("text")), col("text"))))


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter."""
    return text.rlike(r"\p{L}")


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, lowercased and space-prefixed, plus each occurrence's word index and text index."""
    words, counts = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    normalized = pc.binary_join_element_wise("", pc.utf8_lower(encoded.dictionary), " ")
    return normalized, encoded.indices.to_numpy(), arrays.segment_ids(counts)


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _group_by_language(batches):
        for chunk in arrays.slice_by_bytes(rows["text"], _SLICE_BYTES):
            words, word_ids, _ = _distinct_words(rows["text"][chunk])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(words)),
                    "word": words,
                    "uses": np.bincount(word_ids),
                }
            )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration, collecting at most one count per (piece, language) pair to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(model.weights)
        for lang, rows in _group_by_language(batches):
            lang_id = model.languages.index(lang)
            for chunk in arrays.slice_by_bytes(rows["word"], _LATTICE_CELLS):
                lattice = Lattice(model.trie, rows["word"][chunk])
                counts[:, lang_id] += lattice.expected_counts(
                    model.weights[:, lang_id], rows["uses"][chunk].to_numpy()
                )
        piece_ids, lang_ids = np.nonzero(counts)
        yield pa.record_batch(
            {
                "column": lang_ids,
                "piece": piece_ids,
                "uses": counts[piece_ids, lang_ids],
            }
        )

    partial_counts = word_counts.mapInArrow(
        run_e_step, "column bigint, piece bigint, uses double"
    )
    expected_counts = partial_counts.groupBy("column", "piece").agg(
        F.sum("uses").alias("uses")
    )
    by_lang = expected_counts.groupBy("column").agg(
        collect_list(struct("piece", "uses")).alias("used")
    )
    totals = np.full_like(model.weights, SMOOTHING)
    for lang_id, piece_ids, piece_counts in collect_bounded(
        by_lang.select("column", "used.piece", "used.uses"), MAX_LABELS
    ):
        totals[piece_ids, lang_id] += piece_counts
    return replace(model, weights=np.log(totals / totals.sum(axis=0)))
