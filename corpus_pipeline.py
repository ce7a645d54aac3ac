"""Build training sequences from raw documents: language ID, line dedup, near dedup, decontamination and packing.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns.
``run`` checkpoints each stage's output to shared storage, so losing an executor never recomputes an earlier stage.
Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from aquatally.execution import materialize, working_tables
from aquatally.llm.contamination import flag_contaminated
from aquatally.llm.language import fit_language_model, has_letter, identify_language
from aquatally.llm.lines import remove_similar_lines
from aquatally.llm.packing import pack_pieces
from aquatally.llm.queries import LANGUAGE_VOCABULARY, TOKENIZER, read_table
from aquatally.llm.simhash import drop_near_duplicates
from aquatally.llm.tokens import (
    tokenize_and_chunk,
    read_vocabulary,
    get_vocabulary_path,
)

MIN_LANGUAGE_SCORE = 0.5
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are likely in a known language, using a model trained on the corpus's own labels.

    Null texts and texts without letters are dropped. A document's ``lang`` is neither used for prediction nor
    modified, so it may be null. If no document is labelled, every text containing a letter is kept.
    """
    _use_small_batches(spark)
    model = fit_language_model(
        docs, read_vocabulary(get_vocabulary_path(LANGUAGE_VOCABULARY))
    )
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    return _unpack_passthrough_columns(
        identify_language(_pack_passthrough_columns(docs), model).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        ),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents whose lines are all removed.

    ``n_chars`` is recomputed if present. Texts without words and rows with a null id pass through unchanged.
    """
    deduplicated = remove_similar_lines(_pack_passthrough_columns(docs), threshold=0.8)
    filtered = _unpack_passthrough_columns(
        deduplicated.filter("n_removed = 0 OR n_removed < n_lines"), docs
    )
    return (
        filtered.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else filtered
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each group of exact or near duplicates."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table. Null and empty texts are kept."""
    _use_small_batches(spark)
    flagged = flag_contaminated(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(flagged.filter("NOT contaminated"), docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each row, then pack the chunks into 1,024-token sequences. Null text is treated as empty."""
    _use_small_batches(spark)
    return pack_pieces(
        tokenize_and_chunk(docs, get_vocabulary_path(TOKENIZER), 1024, end_id=2),
        capacity=1024,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with working_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, so Spark's 64 MB default is too large for a small executor.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_passthrough_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select("text", "others.*").to(docs.schema.toNullable())
