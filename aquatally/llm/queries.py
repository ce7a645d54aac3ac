"""Queries that run each operator with production parameters on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    crc32,
    format_string,
    greatest,
    lit,
    regexp_extract,
    sha2,
)

from aquatally.execution import materialize
from aquatally.llm.columns import join_lookup
from aquatally.llm.contamination import flag_contaminated
from aquatally.llm.extraction import extract_main_text
from aquatally.llm.language import fit_language_model, identify_language
from aquatally.llm.licenses import fit_license_model, scan_licenses
from aquatally.llm.lines import remove_similar_lines
from aquatally.llm.packing import pack_pieces
from aquatally.llm.quality import fit_label_model, score_quality, compute_text_metrics
from aquatally.llm.simhash import near_duplicate_groups
from aquatally.llm.substrings import remove_repeated_passages
from aquatally.llm.tokens import (
    tokenize_and_chunk,
    read_vocabulary,
    get_vocabulary_path,
)
from aquatally.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    estimate_host_reputation,
    classify_urls,
    url_path,
)

TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the documents, pages, benchmark or labels table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching notices."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs.select("doc_id", "text"), fit_license_model(docs)).drop(
        "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, its probability of being good, and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = materialize(compute_text_metrics(docs).drop("text"))
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return score_quality(metrics, fit_label_model(metrics)).select(
        "doc_id", *base_cols, "kept", "quality", "objections"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using URL rules or host reputation."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    reputation = estimate_host_reputation(
        label_pages(pages, read_table(spark, data_dir, "labels"))
    )
    return classify_urls(pages, URL_RULES, reputation).drop("url")


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's url and a ``bad`` flag that is true if any label marks its document as toxic or low quality.

    Labels are keyed by doc_id, so the join key is extracted from the end of the URL path, as in ``/en/17.html``.
    The flag is null if the path has no such id or the document has no label.
    """
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    doc_labels = materialize(
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(is_bad).alias("bad"))
    )
    doc_id = regexp_extract(url_path(col("url")), r"/(\d+)(\.\w+|/)?$", 1).try_cast(
        "bigint"
    )
    joined, lookup_name = join_lookup(
        pages, doc_labels, {"doc_id": doc_id}, salt=col("url")
    )
    return joined.select("url", f"{lookup_name}.bad")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=4, max_distance=4
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and edit distance."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "edits")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(TOKENIZER),
        1024,
        end_id=2,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=1024
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, and return each document's text with total and removed line counts."""
    cleaned = remove_similar_lines(
        read_table(spark, data_dir, "documents"), threshold=0.8
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    model = fit_language_model(
        docs.filter("NOT held_out"),
        read_vocabulary(get_vocabulary_path(LANGUAGE_VOCABULARY)),
    )
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
