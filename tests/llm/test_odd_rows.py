"""Test every operator on nulls, empty texts, duplicate rows, empty tables and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit, when

from aquatally.llm.contamination import flag_contaminated
from aquatally.llm.extraction import extract_main_text
from aquatally.llm.language import fit_language_model, identify_language
from aquatally.llm.licenses import LicenseModel, scan_licenses
from aquatally.llm.lines import remove_similar_lines
from aquatally.llm.packing import pack_pieces
from aquatally.llm.quality import fit_label_model, score_quality, compute_text_metrics
from aquatally.llm.queries import TOKENIZER, URL_RULES
from aquatally.llm.simhash import near_duplicate_groups
from aquatally.llm.substrings import remove_repeated_passages
from aquatally.llm.tokens import tokenize_and_chunk, get_vocabulary_path
from aquatally.llm.urls import estimate_host_reputation, classify_urls
from tests.llm.support import make_docs_df, generate_sentence
from tests.support import collect_sorted_rows

TEXT = generate_sentence("odd", 60)
ROWS = [(None, None), (1, None), (2, ""), (3, TEXT), (3, TEXT), (4, TEXT), (None, TEXT)]
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
ONE_WORD_MODEL = LicenseModel(
    ["none", "MIT"], [1.0, 0.0], {"mit": [0.0, 9.0]}, {"MIT": [["mit"]]}
)
INTERNAL_COLUMN_NAMES = [
    "_fact",
    "text_hash",
    "hash",
    "positions",
    "line",
    "keys",
    "word",
    "row",
    "salt",
    "a.b",
    "`c`",
]

# Maps each name to (operator, output column, expected value for null or empty text).
OPERATORS = {
    "licenses": (lambda docs: scan_licenses(docs, ONE_WORD_MODEL), "licenses", []),
    "substrings": (remove_repeated_passages, "kept_text", ""),
    "quality": (
        lambda docs: score_quality(
            compute_text_metrics(docs), fit_label_model(compute_text_metrics(docs))
        ),
        "kept",
        False,
    ),
    "extraction": (extract_main_text, "n_chars", 0),
    "urls": (
        lambda docs: classify_urls(docs, URL_RULES, estimate_host_reputation(docs)),
        "host",
        "",
    ),
    "simhash": (near_duplicate_groups, "fingerprint", 0),
    "contamination": (
        lambda docs: flag_contaminated(docs, docs.selectExpr("1 item_id", "text")),
        "contaminated",
        False,
    ),
    "packing": (
        lambda docs: pack_pieces(
            tokenize_and_chunk(docs, get_vocabulary_path(TOKENIZER))
        ),
        "length",
        1,
    ),
    "lines": (remove_similar_lines, "n_lines", 0),
    "language": (
        lambda docs: identify_language(
            docs, fit_language_model(docs, BYTE_TOKENS, passes=1)
        ),
        "lang_pred",
        "und",
    ),
}


def make_edge_case_df(spark, rows, result_column):
    text = col("text")
    input_columns = {
        "html": text,
        "url": text,
        "lang": when(col("doc_id") == 3, "xx"),
        "bad": col("doc_id") > 3,
    }
    extra_columns = (
        lit(name).alias(name)
        for name in (*INTERNAL_COLUMN_NAMES, result_column.upper())
    )
    return (
        make_docs_df(spark, rows, partitions=8)
        .withColumns(input_columns)
        .select("*", *extra_columns)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_column_name_collisions(spark, name):
    operator, column, empty_text_value = OPERATORS[name]
    result = operator(make_edge_case_df(spark, ROWS, column))
    result_rows = result.toArrow().to_pylist()
    values_by_id = {
        doc_id: [row[column] for row in result_rows if row["doc_id"] == doc_id]
        for doc_id, _ in ROWS
    }
    assert len(result_rows) == len(ROWS)
    assert values_by_id[1] == values_by_id[2] == [empty_text_value]
    assert values_by_id[3][0] == values_by_id[3][1]
    assert column.upper() not in result.columns
    if name not in ("simhash", "packing"):
        assert all(
            row[extra_column] == extra_column
            for row in result_rows
            for extra_column in INTERNAL_COLUMN_NAMES
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, column, _ = OPERATORS[name]
    assert (
        collect_sorted_rows(
            operator(make_edge_case_df(spark, [], column)), "doc_id", column
        )
        == []
    )
