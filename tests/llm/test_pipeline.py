"""Test the pipeline on a synthetic corpus with records that target each cleaning stage."""

import textwrap

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from aquatally.execution import materialize
from aquatally.llm.queries import TOKENIZER, read_table
from aquatally.llm.tokens import get_vocabulary_path
from tests.llm.support import generate_sentence
from tests.support import make_arrow_table, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = generate_sentence("footer", 12)
QUESTION = generate_sentence("question", 30)
LONG = generate_sentence("long", 30_000)
TEXTS = [
    (1, f"{generate_sentence(1, 80)}\n{FOOTER}"),
    (2, LONG),
    (3, generate_sentence(3, 80)),
    (3, generate_sentence(3, 80)),
    (None, generate_sentence(4, 80)),
    # Unknown language.
    (10, None),
    (11, ""),
    (12, "12 345 ?"),
    (13, "Этот текст написан на языке, которого нет среди размеченных документов."),
    # Duplicate or near-duplicate lines.
    (20, f"{generate_sentence(20, 80)}\n{FOOTER} Again"),
    (21, generate_sentence(3, 80)),
    # Near-duplicate document: same words, different line breaks.
    (30, textwrap.fill(LONG, 2_000)),
    # Contaminated with a benchmark question.
    (40, f"{generate_sentence(40, 80)} {QUESTION}"),
]
DROPPED_DOC_IDS = [[10, 11, 12, 13], [21], [3, 30], [40]]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("pipeline")
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id in (1, 2) else None,
            None,
            len(text or "") or None,
        )
        for doc_id, text in TEXTS
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(0, QUESTION), (1, None)]),
        tmp_dir / "benchmark.parquet",
    )
    return str(tmp_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    extra_columns = [
        "score",
        "lang_pred",
        "n_removed",
        "fingerprint",
        "contaminated",
        "others",
        "_fact",
        "length",
    ]
    docs = read_table(spark, data_dir, "documents").withColumns(
        {name: lit(name) for name in extra_columns}
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, DROPPED_DOC_IDS, strict=False
    ):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes, name
        assert collect_sorted_rows(
            docs.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        ) == list(zip(dropped_ids)), name
        docs = filtered_df
    assert set(collect_sorted_rows(docs, *extra_columns)) == {tuple(extra_columns)}
    assert docs.filter("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize("broadcasts", [True, False])
def test_packed_token_ids_decode_to_cleaned_texts(
    spark, monkeypatch, data_dir, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr("aquatally.execution.MAX_BROADCAST_BYTES", -1)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(TOKENIZER))
    token_ids_by_doc = {}
    for doc_id, _, piece_bytes in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(piece_bytes, "<u4").tolist()
        )
    expected = dict(TEXTS[:5]) | {20: generate_sentence(20, 80)}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(("number", "rows_left"), enumerate([0, 4, 1, 4, 4]))
def test_each_stage_handles_empty_input_and_null_rows(
    spark, data_dir, number, rows_left
):
    _, stage = corpus_pipeline.STAGES[number]
    blank_docs = spark.createDataFrame(
        make_arrow_table(DOCUMENTS_SCHEMA, 2 * [(None,) * 5, (1, "", None, None, None)])
    )
    assert stage(spark, blank_docs.limit(0), data_dir).isEmpty()
    assert len(collect_sorted_rows(stage(spark, blank_docs, data_dir))) == rows_left
