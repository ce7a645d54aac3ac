"""Compare query results with the reference SQL and check their physical plans."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aquatally.llm import queries, sql
from tests.llm.support import PYTHON_PLAN_NODE_PATTERN, generate_sentence
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    plans_of_writes,
    get_sample_data_dir,
    setting,
)

UNSCALABLE_PLAN_NODES = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
)
REFERENCE_QUERIES = {
    "repeated_passages": (sql.REPEATED_PASSAGES, []),
    "deduplicated_lines": (sql.DEDUPLICATED_LINES, []),
    "document_quality": (sql.BASE_MEASURES, ["kept", "quality", "objections"]),
    "url_verdicts": (
        sql.FITTING_URL_RULES,
        ["verdict", "bad_share", "bad_share_bound"],
    ),
}
NATIVE_QUERIES = (
    "document_licenses",
    "document_quality",
    "deduplicated_lines",
    "url_verdicts",
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Return a directory containing the smallest sample dataset with edge-case rows appended."""
    tmp_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        None,
        "",
        "\n \n",
        generate_sentence(1, 50),
        f"\t{generate_sentence(1, 50)}\r\n{generate_sentence(1, 50)}\n",
        "é\u00a0#",
    ]
    edge_case_rows = {
        "documents": [
            {"doc_id": -i, "text": text} for i, text in enumerate(texts, start=1)
        ],
        "pages": [
            {"page_id": -1},
            {"page_id": -2, "url": "no scheme"},
            {"url": "x://A.NET/es/"},
        ],
        "labels": [{"doc_id": 1}, {"quality": 0}],
        "benchmark": [{"item_id": -1}, {"text": generate_sentence(1, 50)}],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{get_sample_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            tmp_dir / f"{name}.parquet",
        )
    return str(tmp_dir)


def run_with_plan_checks(spark, query_name, data_dir):
    plans = []
    with plans_of_writes(plans.append):
        result = getattr(queries, query_name)(spark, data_dir)
    plan_text = "\n".join([*plans, get_physical_plan(result)])
    assert not UNSCALABLE_PLAN_NODES.findall(plan_text)
    assert query_name not in NATIVE_QUERIES or not PYTHON_PLAN_NODE_PATTERN.findall(
        plan_text
    )
    return result


@pytest.mark.parametrize("broadcasts", [True, False])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_sql_with_and_without_broadcast(
    spark, monkeypatch, data_dir, name, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr("aquatally.execution.MAX_BROADCAST_BYTES", -1)
    reference_sql, model_columns = REFERENCE_QUERIES[name]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result = run_with_plan_checks(spark, name, data_dir)
        assert broadcasts or "Broadcast" not in get_physical_plan(result)
        assert_matches_sql(result.drop(*model_columns), reference_sql, data_dir)


@pytest.mark.parametrize(
    "name", ["document_licenses", "page_texts", "document_languages"]
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, name):
    assert "Exchange" not in get_physical_plan(
        run_with_plan_checks(spark, name, data_dir)
    )


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_quotations", "packed_pieces"]
)
def test_remaining_queries_have_scalable_plans(spark, data_dir, name):
    assert "doc_id" in run_with_plan_checks(spark, name, data_dir).columns
