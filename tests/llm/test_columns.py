from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from aquatally.llm.columns import join_lookup, words
from tests.llm.support import make_docs_df, split_on_whitespace
from tests.support import frame, collect_sorted_rows, setting


def test_words_matches_reference_split_across_whitespace_characters(spark):
    texts = [
        None,
        "",
        *(f"{space}a  b{space}c\n" for space in " \t\n\v\f\r\x1c\x85\u00a0"),
    ]
    actual = collect_sorted_rows(
        make_docs_df(spark, enumerate(texts)).select("doc_id", words(col("text")))
    )
    assert [tokens for _, tokens in actual] == [
        split_on_whitespace(text) for text in texts
    ]


def test_join_lookup_salts_hot_keys_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("aquatally.execution.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("aquatally.llm.columns.HOT_KEY_ROWS", 50)
    skewed_df = frame(
        spark, "number int, key bigint", enumerate([7] * 200 + [None] * 200 + [8, 9])
    )
    lookup_df = frame(
        spark, "key int, name string", [(7, "hot"), (None, "nameless"), (8, "cold")]
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        joined, lookup_col = join_lookup(
            skewed_df, lookup_df, {"key": col("key")}, salt=col("number")
        )
        partition_ids = joined.select(
            f"{lookup_col}.name", spark_partition_id().alias("task")
        )
        actual = collect_sorted_rows(
            partition_ids.groupBy("name").agg(count("*"), count_distinct("task"))
        )
    assert actual == [
        (None, 1, 1),
        ("cold", 1, 1),
        ("hot", 200, 8),
        ("nameless", 200, 8),
    ]
