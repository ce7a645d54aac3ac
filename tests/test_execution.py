from types import SimpleNamespace

import pytest

from aquatally.execution import (
    broadcast_if_small,
    literal_dataframe,
    collect_bounded,
    materialize,
    run_concurrently,
    working_tables,
)
from aquatally.storage import (
    exists,
    list_names,
    read_marker,
    get_shared_folder,
    write_marker,
)
from tests.support import get_physical_plan, collect_sorted_rows, setting


def make_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_working_tables_are_cleaned_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), working_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(5))
        result_df = materialize(materialize_temp(temp_df.filter("id > 2")))
        raise ZeroDivisionError
    assert not any(exists(spark, file) for file in temp_df.inputFiles())
    assert collect_sorted_rows(result_df) == [(3,), (4,)]


def test_broadcast_threshold_uses_uncompressed_size(spark, monkeypatch):
    monkeypatch.setattr("aquatally.execution.MAX_BROADCAST_BYTES", 10_000)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for length, is_small in ((10, True), (10_000, False)):
            df = materialize(
                spark.range(3).selectExpr(
                    "id", f"array(struct(repeat('x', {length}))) AS texts"
                )
            )
            assert (
                "Broadcast"
                in get_physical_plan(spark.range(3).join(broadcast_if_small(df), "id"))
            ) == is_small


def test_literal_dataframe_preserves_nulls_and_accepts_empty_input(spark):
    assert collect_sorted_rows(
        literal_dataframe(spark, [("é", [1, None])], "name string, places array<int>")
    ) == [("é", [1, None])]
    assert literal_dataframe(spark, [], "name string").isEmpty()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_checkpoint_dir(master))


def test_local_session_falls_back_to_temp_dir():
    assert "aquatally-" in get_shared_folder(
        make_session_without_checkpoint_dir("local[8]")
    )


def test_collect_bounded_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_bounded(spark.range(4), limit=3)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_marker_cannot_be_overwritten(spark, tmp_path):
    write_marker(spark, f"{tmp_path}/done/1.json", {"name": "é"})
    with pytest.raises(FileExistsError):
        write_marker(spark, f"{tmp_path}/done/1.json", {})
    assert read_marker(spark, f"{tmp_path}/done/1.json") == {"name": "é"}
    assert list_names(spark, f"{tmp_path}/done") == ["1.json"]
