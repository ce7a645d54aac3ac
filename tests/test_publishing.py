"""Tests for the files that batch jobs write to their output directory."""

from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from aquatally.operators.columns import SchemaError
from aquatally.plans.reports.batch import run_county_batch, run_state_batch
from aquatally.plans.reports.restart import (
    RunLedger,
    summarize_published_datasets,
    resume_batch,
    resume_rate_reports,
)
from aquatally.plans.reports.rules import Rules
from aquatally.sinks.files import dataset_partition_path, write_csv, write_table
from tests.examples import EXAMPLE_TABLES, A, make_example_tables
from tests.support import (
    assert_rows,
    read_csv_rows,
    get_file_mtimes,
    frame,
    make_matrix_rows,
    collect_sorted_rows,
)


def test_state_batch_writes_sorted_report_and_full_map_per_dataset(spark, tmp_path):
    headers = run_state_batch(
        make_example_tables(spark), str(tmp_path), rules=Rules.ORIGINAL
    )

    assert headers == {
        "ir_wd_tot": ("stusps", "year2000"),
        "ps_cu": ("stusps", "year2001"),
    }
    report = read_csv_rows(tmp_path / "reports/dataset=ps_cu")
    assert report == [
        ["stusps", "year2001"],
        ["AA", "0.7881"],
        ["BB", "0.2672"],
        ["CC", "0.0"],
    ]
    layer = spark.read.parquet(f"{tmp_path}/maps/dataset=ir_wd_tot")
    expected = [("AA", 4.885275), ("BB", 9.989125), ("CC", 0.0), ("DD", None)]
    assert_rows(
        layer,
        "geometry crs year2000",
        [(code.encode(), "crs", mgd) for code, mgd in expected],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected/dataset=ir_wd_tot"),
        "line_no reason",
        [(2, "bad_period")],
    )


def test_rerun_overwrites_only_requested_dataset_partitions(spark, tmp_path):
    report_dir = tmp_path / "reports/dataset=ps_wd"
    rows_with_null_id = [*EXAMPLE_TABLES["wsa_annual"], (None, 2000, 1, 1)]
    run_county_batch(
        make_example_tables(spark, wsa_annual=rows_with_null_id),
        str(tmp_path),
        ["te", "ps_wd"],
        rules=Rules.ORIGINAL,
    )
    assert read_csv_rows(report_dir)[1:3] == [
        ["Lake", "Delta", "1.05", ""],
        ["Lake", "Epsilon", "", "0.0"],
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected/dataset=ps_wd"),
        "reason",
        [("missing_sys_id",)],
    )
    plant_mtimes = get_file_mtimes(tmp_path / "reports/dataset=te") | get_file_mtimes(
        tmp_path / "maps/dataset=te"
    )

    revised_tables = make_example_tables(spark, wsa_annual=[("W2", 2005, 1000, 100)])
    run_county_batch(revised_tables, str(tmp_path), ["ps_wd"], rules=Rules.ORIGINAL)

    assert read_csv_rows(report_dir) == [
        ["county", "state", "wdgpd_2005"],
        ["Lake", "Epsilon", "0.1"],
    ]
    assert spark.read.parquet(f"{tmp_path}/maps/dataset=ps_wd").count() == len(
        EXAMPLE_TABLES["counties"]
    )
    assert spark.read.parquet(f"{tmp_path}/rejected/dataset=ps_wd").isEmpty()
    assert plant_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_rerun_with_empty_input_publishes_empty_report(spark, tmp_path):
    for plants in (EXAMPLE_TABLES["plant_annual"], []):
        run_county_batch(
            make_example_tables(spark, plant_annual=plants),
            str(tmp_path),
            ["te"],
            rules=Rules.ORIGINAL,
        )
    assert read_csv_rows(tmp_path / "reports/dataset=te") == [["county"]]
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/maps"), "wdmgd2008")
    ) == {(None,)}


@pytest.mark.parametrize(
    ("datasets", "text"), [(None, f"year,{A}\n2000,1"), (["ir_wd_tot"], None)]
)
def test_rejected_or_missing_matrix_dataset_clears_stale_output(
    spark, tmp_path, datasets, text
):
    run_state_batch(
        make_example_tables(spark), str(tmp_path), ["ir_wd_tot"], rules=Rules.ORIGINAL
    )
    tables = make_example_tables(
        spark,
        matrix_lines=make_matrix_rows("total.csv", "ir_wd_tot", text) if text else [],
    )

    assert "ir_wd_tot" not in run_state_batch(
        tables, str(tmp_path), datasets, rules=Rules.ORIGINAL
    )
    assert read_csv_rows(tmp_path / "reports/dataset=ir_wd_tot") == [["stusps"]]
    assert spark.read.parquet(f"{tmp_path}/maps/dataset=ir_wd_tot").isEmpty()
    reasons = [("missing_column",), ("skipped_file",)] if text else []
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected/dataset=ir_wd_tot"), "reason", reasons
    )


def test_incomplete_irrigation_dataset_clears_stale_output(spark, tmp_path):
    publish = partial(
        run_county_batch,
        make_example_tables(spark),
        str(tmp_path),
        ["ir_wd_tot"],
        rules=Rules.ORIGINAL,
    )
    assert list(publish(years=range(2000, 2001))) == ["ir_wd_tot"]
    assert not publish(years=range(2000, 2002))
    assert read_csv_rows(tmp_path / "reports/dataset=ir_wd_tot") == [
        ["county_geoid", "county"]
    ]
    assert spark.read.parquet(f"{tmp_path}/maps/dataset=ir_wd_tot").isEmpty()


@pytest.mark.parametrize(
    ("rules", "shown"),
    [(Rules.ORIGINAL, [60.0, 60.0]), (Rules.CORRECTED, [10.0, 20.0])],
)
def test_same_name_counties_share_map_value_only_under_original_rules(
    spark, tmp_path, rules, shown
):
    run_county_batch(make_example_tables(spark), str(tmp_path), ["te"], rules=rules)
    layer = spark.read.parquet(f"{tmp_path}/maps").filter("county = 'Washington'")
    assert_rows(
        layer,
        "county_geoid wdmgd2008",
        list(zip(["02001", "03001"], shown, strict=True)),
    )


def test_irrigation_dataset_with_missing_year_is_logged_and_rejected(
    spark, tmp_path, caplog
):
    lines = EXAMPLE_TABLES["matrix_lines"] + make_matrix_rows(
        "cu.csv", "ir_cu", f"year,month,{A}\n2000,1,12\n2001,1,24"
    )
    tables = make_example_tables(spark, matrix_lines=lines)
    datasets = ["ir_wd_tot", "ir_cu"]
    headers = run_county_batch(
        tables, str(tmp_path), datasets, rules=Rules.ORIGINAL, years=range(2000, 2002)
    )

    assert list(headers) == ["ir_cu"]
    assert read_csv_rows(tmp_path / "reports/dataset=ir_cu")[1] == [
        "01001",
        "Pine",
        "0.5",
        "1.0",
    ]
    assert not (tmp_path / "reports/dataset=ir_wd_tot").exists()
    assert not (tmp_path / "maps/dataset=ir_wd_tot").exists()
    assert ("missing_year_2001",) in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected/dataset=ir_wd_tot"), "reason"
    )
    assert "ir_wd_tot" in caplog.text


@pytest.mark.parametrize(
    ("run_batch", "table", "column"),
    [
        (run_county_batch, "counties", "name"),
        (run_county_batch, "wsa_county", "name"),
        (run_county_batch, "huc_county", "frac_area_2007"),
        (run_state_batch, "huc_state", "frac2"),
        (run_state_batch, "states", "geometry"),
    ],
)
def test_batch_fails_before_writing_when_layer_column_is_missing(
    spark, tmp_path, run_batch, table, column
):
    tables = make_example_tables(spark)
    tables[table] = tables[table].drop(column)
    with pytest.raises(SchemaError, match=column):
        run_batch(tables, str(tmp_path), rules=Rules.ORIGINAL)
    assert not get_file_mtimes(tmp_path)


def test_county_batch_raises_on_unknown_dataset(spark, tmp_path):
    with pytest.raises(ValueError, match="ps_wd_gw"):
        run_county_batch({}, str(tmp_path), ["te", "ps_wd_gw"], rules=Rules.ORIGINAL)


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_dataset_partition_path_matches_spark_escaping(spark, tmp_path):
    names = [
        "",
        "../up",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))) + "é",
    ]
    write_table(
        frame(spark, "value int, dataset string", enumerate(names)),
        str(tmp_path / "t"),
        ["dataset"],
    )
    partition_dirs = {str(path) for path in (tmp_path / "t").iterdir() if path.is_dir()}
    assert partition_dirs == {
        dataset_partition_path(str(tmp_path / "t"), name) for name in names
    }


def test_failed_batch_resumes_without_reprocessing_or_exposing_partial_output(
    spark, tmp_path
):
    datasets = ["first", "second", "third", "unreadable"]
    lines = [
        row
        for name in datasets[:3]
        for row in make_matrix_rows(name, name, f"year,month,{A}\n2000,1,{len(name)}")
    ]
    tables = make_example_tables(
        spark,
        matrix_lines=lines
        + make_matrix_rows("bad.csv", "unreadable", "year,1\n2000,1"),
    )
    ledger = RunLedger(spark, str(tmp_path))
    publish = partial(run_state_batch, output_dir=str(tmp_path), rules=Rules.ORIGINAL)

    def fail_on_second_map(batch):
        failing_states = (
            tables["states"]
            .repartition(1)
            .withColumn("crs", raise_error("made-up outage").cast("string"))
        )
        return publish(
            {**tables, "states": failing_states} if batch == ["second"] else tables,
            datasets=batch,
        )

    with pytest.raises(PySparkException, match="made-up outage"):
        resume_batch(ledger, datasets, fail_on_second_map, datasets_per_commit=1)
    assert (tmp_path / "reports/dataset=second").exists()
    assert_rows(
        summarize_published_datasets(ledger, ["stusps"]), "dataset", [("first",)]
    )
    committed_mtimes = get_file_mtimes(
        tmp_path / "reports/dataset=first"
    ) | get_file_mtimes(tmp_path / "maps/dataset=first")

    assert resume_rate_reports(tables, ledger, datasets) == ["second", "third"]
    assert committed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert resume_rate_reports(tables, ledger, datasets) == []
    expected = [
        ("first", 1, 3, 4, 1, 5.0),
        ("second", 2, 3, 4, 1, 6.0),
        ("third", 2, 3, 4, 1, 5.0),
    ]
    assert_rows(summarize_published_datasets(ledger, ["stusps"]), "", expected)


def test_partially_written_dataset_without_valid_lines_is_cleared_and_not_reprocessed(
    spark, tmp_path
):
    tables = make_example_tables(
        spark, matrix_lines=make_matrix_rows("bad.csv", "unreadable", "year,1\n2000,1")
    )
    ledger = RunLedger(spark, str(tmp_path))
    report_dir = tmp_path / "reports/dataset=unreadable"
    write_csv(
        frame(spark, "stusps string, year2000 double", [("AA", -1.0)]),
        str(report_dir),
        ["stusps"],
    )

    assert resume_rate_reports(tables, ledger, ["unreadable"]) == []
    assert read_csv_rows(report_dir) == [["stusps"]]
    assert (list(ledger.done()), ledger.published()) == (["unreadable"], {})
    # Pass an empty catalog so that any table read would raise.
    assert resume_rate_reports({}, ledger, ["unreadable"]) == []


def test_resuming_batch_with_different_settings_raises(spark, tmp_path):
    ledger = RunLedger(spark, str(tmp_path))
    assert [ledger.start_run("original"), ledger.start_run("original")] == [1, 2]
    with pytest.raises(ValueError, match="original"):
        ledger.start_run("corrected")
