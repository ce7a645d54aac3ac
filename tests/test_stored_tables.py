"""Tests for versioned tables that are updated by incremental batch merges."""

from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from aquatally.plans.ingest import monthly_rates_upsert, plant_delivery_merge
from aquatally.plans.ingest.plants import scan_deliveries
from aquatally.plans.ingest.revisions import (
    open_current_rates_table,
    latest_readings,
    merge_readings,
    refresh_state_report,
    open_state_report_table,
)
from aquatally.sinks.versioned import VersionedTable
from tests.support import (
    assert_rows,
    frame,
    read_last_written_rows,
    get_physical_plan,
    plans_of_writes,
    make_reading_rows,
    collect_sorted_rows,
    parse_utc,
)

COUNTS_SCHEMA = "key string, year int, n bigint"


@pytest.fixture
def counts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA)
    table.upsert(
        frame(spark, COUNTS_SCHEMA, [("a", 2000, 1), (None, 2000, 2), ("a", 2001, 3)]),
        ["key", "year"],
    )
    return table


def add_up(rows):
    return rows.groupBy("key", "year").agg(F.sum("n").alias("n"))


def test_upsert_rewrites_only_affected_year_partitions(spark, counts):
    snapshot_df = counts.read()
    unchanged_files = counts.read([2001]).inputFiles()
    assert counts.upsert(
        frame(spark, COUNTS_SCHEMA, [(None, 2000, 5), ("b", 2000, 6)]), ["key", "year"]
    ) == ["2000"]
    assert collect_sorted_rows(counts.read()) == [
        (None, 2000, 5),
        ("a", 2000, 1),
        ("a", 2001, 3),
        ("b", 2000, 6),
    ]
    assert counts.read([2001]).inputFiles() == unchanged_files
    assert snapshot_df.count() == 3
    assert [path.rpartition("/")[2] for path in counts.superseded_folders()] == [
        "year=2000"
    ]


def test_subpartitioned_table_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    keys = ["a", "it's 100% a/b", "", None]
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, split_by=["key"])
    table.merge(
        frame(
            spark,
            COUNTS_SCHEMA,
            [(key, year, 1) for key in keys for year in (2000, 2001)],
        ),
        add_up,
    )
    for key in keys:
        assert not table.superseded_folders()
        partitions = table.merge(frame(spark, COUNTS_SCHEMA, [(key, 2000, 10)]), add_up)
        assert (
            collect_sorted_rows(table.read(partitions))
            == read_last_written_rows(spark, tmp_path, "key year n")
            == [(key, 2000, 11)]
        )
    assert collect_sorted_rows(
        VersionedTable.open(spark, table.path).read(), "year", "n"
    ) == 4 * [(2000, 11)] + 4 * [(2001, 1)]
    assert [path.rpartition("/")[2] for path in table.superseded_folders()] == [
        "year=2000"
    ]
    assert "EqualTo(_part,2001/a)" in get_physical_plan(table.read(["2001/a"]))


def test_open_loads_table_from_path_without_schema(spark, counts, tmp_path):
    assert collect_sorted_rows(
        VersionedTable.open(spark, counts.path).read()
    ) == collect_sorted_rows(counts.read())
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, str(tmp_path))


def test_read_returns_latest_version(spark, counts):
    for value in range(8):
        counts.replace(frame(spark, COUNTS_SCHEMA, [("a", 2001, value)]), [2001])
        assert collect_sorted_rows(counts.read([2001])) == [("a", 2001, value)]


def test_deleting_last_row_empties_partition(spark, counts):
    counts.upsert(
        frame(spark, COUNTS_SCHEMA, [("a", 2001, 0)]),
        ["key", "year"],
        keep=col("n") > 0,
    )
    assert collect_sorted_rows(counts.read(), "year") == [(2000,), (2000,)]


def test_merge_is_idempotent_for_replayed_batch(spark, counts):
    for batch_id in (0, 0, 1, 1):
        assert counts.merge(
            frame(spark, COUNTS_SCHEMA, [("a", 2001, 10)]), add_up, batch_id
        ) == ["2001"]
    assert collect_sorted_rows(counts.read([2001])) == [("a", 2001, 23)]


def test_failed_update_preserves_previous_version(counts):
    original_rows = collect_sorted_rows(counts.read())
    failing_df = counts.read().withColumn(
        "n", expr("if(year = 2001, raise_error('made-up outage'), 0L)")
    )
    with pytest.raises(PySparkException, match="made-up outage"):
        counts.replace(failing_df, [2000, 2001])
    assert collect_sorted_rows(counts.read()) == original_rows


def test_read_ignores_uncommitted_files(spark, counts, monkeypatch):
    def fail_commit(*_):
        raise OSError("made-up outage")

    changes_df = frame(spark, COUNTS_SCHEMA, [("a", 2001, 10)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("aquatally.sinks.versioned.write_marker", fail_commit)
        counts.merge(changes_df, add_up, batch_id=0)
    assert collect_sorted_rows(counts.read([2001])) == [("a", 2001, 3)]
    counts.merge(changes_df, add_up, batch_id=0)
    assert collect_sorted_rows(counts.read([2001])) == [("a", 2001, 13)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_keeps_latest_reading_in_any_batch_order_even_if_no_data(
    spark, tmp_path, order
):
    earlier = parse_utc("2020-02-01")
    later = parse_utc("2020-03-01")
    batches = [
        [(9, "d", "a", 2020, 1, 1.0, earlier), (2, "d", "b", 2019, 1, 2.0, later)],
        [(3, "d", "a", 2020, 1, 999.0, later), (1, "d", "b", 2019, 1, 3.0, later)],
    ]
    table = open_current_rates_table(spark, str(tmp_path))
    for index in order:
        merge_readings(table, frame(spark, "huc_monthly", batches[index]))
    assert_rows(
        table.read(), "huc12 rate_mgd reading_id", [("a", None, 3), ("b", 2.0, 2)]
    )


def test_latest_readings_are_sorted_by_partition_and_only_dataset_is_url_encoded(
    spark, tmp_path
):
    rows = product(["d/1", "e"], ["a", "b"], [2019, 2020], [1, 2], [1.0])
    readings_df = frame(spark, "huc_monthly", make_reading_rows(rows)).coalesce(1)
    partition_keys = [
        (row.year, row.dataset, row.month)
        for row in latest_readings(readings_df).collect()
    ]
    assert partition_keys == sorted(partition_keys)

    table = open_current_rates_table(spark, str(tmp_path))
    plans = []
    with plans_of_writes(plans.append):
        assert merge_readings(table, readings_df)[:3] == [
            "2019/d%2F1/1",
            "2019/d%2F1/2",
            "2019/e/1",
        ]
    assert [plan.count("UrlCodec") for plan in plans] == [1]
    assert table.read().count() == 16


def test_readings_with_invalid_keys_are_quarantined(spark, odd_data, tmp_path):
    monthly_rates_upsert(spark, odd_data, str(tmp_path), first_yearly_batch=2030)
    reasons = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/readings")
        .select("reason")
        .distinct()
    )
    assert reasons == [
        ("invalid_month",),
        ("missing_dataset",),
        ("missing_huc12",),
        ("year_out_of_range",),
    ]


def test_refresh_rebuilds_only_dataset_years_with_new_readings(spark, tmp_path):
    initial_rows = [
        ("d", "a", 2000, 1, 1.0),
        ("d", "a", 2001, 1, 1.0),
        ("e", "a", 2001, 1, 1.0),
    ]
    late_rows = [("d", "unmapped", 2001, 3, None)]
    initial_df, late_df = (
        frame(spark, "huc_monthly", make_reading_rows(rows))
        for rows in (initial_rows, late_rows)
    )
    report = open_state_report_table(spark, str(tmp_path))
    refresh_state_report(
        report, initial_df, initial_df, frame(spark, "huc_state", [("a", "AA", 1.0)])
    )

    # Scale the crosswalk weight by 10 to identify rebuilt rows. The late-arriving month halves the rate.
    scaled_crosswalk_df = frame(spark, "huc_state", [("a", "AA", 10.0)])
    for _ in range(2):
        refresh_state_report(
            report, initial_df.union(late_df), late_df, scaled_crosswalk_df
        )
        assert_rows(
            report.read(),
            "dataset year mgd",
            [("d", 2000, 1.0), ("d", 2001, 5.0), ("e", 2001, 1.0)],
        )
        assert read_last_written_rows(spark, tmp_path, "dataset year") == [("d", 2001)]


def test_plant_delivery_merge_is_idempotent(spark, odd_data, tmp_path):
    first_run_rows = collect_sorted_rows(
        plant_delivery_merge(spark, odd_data, str(tmp_path))
    )
    assert ("P1", 2016, "O'Brien", "BB", None, 7.0, "updated") in first_run_rows
    assert ("P8", 2021, None, None, None, 10.0, "inserted") in first_run_rows
    assert (
        collect_sorted_rows(plant_delivery_merge(spark, odd_data, str(tmp_path)))
        == first_run_rows
    )

    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/plant_lines").filter(
        "line_no > 1"
    )
    assert collect_sorted_rows(quarantined_df, "file_path", "line_no", "reason") == [
        ("plants/delivery_1.csv", 3, "empty_line"),
        ("plants/delivery_1.csv", 4, "open_quote"),
        ("plants/delivery_1.csv", 10, "ragged_line"),
        ("plants/delivery_3.csv", 2, "missing_column"),
        ("plants/delivery_4.csv", 2, "repeated_name"),
    ]


def test_scan_deliveries_replaces_invalid_utf8_bytes(spark):
    # The invalid byte is synthetic test data.
    content = b"plant_code,plant_name,county,state,year,cooling_type,cu_mgd,wd_mgd\nP1,M\xffll,Elm,AA,2010,,1,2"
    records_df = scan_deliveries(
        frame(spark, "source_files", [("plants/1.csv", content)])
    ).records
    assert_rows(
        records_df, "plant_name wd_mgd", [("M\N{REPLACEMENT CHARACTER}ll", 2.0)]
    )
