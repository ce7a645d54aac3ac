"""Tests for streaming jobs. Input files are added manually, then the query restarts from its checkpoint."""

import os
from dataclasses import replace
from datetime import date
from itertools import count, product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aquatally.streaming.jobs import open_stream
from tests.examples import EXAMPLE_TABLES, A, B
from tests.support import (
    M3_PER_MGAL,
    NAN,
    make_arrow_table,
    assert_rows,
    few_tasks,
    get_file_mtimes,
    read_last_written_rows,
    setting,
    parse_utc,
    write_tables,
)

JANUARY = parse_utc("2021-01-03T23:00")
FEBRUARY = parse_utc("2021-02-01")
MARCH = parse_utc("2021-03-01")


def backdate(path, days):
    mtime = path.stat().st_mtime - days * 86_400
    os.utime(path, (mtime, mtime))


class FileStreamHarness:
    """Manage a source directory and the streaming job that reads from it."""

    def __init__(self, spark, base_dir, stream, table):
        self.folder = base_dir / "feed"
        self.output = base_dir / "out"
        self._table = table
        self._numbers = count()
        self.folder.mkdir()
        crosswalks = {
            name: EXAMPLE_TABLES[name] for name in ("huc_state", "wsa_county")
        }
        data_dir = write_tables(base_dir / "data", **crosswalks)
        self.open = lambda: open_stream(
            spark, stream, str(self.folder), data_dir, str(self.output)
        )

    def deliver(self, *rows, days_old=0):
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(self._table, rows), staging_path)
        backdate(staging_path, days_old)
        staging_path.rename(self.folder / f"{next(self._numbers)}.parquet")
        return self

    def catch_up(self):
        return self.open().catch_up()

    def crash_and_catch_up(self):
        """Fail after a batch is applied but before Spark commits it, then restart to replay the batch."""
        job = self.open()

        def apply_and_fail(batch_df, batch_id):
            job.apply(batch_df, batch_id)
            raise OSError("made-up outage")

        with pytest.raises(StreamingQueryException, match="made-up outage"):
            replace(job, apply=apply_and_fail).catch_up()
        return self.catch_up()


@pytest.fixture
def feed_for(spark, tmp_path):
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield lambda stream, table="huc_monthly": FileStreamHarness(
            spark, tmp_path, stream, table
        )


def test_new_month_updates_annual_rate_of_every_watershed(feed_for):
    feed = feed_for("state_consumption", "huc_volume")
    initial_df = feed.deliver(
        (A[1:], 2001, 1, 31 * M3_PER_MGAL), (None, 2001, 5, 1.0)
    ).catch_up()
    assert_rows(initial_df, "stusps mgd", [("AA", 0.75), ("BB", 0.25), ("CC", 0.0)])
    updated_df = feed.deliver(
        (f"{A}.0", 2001, 1, 93 * M3_PER_MGAL), (B, 2001, 2, 999)
    ).crash_and_catch_up()
    assert_rows(updated_df, "stusps mgd", [("AA", 0.7881), ("BB", 0.2627), ("CC", 0.0)])


def test_county_monthly_totals_do_not_double_count_replayed_batch(feed_for):
    feed = feed_for("county_consumption", "wsa_monthly")
    one_mgd = 31 * M3_PER_MGAL
    feed.deliver(("W1", 2001, 1, one_mgd), ("W2", 2000, 1, one_mgd))
    feed.deliver(("W1", 2001, 13, 1), ("W1", 2001, 1, NAN)).catch_up()
    df = feed.deliver(
        ("W1", 2001, 1, one_mgd), ("w1", 2001, 1, one_mgd), ("W1", 2001, 1, 888)
    ).crash_and_catch_up()
    expected = [
        ("Delta", "Lake", 2, 1.5),
        ("Delta", "Pine", 2, 0.5),
        ("Epsilon", "Lake", 1, 1.0),
    ]
    assert_rows(df, "state county pairs cu_mgd", expected)


def test_late_file_with_year_old_mtime_is_processed_exactly_once(feed_for):
    feed = feed_for("county_consumption", "wsa_monthly")
    one_mgd = 31 * M3_PER_MGAL
    feed.deliver(("W2", 2001, 1, one_mgd)).catch_up()
    feed.deliver(("W2", 2001, 1, 10 * one_mgd), days_old=400)
    for _ in range(2):
        assert_rows(feed.catch_up(), "pairs cu_mgd", [(2, 11.0)])


def test_late_matrix_with_year_old_mtime_is_processed_exactly_once(feed_for):
    feed = feed_for("national_months")
    (dataset_dir := feed.folder / "dataset=ir_cu").mkdir()
    (dataset_dir / "fresh.csv").write_text("year,month,1\n2000,1,1\n")
    feed.catch_up()
    (dataset_dir / "old.csv").write_text("year,month,1\n2000,1,10\n")
    backdate(dataset_dir / "old.csv", 400)
    for _ in range(2):
        assert_rows(feed.catch_up(), "files total_mgd", [(2, 11.0)])


def test_running_stream_discovers_new_files_and_uses_rocksdb_state_store(feed_for):
    feed = feed_for("year_completeness")
    job = feed.open()
    query = job.start("100 milliseconds")
    try:
        feed.deliver((1, "d", A, 2020, 1, 1.0, MARCH))
        query.processAllAvailable()
        metrics = [
            operator.customMetrics
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
    finally:
        query.stop()
    assert_rows(job.table.read(), "huc12 months", [(A, 1)])
    assert "rocksdbPutCount" in metrics[0]


def test_revisions_update_and_retract_state_totals(feed_for):
    feed = feed_for("state_months")
    initial_df = feed.deliver(
        (1, "d", A, 2020, 1, 4.0, FEBRUARY), (2, "d", B, 2020, 1, 1.0, FEBRUARY)
    ).catch_up()
    assert_rows(initial_df, "stusps watersheds mgd", [("AA", 1, 3.0), ("BB", 2, 2.0)])
    retraction = (3, "d", A, 2020, 1, 999.0, MARCH)
    stale_row = (4, "d", B, 2020, 1, 50.0, JANUARY)
    updated_df = feed.deliver(retraction, stale_row, stale_row).crash_and_catch_up()
    assert_rows(updated_df, "stusps watersheds mgd", [("BB", 1, 1.0)])


def test_overuse_alert_requires_both_rates_and_clears_when_resolved(feed_for):
    feed = feed_for("overuse_alerts")
    feed.deliver(
        (1, "ir_cu", A, 2020, 1, 5.0, FEBRUARY), (2, "other", A, 2020, 1, 1.0, MARCH)
    )
    assert feed.catch_up().isEmpty()
    alerts_df = feed.deliver((3, "ir_wd_tot", A, 2020, 1, 4.0, JANUARY)).catch_up()
    assert_rows(
        alerts_df, "huc12 cu_mgd wd_mgd last_received_at", [(A, 5.0, 4.0, FEBRUARY)]
    )
    assert (
        feed.deliver((4, "ir_wd_tot", A, 2020, 1, None, JANUARY))
        .crash_and_catch_up()
        .isEmpty()
    )


def test_year_is_complete_when_twelfth_month_first_arrives(feed_for):
    feed = feed_for("year_completeness")
    columns = "months completed_at first_annual_mgd"
    rows = [(month, "d", A, 2020, month, 1.0, FEBRUARY) for month in range(1, 12)]
    assert_rows(
        feed.deliver(*rows, (12, "d", A, 2020, 12, 888.0, JANUARY)).catch_up(),
        columns,
        [(11, None, None)],
    )
    december = (13, "d", A, 2020, 12, 1.0, MARCH)
    earlier = (14, "d", A, 2020, 2, 2.0, JANUARY)
    revision = (15, "d", A, 2020, 3, 9.0, MARCH)
    assert_rows(
        feed.deliver(december, earlier, revision).crash_and_catch_up(),
        columns,
        [(12, MARCH, 395 / 366)],
    )


def test_duplicate_readings_are_detected_across_batches(feed_for):
    feed = feed_for("delivery_weeks")
    late_row = (1, "d", A, 2020, 10, 999.0, JANUARY)
    invalid_key_row = (2, None, A, 2020, 13, None, JANUARY)
    feed.deliver(late_row, late_row, invalid_key_row).catch_up()
    df = feed.deliver(
        late_row, invalid_key_row, (3, "d", A, 2020, 11, 1.0, JANUARY)
    ).crash_and_catch_up()
    week_start = date(2020, 12, 28)
    expected = [(None, week_start, 1, 1, 1, 0, 0), ("d", week_start, 2, 2, 0, 1, 1)]
    assert_rows(
        df, "dataset week_start readings redeliveries bad_keys no_data late", expected
    )


@pytest.mark.parametrize(
    ("stream", "table", "columns", "rewritten"),
    [
        ("state_months", "current_rates", "dataset month", [("d", 2), ("d", 2)]),
        ("year_completeness", "year_completeness", "dataset huc12", [("d", A)]),
        ("delivery_weeks", "delivered_readings", "dataset reading_id", [("d", 99)]),
    ],
)
def test_late_reading_does_not_rewrite_entire_year(
    spark, feed_for, stream, table, columns, rewritten
):
    feed = feed_for(stream)
    keys = product(["d", "e"], [A, B], [2020], [1, 2])
    feed.deliver(
        *((reading_id, *key, 1.0, FEBRUARY) for reading_id, key in enumerate(keys))
    ).catch_up()
    original_mtimes = get_file_mtimes(feed.output / table / "data")
    feed.deliver((99, "d", A, 2020, 2, 5.0, MARCH)).catch_up()
    assert read_last_written_rows(spark, feed.output / table, columns) == rewritten
    assert original_mtimes.items() <= get_file_mtimes(feed.output).items()


def test_late_volume_for_existing_month_does_not_reapportion_other_watersheds(
    spark, feed_for
):
    feed = feed_for("state_consumption", "huc_volume")
    one_mgd = 31 * M3_PER_MGAL
    feed.deliver((A, 2001, 1, one_mgd), (B, 2001, 1, 10 * one_mgd)).catch_up()
    report_df = feed.deliver((A, 2001, 1, 7 * one_mgd)).crash_and_catch_up()
    assert_rows(report_df, "stusps mgd", [("AA", 3.0), ("BB", 11.0), ("CC", 0.0)])
    assert read_last_written_rows(
        spark, feed.output / "watershed_consumption", "huc12"
    ) == [(A,)]
    assert read_last_written_rows(spark, feed.output / "bucket_consumption", "mgd") == [
        (0.0,),
        (1.0,),
        (3.0,),
    ]


def test_each_matrix_file_is_ingested_exactly_once(spark, feed_for):
    feed = feed_for("national_months")
    assert feed.catch_up().isEmpty()
    (dataset_dir := feed.folder / "dataset=ir_cu").mkdir()
    (dataset_dir / "first [1].csv").write_text(
        "year,month,1,2\n2000,1,1.5,999\n2000,1,1,NA\n"
    )
    assert_rows(feed.catch_up(), "", [("ir_cu", 2000, 1, 1, 4, 2, 2.5)])
    (dataset_dir / "second.csv").write_text(
        "3,Month,Year\n4,1,2000\n888,2,2000\n4,13,2000\n"
    )
    expected = [("ir_cu", 2000, 1, 2, 5, 3, 6.5), ("ir_cu", 2000, 2, 1, 1, 0, 0.0)]
    assert_rows(feed.crash_and_catch_up(), "", expected)

    cells_df = spark.read.parquet(str(feed.output / "matrix_cells"))
    assert_rows(
        cells_df.groupBy("file_name").count(),
        "",
        [("first [1].csv", 4), ("second.csv", 2)],
    )
    quarantined_df = spark.read.parquet(str(feed.output / "quarantine/matrix_lines"))
    assert_rows(
        quarantined_df, "file_name line_no reason", [("second.csv", 4, "bad_period")]
    )


def test_many_small_matrices_are_processed_in_one_batch_with_few_tasks(spark, feed_for):
    feed = feed_for("national_months")
    (dataset_dir := feed.folder / "dataset=ir_cu").mkdir()
    for index in range(1_200):
        (dataset_dir / f"{index}.csv").write_text(f"year,month,{index}\n2000,1,0.5\n")
    with few_tasks(spark):
        assert_rows(
            feed.catch_up(), "", [("ir_cu", 2000, 1, 1_200, 1_200, 1_200, 600.0)]
        )
    assert [
        batch_dir.name for batch_dir in (feed.output / "matrix_cells").iterdir()
    ] == ["batch=0"]


def test_matrix_file_splits_preserve_line_numbers_and_dataset_partition(
    spark, feed_for
):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "200"):
        feed = feed_for("national_months")
        for partition_value in ("a%2Fb+c 5%", "__HIVE_DEFAULT_PARTITION__"):
            (matrix_dir := feed.folder / f"dataset={partition_value}/old").mkdir(
                parents=True
            )
            (matrix_dir / "m+%20.csv").write_text(
                "year,month,1\n" + "2000,1,1\n" * 98 + "2000,13,1\n"
            )
        assert_rows(
            feed.catch_up(), "dataset files cells", [("", 1, 98), ("a/b+c 5%", 1, 98)]
        )
    quarantined_df = spark.read.parquet(str(feed.output / "quarantine/matrix_lines"))
    assert_rows(quarantined_df, "file_name line_no", [("old/m+%20.csv", 100)] * 2)
