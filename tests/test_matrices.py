"""Tests for reading and writing CSV matrices. The malformed input is synthetic."""

import random

from pyspark.sql.functions import spark_partition_id

from aquatally.operators.annualize import compute_annual_volumes
from aquatally.plans.ingest import scan_wide_csv
from aquatally.plans.ingest.matrices import export_matrices, validate_matrices
from aquatally.sinks.matrices import write_matrices
from aquatally.sources.files import read_lines
from aquatally.sources.matrices import (
    LINES_PER_BAND,
    CELLS_PER_BLOCK,
    read_headers,
    scan_matrices,
)
from aquatally.sources.tables import TableCatalog, load_table
from tests.support import (
    assert_rows,
    read_csv_rows,
    few_tasks,
    frame,
    make_matrix_rows,
    get_physical_plan,
    make_reading_rows,
    collect_sorted_rows,
    setting,
)


def test_cells_parse_to_number_null_or_unparsed_text(spark):
    text = "'Month',1,2,3,4,5,6,7, YEAR\r\n7.0,888.0,999.5,\"' -999 '\",,NA,1d,1e999,2000.0\r"
    cells = scan_matrices(
        frame(spark, "matrix_lines", make_matrix_rows("m.csv", "d", text))
    ).cells
    values = [
        (None, None),
        (999.5, None),
        (-999.0, None),
        (None, None),
        (None, "NA"),
        (None, "1d"),
        (None, "1e999"),
    ]
    expected = [
        (f"{index:012d}", 2000, 7, *value)
        for index, value in enumerate(values, start=1)
    ]
    assert_rows(cells, "huc12 year month rate_mgd unparsed", expected)


def test_cells_align_with_headers_at_block_boundaries(spark):
    widths = [
        1,
        CELLS_PER_BLOCK - 3,
        CELLS_PER_BLOCK - 2,
        CELLS_PER_BLOCK - 1,
        2 * CELLS_PER_BLOCK - 2,
        30_000,
    ]
    lines = []
    for width in widths:
        codes = [str(code) for code in range(1, width + 1)]
        rates_except_last = "".join(f"-{code}," for code in codes[:-1])
        lines += make_matrix_rows(
            f"{width}.csv",
            "d",
            f"year,month,{','.join(codes)}\n2000,1,{rates_except_last}",
        )
    cells = scan_matrices(frame(spark, "matrix_lines", lines)).cells
    assert cells.count() == sum(widths)
    assert cells.filter("rate_mgd = -bigint(huc12)").count() == sum(widths) - len(
        widths
    )


def test_long_file_is_split_across_partitions_without_losing_lines(spark):
    line_count = 6 * LINES_PER_BAND
    lines = spark.range(1, line_count + 2).selectExpr(
        "'long.csv' AS file_name",
        "'d' AS dataset",
        "if(id < 100, id, id + 1000000) AS line_no",
        "if(id = 1, 'year,month,7', '2000,1,0.5') AS line",
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sums = collect_sorted_rows(
            scan_matrices(lines).cells.groupBy(spark_partition_id()).sum("rate_mgd")
        )
    assert len(partition_sums) > 2
    assert sum(mgd for _, mgd in partition_sums) == line_count / 2


def test_layouts_are_broadcast_only_within_file_limit(spark, odd_data, monkeypatch):
    lines = load_table(spark, odd_data, "matrix_lines")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        within_limit_df = scan_matrices(lines).cells
        monkeypatch.setattr("aquatally.sources.matrices.MAX_BROADCAST_FILES", 3)
        over_limit_df = scan_matrices(lines).cells
        assert "Broadcast" in get_physical_plan(within_limit_df)
        assert "Broadcast" not in get_physical_plan(over_limit_df)
        assert collect_sorted_rows(over_limit_df) == collect_sorted_rows(
            within_limit_df
        )


def test_read_headers_pushes_down_first_line_filter(spark, odd_data):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        plan = get_physical_plan(
            read_headers(load_table(spark, odd_data, "matrix_lines"))
        )
    text_scans = [
        node
        for node in plan.splitlines()
        if "FileScan" in node and "line:string" in node
    ]
    assert len(text_scans) == 1
    assert "EqualTo(line_no,1)]" in text_scans[0]


def test_skipped_files_and_lines_are_quarantined_with_their_reason(
    spark, odd_data, tmp_path
):
    scan_wide_csv(spark, odd_data, str(tmp_path))
    assert (tmp_path / "matrix_cells/dataset=ir_cu").is_dir()
    reasons = [
        "ragged_line",
        "bad_period",
        "bad_period",
        "bad_period",
        "ragged_line",
        "ragged_line",
        "bad_period",
    ]
    expected = [
        *(
            ("dirty.csv", line_no, reason)
            for line_no, reason in enumerate(reasons, start=6)
        ),
        ("no_header.csv", 2, "skipped_file"),
        ("no_month.csv", 1, "missing_column"),
        ("no_month.csv", 2, "skipped_file"),
        ("twice.csv", 1, "repeated_name"),
        ("twice.csv", 2, "skipped_file"),
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/matrix_lines"),
        "file_name line_no reason",
        expected,
    )


def test_validation_counts_duplicate_and_missing_months(spark):
    text = "year,month,1\n2000,11,1\n2000,11,1\n2001,3,1\n\n2001,13,1"
    findings = validate_matrices(
        scan_matrices(
            frame(spark, "matrix_lines", make_matrix_rows("m.csv", "d", text))
        )
    )
    assert collect_sorted_rows(findings) == [("m.csv", "d", "ok", 5, 1, 1, 1, 1, 3)]


def test_line_numbering_handles_file_splits_and_special_characters_in_paths(
    spark, tmp_path
):
    line_counts = {
        ("a b+%20[1].csv", "one"): 300,
        ("old/plain.csv", "one"): 40,
        ("plain.csv", "007"): 1,
    }
    expected = []
    for (name, dataset), line_count in line_counts.items():
        lines = [
            f"{dataset},{'x' * (line_no % 30)}\r" if line_no % 17 else ""
            for line_no in range(1, line_count + 1)
        ]
        (path := tmp_path / f"dataset={dataset}" / name).parent.mkdir(exist_ok=True)
        path.write_bytes("\n".join(lines).encode("utf-8-sig"))
        expected += make_matrix_rows(name, dataset, "\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        assert collect_sorted_rows(
            read_lines(spark, str(tmp_path), ["dataset"])
        ) == sorted(expected)
        paths = {
            "one": f"{tmp_path}/dataset=one/",
            "007": f"{tmp_path}/dataset=007/plain.csv",
        }
        assert collect_sorted_rows(
            TableCatalog(spark, None, matrices=paths)["matrix_lines"]
        ) == sorted(expected)


def test_line_numbering_of_many_small_files_uses_few_tasks_without_shuffling_text(
    spark, tmp_path
):
    expected = []
    for index in range(600):
        (folder := tmp_path / str(index)).mkdir()
        (folder / "m.csv").write_text(text := f"year,month,{index}\n2000,1,1")
        expected += make_matrix_rows(f"{index}/m.csv", "d", text)
    with few_tasks(spark), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        lines = TableCatalog(spark, None, matrices={"d": str(tmp_path)})["matrix_lines"]
        assert collect_sorted_rows(lines) == sorted(expected)
        assert "hashpartitioning" not in get_physical_plan(lines)


def test_export_writes_one_file_per_region_with_means_and_empty_cells(spark, tmp_path):
    values = [
        ("d", "010100000002", 2001, 1, 1.0),
        ("d", "010100000002", 2001, 1, 2.0),
        ("d", "010100000001", 2000, 12, 0.1 + 0.2),
        ("d", "019900000001", 2000, 2, 1e-7),
        ("d", "010100000003", 2000, 3, 999.0),
        ("d", "020100000001", 2000, 1, 5.0),
    ]
    export_matrices(
        frame(spark, "huc_monthly", make_reading_rows([("old", "03", 2000, 1, 1.0)])),
        str(tmp_path / "out"),
    )
    export_matrices(
        frame(spark, "huc_monthly", make_reading_rows(values)), str(tmp_path / "out")
    )
    assert sorted(path.name for path in tmp_path.glob("out/*/region=*")) == [
        "region=01",
        "region=02",
    ]
    assert read_csv_rows(tmp_path / "out/dataset=d/region=01") == [
        ["year", "month", "010100000001", "010100000002", "019900000001"],
        ["2000", "2", "", "", "1.0E-7"],
        ["2000", "12", "0.30000000000000004", "", ""],
        ["2001", "1", "", "1.5", ""],
    ]


def test_wide_sparse_matrix_round_trips(spark, tmp_path):
    rng = random.Random(3)
    codes = [f"01{code:010d}" for code in rng.sample(range(10**7), 25_000)]
    rows = sorted(
        ("d", code, 2000, rng.randint(1, 12), rng.lognormvariate(0, 6))
        for code in codes
    )
    rates = frame(
        spark,
        "dataset string, huc12 string, year int, month int, rate_mgd double",
        rows,
    )
    write_matrices(
        compute_annual_volumes(rates, ["dataset", "huc12"], "rate_mgd"),
        ["dataset"],
        str(tmp_path / "matrices"),
    )
    cells = scan_matrices(load_table(spark, str(tmp_path), "matrix_lines")).cells
    assert (
        collect_sorted_rows(cells.filter("rate_mgd IS NOT NULL"), *rates.columns)
        == rows
    )
