"""Tests for loading input tables from Parquet, CSV and shapefiles."""

import pytest

from aquatally.operators.columns import SchemaError
from aquatally.plans.analysis import state_annual_change
from aquatally.plans.reports.batch import run_county_batch
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.thermoelectric import thermoelectric_report
from aquatally.sources.tables import TableCatalog, load_table, list_matrix_datasets
from tests.examples import EXAMPLE_TABLES, A
from tests.shapefiles import build_layer_files, parse_wkb_polygons, make_square_ring
from tests.support import (
    assert_rows,
    read_csv_rows,
    get_physical_plan,
    collect_sorted_rows,
    setting,
    write_tables,
)


def test_csv_ids_remain_strings_and_measures_are_cast(spark, tmp_path):
    (tmp_path / "wsa_annual.csv").write_text(
        '"SYS_ID", Year ,Pop,EST_PER_CAPITA\r\n007,2000.0,NA, 1e2 \r\n'
    )
    assert collect_sorted_rows(load_table(spark, str(tmp_path), "wsa_annual")) == [
        ("007", 2000, None, 100.0)
    ]


def test_csv_load_parses_quoted_fields_and_preserves_row_order(spark, tmp_path):
    csv_text = 'plant_name,county,year,cu_mgd,wd_mgd\n"Acme, ""A"", Inc",O\'Brien,2008,1,2\nMill,Elm,2008,3,4\n'
    (tmp_path / "plant_annual.csv").write_text(csv_text)
    plants_df = load_table(spark, str(tmp_path), "plant_annual")
    assert_rows(
        plants_df,
        "row_ord plant_name county",
        [(0, 'Acme, "A", Inc', "O'Brien"), (1, "Mill", "Elm")],
    )


def test_malformed_csv_lines_are_rejected_with_reason_and_excluded_from_report(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    malformed_lines = {
        "W2,2000,1,204,100": "ragged_line",
        "W2,2001,5": "ragged_line",
        'W2,2002,"1,100': "open_quote",
    }
    lines = ["sys_id,year,pop,est_per_capita", "W2,2003,1204,100", "", *malformed_lines]
    (tmp_path / "wsa_annual.csv").write_text("\n".join(lines))
    (tmp_path / "wsa_county.csv").write_text(
        "wsa_agidf,name,state_name,fraction\nW2,Lake,Delta,1\nW2,Elm,1\n"
    )
    catalog = TableCatalog(
        spark, write_tables(tmp_path, counties=EXAMPLE_TABLES["counties"])
    )
    run_county_batch(catalog, str(tmp_path / "out"), ["ps_wd"], rules=Rules.ORIGINAL)

    report_rows = read_csv_rows(tmp_path / "out/reports/dataset=ps_wd")
    assert report_rows == [
        ["county", "state", "wdgpd_2003"],
        ["Lake", "Delta", "0.1204"],
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected/dataset=ps_wd")
    assert dict(
        collect_sorted_rows(rejected_df, "line", "reason")
    ) == malformed_lines | {"W2,Elm,1": "ragged_line"}


def test_each_csv_file_is_parsed_with_its_own_normalized_header(spark, tmp_path):
    (table_dir := tmp_path / "wsa_annual.csv").mkdir()
    (table_dir / "1.csv").write_text("sys_id,year,pop,est_per_capita\nW1,2000,1,2\n")
    (table_dir / "2.csv").write_bytes(
        'Pop,"SYS_ID", Year,note,EST_PER_CAPITA\n3,W2,2001,new,4\n'.encode("utf-8-sig")
    )
    (table_dir / "3.csv").write_text("")
    expected = [("W1", 2000, 1.0, 2.0, None), ("W2", 2001, 3.0, 4.0, "new")]
    assert (
        collect_sorted_rows(load_table(spark, str(tmp_path), "wsa_annual")) == expected
    )
    (table_dir / "4.csv").write_text("sys_id,year,pop,est_per_capita,POP\n")
    with pytest.raises(SchemaError, match="4.csv repeat .* pop"):
        load_table(spark, str(tmp_path), "wsa_annual")


def test_csv_rows_are_ordered_by_path_and_line_regardless_of_file_size_and_splits(
    spark, tmp_path
):
    (table_dir := tmp_path / "wsa_county.csv").mkdir()
    names_by_file = {
        "1.csv": ["first"],
        "2.csv": [f"middle {i}" for i in range(200)],
        "3.csv": ["last", "of all"],
    }
    for file, names in names_by_file.items():
        (table_dir / file).write_text(
            "wsa_agidf,name,state_name,fraction\n"
            + "".join(f"W,{n},S,1\n" for n in names)
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        sorted_rows = collect_sorted_rows(
            load_table(spark, str(tmp_path), "wsa_county"), "row_ord", "name"
        )
    assert [name for _, name in sorted_rows] == [
        name for names in names_by_file.values() for name in names
    ]


def test_county_batch_reads_only_irrigation_matrices(spark, tmp_path):
    for dataset, file in {
        "ir_wd_tot": "total.csv",
        "ir_cu": "used.csv",
        "te_cu_gw": "unreadable.csv.gz",
    }.items():
        (dataset_dir := tmp_path / f"matrices/dataset={dataset}").mkdir(parents=True)
        # The .gz file contains plain text, so any job that reads it fails.
        (dataset_dir / file).write_text(f"year,month,{A}\n2000,1,1\n")
    layers = {name: EXAMPLE_TABLES[name] for name in ("counties", "huc_county")}
    catalog = TableCatalog(spark, write_tables(tmp_path, **layers))

    assert list_matrix_datasets(catalog) == ["ir_cu", "ir_wd_tot", "te_cu_gw"]
    headers = run_county_batch(
        catalog, str(tmp_path / "out"), ["ir_wd_tot", "ir_cu"], rules=Rules.CORRECTED
    )
    assert set(headers.values()) == {("county_geoid", "wdmgd2000")}
    with pytest.raises(Exception, match="unreadable.csv.gz"):
        catalog["matrix_lines"].count()


def test_missing_required_column_or_table_raises(spark, tmp_path):
    (tmp_path / "huc_volume.csv").write_text("huc12,year\n1,2000\n")
    with pytest.raises(
        SchemaError, match="huc_volume.csv lacks .* month, ps_cu_m3_mtot"
    ):
        load_table(spark, str(tmp_path), "huc_volume")
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path), "states")


def test_shapefile_load_preserves_record_order_and_geometry(spark, tmp_path):
    records = [("W2", "Lake", "Beta", 1), ("W1", "Elm", "Alpha", 0.5)]
    for name, content in build_layer_files(
        "wsa_county", ["WSA_AGIDF", "NAME", "STATE_NAME", "fraction"], records
    ):
        (tmp_path / name).write_bytes(content)
    layer_df = load_table(spark, str(tmp_path), "wsa_county")
    assert_rows(
        layer_df,
        "row_ord wsa_agidf name state_name fraction",
        [(1, *records[0]), (2, *records[1])],
    )
    assert parse_wkb_polygons(layer_df.filter("row_ord = 2").first().geometry) == [
        [make_square_ring(1, 0)]
    ]


def test_source_file_paths_are_relative_to_data_dir(spark, tmp_path):
    (tmp_path / "plants").mkdir()
    (tmp_path / "plants/delivery 1.csv").write_bytes(b"text")
    assert collect_sorted_rows(load_table(spark, str(tmp_path), "source_files")) == [
        ("plants/delivery 1.csv", b"text")
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_data):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        readings_plan = get_physical_plan(state_annual_change(spark, odd_data))
        plants_plan = get_physical_plan(
            thermoelectric_report(TableCatalog(spark, odd_data), Rules.ORIGINAL).totals
        )
    assert "GreaterThanOrEqual(year,2000), LessThanOrEqual(year,2020)" in readings_plan
    assert "received_at" not in readings_plan
    assert "geometry" not in plants_plan
    assert "plant_name" not in plants_plan
