"""End-to-end release tests on arbitrarily named raw files. The malformed files and lines are synthetic."""

from functools import partial
from pathlib import Path

import pytest

from aquatally.cli import main
from aquatally.execution import run_concurrently
from aquatally.operators.screening import validate_monthly
from aquatally.plans.reports.release import (
    publish_county_release,
    publish_state_release,
)
from aquatally.plans.reports.rules import Rules
from aquatally.sources.tables import TableCatalog
from tests.examples import A
from tests.shapefiles import build_layer_files
from tests.support import (
    M3_PER_MGAL,
    assert_rows,
    read_csv_rows,
    few_tasks,
    get_physical_plan,
    collect_sorted_rows,
    setting,
)

HUC_STATE_FIELDS = ["HUC12", "STUSPS", "frac2"]
AREA_FIELDS = ["wsa_agidf", "NAME", "state_name", "fraction"]
PLANT_HEADER = "plant_code,plant_name,county,state,year,cooling_type,cu_mgd,wd_mgd"
COUNTY_LAYER = build_layer_files(
    "gis/Counties",
    ["GEOID", "NAME", "STUSPS", "STATE_NAME"],
    [("01001", "Elm", "AA", "Alpha")],
)


def write_files(folder, files):
    for name, content in files:
        (path := folder / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def get_rejected_files(spark, output_dir, dataset):
    rejected_df = spark.read.parquet(f"{output_dir}/rejected/dataset={dataset}")
    return {
        (Path(name).name, reason)
        for name, reason in collect_sorted_rows(rejected_df, "file_name", "reason")
    }


def test_state_release_aggregates_valid_layers_and_rejects_invalid_input(
    spark, tmp_path
):
    files = [
        *build_layer_files("gis/States", ["STUSPS"], [("AA",), ("BB",), ("CC",)]),
        *build_layer_files(
            "gis/cut 1", HUC_STATE_FIELDS, [(A, "AA", 0.25), (A, "BB", 0.5)]
        ),
        *build_layer_files(
            "gis/cut 2", HUC_STATE_FIELDS, [(A, "AA", 0.25), (A, "AA", 0.25)]
        ),
        *build_layer_files("gis/cut 3", HUC_STATE_FIELDS[:2], [(A, "CC")]),
        build_layer_files("gis/cut 4", HUC_STATE_FIELDS, [(A, "CC", 1)])[1],
        ("Irrigation [final].csv", f"Year,Month,{A}\n2000,4,8\n2000,6,1,1\n"),
        (
            "supply.csv",
            f"HUC12,year,month,ps_cu_m3_mtot\n{A},2001,4,{120 * M3_PER_MGAL}\n{A},2001,6\n",
        ),
    ]
    write_files(tmp_path, files)
    datasets = {
        "ir_cu": f"{tmp_path}/Irrigation [final].csv",
        "ps_cu": f"{tmp_path}/supply.csv",
    }
    output_dir = tmp_path / "out"
    states = f"{tmp_path}/gis/States.shp"
    release = partial(
        publish_state_release,
        spark,
        datasets,
        str(output_dir),
        states=states,
        rules=Rules.ORIGINAL,
    )

    expected = [
        ("ir_cu", "AA", 6.0),
        ("ir_cu", "BB", 4.0),
        ("ps_cu", "AA", 3.0),
        ("ps_cu", "BB", 2.0),
    ]
    assert_rows(
        release(crosswalk=f"{tmp_path}/gis/cut*"), "dataset stusps mgd", expected
    )
    rejected_layers = {("cut 3", "missing_field"), ("cut 4", "missing_file")}
    for dataset, path in datasets.items():
        assert get_rejected_files(spark, output_dir, dataset) == rejected_layers | {
            (Path(path).name, "ragged_line")
        }
    assert (
        spark.read.parquet(f"{output_dir}/maps")
        .filter("geometry IS NOT NULL AND crs IS NOT NULL")
        .count()
        == 6
    )

    assert release(crosswalk=f"{tmp_path}/gis/cut 3.shp").isEmpty()
    assert [
        read_csv_rows(output_dir / f"reports/dataset={dataset}") for dataset in datasets
    ] == [[["stusps"]]] * 2


def test_county_release_includes_all_delivered_records_and_uses_state_from_first_layer(
    spark, tmp_path
):
    files = [
        *COUNTY_LAYER,
        *build_layer_files(
            "areas [new]/10", AREA_FIELDS, [("007", "Elm", "Alpha", 0.5)]
        ),
        *build_layer_files(
            "areas [new]/9", AREA_FIELDS, [("007", "Elm", "Beta", 0.125)] * 2
        ),
        (
            "inbox/a.csv",
            f'{PLANT_HEADER}\nP1,"Mill, old",Elm,AA,2008,pond,1,2\nP1,Mill,Elm,AA,2008,pond,1,204,5\n',
        ),
        ("inbox/b.csv", f"{PLANT_HEADER.upper()}\nP1,Mill,Elm,AA,2008.0,pond,999,20\n"),
        ("inbox/c.csv", "county,year,cu_mgd,wd_mgd\nElm,2008,7,7\n"),
        ("people.csv", "sys_id,year,pop,est_per_capita\n007,2000,10000,100\n"),
    ]
    write_files(tmp_path, files)
    cells_df = publish_county_release(
        spark,
        {"te": f"{tmp_path}/inbox", "ps_wd": f"{tmp_path}/people.csv"},
        f"{tmp_path}/out",
        service_areas=f"{tmp_path}/areas [new]",
        counties=f"{tmp_path}/gis/Counties.shp",
        rules=Rules.ORIGINAL,
    )
    expected = [
        ("cumgd2008", None, 1.0, 1),
        ("wdgpd_2000", "Alpha", 0.75, 1),
        ("wdmgd2008", None, 22.0, 1),
    ]
    assert_rows(cells_df, "label state mgd map_rows", expected)
    assert get_rejected_files(spark, tmp_path / "out", "te") == {
        ("a.csv", "ragged_line"),
        ("c.csv", "missing_column"),
    }


def test_crosswalk_rows_are_ordered_by_layer_and_record_across_partitions(
    spark, tmp_path
):
    record_counts = {"B": 3, "a": 60, "c": 9}
    names_by_layer = {
        layer: [f"{layer} {i}" for i in range(count)]
        for layer, count in record_counts.items()
    }
    for layer, names in names_by_layer.items():
        write_files(
            tmp_path,
            build_layer_files(
                layer, AREA_FIELDS, [("W", name, "Alpha", 1) for name in names]
            ),
        )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        crosswalk_df = TableCatalog(
            spark, None, deliveries={"wsa_county": str(tmp_path)}
        )["wsa_county"]
    assert [
        name for _, name in collect_sorted_rows(crosswalk_df, "row_ord", "name")
    ] == sum(names_by_layer.values(), [])


def test_cli_accepts_deliveries_option(spark, tmp_path):
    write_files(
        tmp_path,
        [
            *COUNTY_LAYER,
            ("inbox/a.csv", f"{PLANT_HEADER}\nP1,Mill,Elm,AA,2008,pond,1,2\n"),
        ],
    )
    input_args = f"--table counties={tmp_path}/gis/Counties.shp --deliveries plant_annual={tmp_path}/inbox/*.csv"
    main(
        f"county --rules corrected --datasets te --output {tmp_path} {input_args}".split(),
        spark,
    )
    assert read_csv_rows(tmp_path / "county/reports/dataset=te")[1:] == [
        ["Elm", "AA", "1.0", "2.0"]
    ]


def test_catalog_rejects_deliveries_for_unsupported_tables(spark):
    with pytest.raises(ValueError, match="counties"):
        TableCatalog(spark, None, deliveries={"counties": "gis"})


def test_crosswalk_with_many_small_layers_is_read_in_few_tasks(spark, tmp_path):
    for i in range(200):
        write_files(
            tmp_path, build_layer_files(f"cut {i}", HUC_STATE_FIELDS, [(A, "AA", 0.25)])
        )
    original_conf = spark.conf.getAll
    with few_tasks(spark):
        crosswalk_df = TableCatalog(
            spark, None, deliveries={"huc_state": f"{tmp_path}/cut*"}
        )["huc_state"]
        assert_rows(crosswalk_df, "huc12 stusps frac2", [(A, "AA", 0.25)] * 200)
    assert crosswalk_df.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_concurrent_crosswalk_lookups_return_same_dataframe(spark, tmp_path):
    write_files(tmp_path, build_layer_files("cut", HUC_STATE_FIELDS, [(A, "AA", 0.25)]))
    catalog = TableCatalog(spark, None, deliveries={"huc_state": str(tmp_path)})
    first_df, second_df = run_concurrently(spark, [lambda: catalog["huc_state"]] * 2)
    assert first_df is second_df


def test_csv_validation_does_not_reparse_numeric_columns(spark, tmp_path):
    csv_text = "year,wsa_agidf,month,ps_cu_m3_mtot,a.b\n2000.0,007,1,2.5,x\n2000,007,13,1,x\nNA,007,1,1,x\n"
    write_files(tmp_path, [("wsa_monthly.csv", csv_text)])
    volumes_df = TableCatalog(spark, str(tmp_path))["wsa_monthly"]
    valid_df = validate_monthly(volumes_df, [], range(2000, 2021)).kept
    assert (
        get_physical_plan(valid_df).count("RLIKE")
        == get_physical_plan(volumes_df).count("RLIKE")
        > 0
    )
    assert collect_sorted_rows(valid_df) == [(2000, "007", 1, 2.5, "x")]
