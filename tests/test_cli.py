"""CLI tests using a directory of raw CSV files and shapefiles, as delivered by a data provider."""

import csv
import re
import shutil
from pathlib import Path

import pytest

from aquatally.cli import JOBS, main
from tests.examples import EXAMPLE_TABLES
from tests.shapefiles import build_layer_files
from tests.support import make_arrow_table, assert_rows, read_csv_rows, write_tables

LAYER_FIELDS = {
    "states": ["STUSPS", "NAME"],
    "counties": ["GEOID", "NAME", "STUSPS", "STATE_NAME"],
    "huc_state": ["HUC12", "STUSPS", "frac2"],
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("delivery")
    for name, rows in EXAMPLE_TABLES.items():
        if name == "matrix_lines":
            (data_dir / "matrices/dataset=ir_wd_tot").mkdir(parents=True)
            (data_dir / "matrices/dataset=ir_wd_tot/total.csv").write_text(
                "\n".join(row[-1] for row in rows)
            )
        elif fields := LAYER_FIELDS.get(name):
            for file_name, content in build_layer_files(
                name, fields, [row[: len(fields)] for row in rows]
            ):
                (data_dir / file_name).write_bytes(content)
        else:
            with (data_dir / f"{name}.csv").open("w", newline="") as file:
                csv.writer(file).writerows(
                    [map(str.upper, make_arrow_table(name, []).column_names), *rows]
                )
    return data_dir


@pytest.fixture
def run(spark, delivery, tmp_path, capsys):
    def run_command(command):
        main(
            [*command.split(), "--data", str(delivery), "--output", str(tmp_path)],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_state_reports_can_be_published_and_resumed(run, spark, tmp_path):
    assert run("state --rules original --resume") == "Published: ir_wd_tot, ps_cu\n"
    assert read_csv_rows(tmp_path / "state/reports/dataset=ir_wd_tot")[:2] == [
        ["stusps", "year2000"],
        ["AA", "4.885275"],
    ]
    layer_df = spark.read.parquet(f"{tmp_path}/state/maps/dataset=ps_cu").filter(
        "stusps = 'AA'"
    )
    assert_rows(layer_df, "name crs year2001", [("Alpha", 'GEOGCS["Test"]', 0.7881)])
    assert run("state --rules original --resume") == "Published: nothing\n"


def test_unpublishable_dataset_fails_command_without_blocking_other_datasets(
    run, tmp_path
):
    for resume_flag in ("", "--resume", "--resume"):
        with pytest.raises(SystemExit, match="Not published.*: ir_wd_tot"):
            run(f"county --rules original --datasets te ir_wd_tot {resume_flag}")
        assert (tmp_path / "county/reports/dataset=te").is_dir()


def test_county_reports_are_filtered_by_year_range(run, spark, tmp_path):
    assert (
        run("county --rules corrected --years 2000-2008")
        == "Published: ir_cu, ir_wd_tot, ps_cu, ps_wd, te\n"
    )
    assert read_csv_rows(tmp_path / "county/reports/dataset=te")[0] == [
        "county",
        "state",
        "cumgd2008",
        "wdmgd2008",
    ]
    layer_df = spark.read.parquet(f"{tmp_path}/county/maps/dataset=ir_wd_tot").filter(
        "wdmgd2000 IS NOT NULL"
    )
    assert_rows(layer_df, "county wdmgd2000", [("Lake", 8.360656), ("Pine", 3.256831)])


@pytest.mark.parametrize("level", ["state", "county"])
def test_arbitrarily_named_raw_files_produce_same_reports_as_parquet(
    spark, delivery, tmp_path, level
):
    table_args = []
    for index, name in enumerate(EXAMPLE_TABLES):
        for path in delivery.glob(f"{name}.*"):
            copied_path = shutil.copy(
                path, tmp_path / f"Delivery [{index}]{path.suffix}"
            )
            table_args += (
                [f"{name}={copied_path}"] if path.suffix in (".csv", ".shp") else []
            )
    inputs = {
        "raw": [
            "--table",
            *table_args,
            "--matrix",
            f"ir_wd_tot={delivery}/matrices/dataset=ir_wd_tot/total.csv",
        ],
        "typed": ["--data", write_tables(tmp_path / "data", **EXAMPLE_TABLES)],
    }
    reports = {}
    for source, args in inputs.items():
        main(
            [level, "--rules", "corrected", "--output", str(tmp_path / source), *args],
            spark,
        )
        reports[source] = {
            folder.name: read_csv_rows(folder)
            for folder in tmp_path.glob(f"{source}/*/reports/dataset=*")
        }
    assert reports["raw"] == reports["typed"]
    assert len(reports["raw"]) == {"state": 2, "county": 5}[level]


def test_run_writes_job_result_and_side_output(run, spark, tmp_path):
    run("run unpivot_crosswalk_years")
    for table in ("result", "irrigation_weights"):
        assert (
            spark.read.parquet(f"{tmp_path}/unpivot_crosswalk_years/{table}").count()
            == 4 * 21
        )


def test_watch_processes_available_files_once(run, spark, delivery, tmp_path):
    run(f"watch national_months --feed {delivery}/matrices")
    assert spark.read.parquet(f"{tmp_path}/matrix_cells").count() == 2 * 12


@pytest.mark.parametrize(
    "command",
    [
        "state",
        "county --rules original --years 2020-2000",
        "county --rules original --table counties",
        "county --rules original --matrix ir_cu=one.csv ir_cu=other.csv",
        "run nothing",
    ],
)
def test_rejects_invalid_arguments(run, command):
    with pytest.raises(SystemExit):
        run(command)


def test_every_job_is_listed_with_description(capsys):
    main(["jobs"])
    listed = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 4
    }
    assert listed >= set(JOBS)


def test_every_job_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented) == sorted(JOBS)
