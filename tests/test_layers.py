"""Tests for reading shapefile layers. The malformed files are synthetic."""

import struct
from collections import defaultdict
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aquatally.plans.ingest import (
    crosswalk_replacement_impact,
    layer_validation,
    scan_boundary_layers,
)
from aquatally.plans.reports.sql import COUNTY_SUPPLY_WITHDRAWAL_CORRECTED
from aquatally.sources.shapefile import dbf_records, shp_geometries
from aquatally.sources.tables import load_tables
from tests.examples import EXAMPLE_TABLES
from tests.shapefiles import (
    build_dbf_file,
    build_layer_files,
    parse_wkb_polygons,
    build_shp_file,
    make_square_ring,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    get_sample_data_dir,
    write_tables,
)

AREA_FIELDS = ["wsa_agidf", "name", "state_name", "fraction"]
STATE_FIELDS = ["huc12", "stusps", "frac2"]
SINGLE_SHAPE_SHP = build_shp_file([[make_square_ring(0, 0)]])
SINGLE_RECORD_DBF = build_dbf_file(STATE_FIELDS, [("1", "AA", 1)])
MALFORMED_LAYERS = {
    "layers/huc_state_bad_ring.dbf": SINGLE_RECORD_DBF,
    "layers/huc_state_bad_ring.shp": SINGLE_SHAPE_SHP[:148]
    + struct.pack("<i", 6)
    + SINGLE_SHAPE_SHP[152:],
    "layers/huc_state_cut_dbf.dbf": SINGLE_RECORD_DBF[:-9],
    "layers/huc_state_cut_dbf.shp": SINGLE_SHAPE_SHP,
    "layers/huc_state_cut_shp.dbf": SINGLE_RECORD_DBF,
    "layers/huc_state_cut_shp.shp": SINGLE_SHAPE_SHP[:100],
    "layers/huc_state_extra_shape.dbf": SINGLE_RECORD_DBF,
    "layers/huc_state_extra_shape.shp": build_shp_file(
        [None, [make_square_ring(0, 0)]]
    ),
    "layers/huc_state_no_dbf.prj": b"",
    "layers/huc_state_no_dbf.shp": SINGLE_SHAPE_SHP,
    "layers/huc_state_text.dbf": b"",
    "layers/huc_state_text.shp": b"not a shapefile " * 20,
    "layers/other.v2.dbf": build_dbf_file(
        ["NAME", "label"], [("Gone", ""), ("Lake", "x")], deleted=[1]
    ),
    "layers/other.v2.shp": build_shp_file([None, None]),
    "layers/stray.shx": b"",
    "plants/elsewhere.shp": SINGLE_SHAPE_SHP,
}


@pytest.fixture
def faulty_data(tmp_path):
    return write_tables(tmp_path / "data", source_files=MALFORMED_LAYERS.items())


def test_validation_reports_first_error_and_readable_record_counts(spark, faulty_data):
    assert collect_sorted_rows(layer_validation(spark, faulty_data)) == [
        ("layers/huc_state_bad_ring", "unreadable", "", None, None, 1, 0, False),
        ("layers/huc_state_cut_dbf", "unreadable", None, 1, 0, None, None, False),
        ("layers/huc_state_cut_shp", "unreadable", "", None, None, 1, 0, False),
        ("layers/huc_state_extra_shape", "count_mismatch", "", 2, 1, 1, 0, False),
        ("layers/huc_state_no_dbf", "missing_file", None, 1, 0, None, None, True),
        ("layers/huc_state_text", "unreadable", None, None, None, None, None, False),
        (
            "layers/other.v2",
            "missing_field",
            "fraction,state_name,wsa_agidf",
            2,
            2,
            2,
            1,
            False,
        ),
        ("layers/stray", "missing_file", None, None, None, None, None, False),
    ]


def test_malformed_layers_are_skipped_and_quarantined(spark, faulty_data, tmp_path):
    features_df = scan_boundary_layers(spark, faulty_data, str(tmp_path))
    assert_rows(
        features_df,
        "layer record_no county fraction geometry_hex",
        [("layers/other.v2", 2, "Lake", None, None)],
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/features").count() == 7


def test_fields_are_decoded_with_per_layer_schema_and_encoding(spark, tmp_path):
    records = [
        ("  0.25", " Doña Ana"),
        ("*****", ""),
        ("nan", "Elm\0\0"),
        ("1e-1", "Deleted"),
    ]
    files = [
        (
            "layers/latin.dbf",
            build_dbf_file(["Fraction", "NAME"], records, deleted=[4]),
        ),
        ("layers/latin.shp", build_shp_file([None] * 4)),
        *build_layer_files(
            "layers/utf8", ["name", "huc12"], [("Doña Ana", "010100000001")] * 2
        ),
    ]
    features_df = scan_boundary_layers(
        spark, write_tables(tmp_path, source_files=files)
    )
    assert collect_sorted_rows(
        features_df, "layer", "record_no", "county", "fraction", "huc12", "crs"
    ) == [
        ("layers/latin", 1, "Doña Ana", 0.25, None, None),
        ("layers/latin", 2, None, None, None, None),
        ("layers/latin", 3, "Elm", None, None, None),
        ("layers/utf8", 1, "Doña Ana", None, "010100000001", 'GEOGCS["Test"]'),
        ("layers/utf8", 2, "Doña Ana", None, "010100000001", 'GEOGCS["Test"]'),
    ]


@pytest.mark.parametrize("shape_type", [5, 15], ids=["polygon", "polygon_z"])
def test_multipolygons_preserve_exterior_rings_and_holes(spark, tmp_path, shape_type):
    hole = make_square_ring(1, 1)[::-1]
    tiny_distant_ring = make_square_ring(1e9, 1e9, 1e-3)
    shapes = [
        [
            [make_square_ring(0, 0, 9), hole, make_square_ring(3, 3)[::-1]],
            [tiny_distant_ring],
        ],
        [[hole], [make_square_ring(5, 5)]],
        [],
    ]
    shapes += [[[make_square_ring(index, 0)]] for index in range(4_500)]
    files = [
        (
            "layers/a.shp",
            build_shp_file(
                [[ring for polygon in shape for ring in polygon] for shape in shapes],
                shape_type,
            ),
        ),
        (
            "layers/a.dbf",
            build_dbf_file(["frac2"], [[index] for index in range(len(shapes))]),
        ),
    ]
    scan_boundary_layers(
        spark, write_tables(tmp_path, source_files=files), str(tmp_path)
    )
    written_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/features"), "frac2", "geometry"
    )
    assert [parse_wkb_polygons(geometry) for _, geometry in written_rows] == shapes


def test_sample_geometries_match_shp_records_at_shx_offsets(spark):
    data_dir = get_sample_data_dir("sf0.01")
    files = {
        row["file_path"]: row["content"]
        for row in pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    }
    features_df = scan_boundary_layers(spark, data_dir)
    feature_counts = defaultdict(int)
    for layer, record_no, geometry in collect_sorted_rows(
        features_df, "layer", "record_no", "geometry_hex"
    ):
        offset_words, length_words = struct.unpack_from(
            ">2i", files[f"{layer}.shx"], 92 + 8 * record_no
        )
        shp_record = files[f"{layer}.shp"][2 * offset_words + 8 :][: 2 * length_words]
        rings = geometry and [
            ring
            for polygon in parse_wkb_polygons(bytes.fromhex(geometry))
            for ring in polygon
        ]
        assert build_shp_file([rings])[108 + 36 :] == shp_record[36:]
        feature_counts[layer] += 1
    readable_df = layer_validation(spark, data_dir).filter(
        "status IN ('ok', 'missing_field')"
    )
    assert feature_counts == dict(
        collect_sorted_rows(
            readable_df.selectExpr(
                "layer", "dbf_records - deleted_records AS live"
            ).filter("live > 0")
        )
    )


@settings(max_examples=300)
@given(
    data=st.data(),
    kind=st.sampled_from(
        [(SINGLE_SHAPE_SHP, shp_geometries), (SINGLE_RECORD_DBF, dbf_records)]
    ),
)
def test_corrupt_file_is_parsed_or_raises_parse_error(data, kind):
    content, parse = bytearray(kind[0]), kind[1]
    for offset in data.draw(st.lists(st.integers(0, len(content) - 1), max_size=8)):
        content[offset] = data.draw(st.sampled_from([0, 1, 13, 255]))
    with suppress(ValueError, struct.error):
        list(parse(bytes(content)))
    with pytest.raises((ValueError, struct.error)):
        list(parse(kind[0][: data.draw(st.integers(0, len(content) - 2))]))


def test_sample_impact_matches_corrected_report_before_and_after_replacement(
    spark, tmp_path
):
    data_dir = get_sample_data_dir("sf0.01")
    valid_layers_df = layer_validation(spark, data_dir).filter(
        "status = 'ok' AND layer LIKE 'layers/wsa_county%'"
    )
    features_df = scan_boundary_layers(spark, data_dir).join(valid_layers_df, "layer")
    replacement_rows = collect_sorted_rows(
        features_df, "record_no", "wsa_agidf", "county", "state_name", "fraction"
    )
    old_rows, annual_rows = (
        collect_sorted_rows(df)
        for df in load_tables(spark, data_dir, "wsa_county", "wsa_annual")
    )
    unchanged_rows = [
        row
        for row in old_rows
        if row[1] not in {new_row[1] for new_row in replacement_rows}
    ]
    new_dir = write_tables(
        tmp_path, wsa_county=unchanged_rows + replacement_rows, wsa_annual=annual_rows
    )

    impact_df = crosswalk_replacement_impact(spark, data_dir)
    assert replacement_rows and len(unchanged_rows) < len(old_rows)
    for column, input_dir in {"old_mgd": data_dir, "new_mgd": new_dir}.items():
        report_df = impact_df.selectExpr(
            "state", "county", "year", f"{column} AS wd_mgd"
        ).dropna()
        assert_matches_sql(report_df, COUNTY_SUPPLY_WITHDRAWAL_CORRECTED, input_dir)


def test_redrawn_layers_replace_all_crosswalk_rows_for_their_service_areas(
    spark, tmp_path
):
    files = [
        *build_layer_files(
            "layers/wsa_county_1",
            AREA_FIELDS,
            [("W1", "Lake", "Delta", 0.5), ("", "Lake", "Delta", 1)],
        ),
        *build_layer_files(
            "layers/wsa_county_2", AREA_FIELDS, [("W1", "Elm", "Delta", 0.25)] * 2
        ),
        *build_layer_files(
            "layers/wsa_county_3",
            AREA_FIELDS,
            [("W1", "Oak", "Delta", "***"), ("W1", "", "Delta", 1)],
        ),
        *build_layer_files(
            "layers/wsa_county_4", AREA_FIELDS[:3], [("W2", "Elm", "Delta")]
        ),
        *build_layer_files(
            "layers/huc_state_1", AREA_FIELDS, [("W2", "Elm", "Delta", 1)]
        ),
    ]
    tables = {name: EXAMPLE_TABLES[name] for name in ("wsa_annual", "wsa_county")}
    impact_df = crosswalk_replacement_impact(
        spark, write_tables(tmp_path, source_files=files, **tables), str(tmp_path)
    )
    expected = [
        ("Delta", "Elm", 2000, None, 0.5),
        ("Delta", "Lake", 2000, 0.75, 0.5),
        ("Delta", "Oak", 2000, None, 0.0),
        ("Delta", "Pine", 2000, 0.25, None),
        ("Epsilon", "Lake", 2000, 0.3, 0.3),
        ("Epsilon", "Lake", 2001, 0.14985, 0.14985),
    ]
    assert_rows(impact_df, "state county year old_mgd new_mgd", expected)
    assert spark.read.parquet(f"{tmp_path}/redrawn_wsa_county").count() == 7
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/redrawn_wsa_county")
    assert collect_sorted_rows(quarantined_df) == [
        ("layers/wsa_county_4", "missing_field", "fraction")
    ]
