"""A full set of small input tables covering the edge cases that the jobs must handle.

All names, codes and values are synthetic, and the malformed files are intentional.
"""

import random
from datetime import timedelta

from tests.shapefiles import build_layer_files
from tests.support import (
    INF,
    M3_PER_MGAL,
    NAN,
    make_huc_county_row,
    make_matrix_rows,
    parse_utc,
)

A = "010100000001"
B = "010100000002"
C = "020200000003"
D = "020299990004"
LONG_CODE = "0301000000005"
SPECIAL_CHARS_DATASET = "we/ird =%é"
NO_DATA_VALUES = [None, NAN, INF, -INF, 999.0, 888.0]

_random = random.Random(7)


def _value(scale: float) -> float | None:
    return (
        _random.choice(NO_DATA_VALUES)
        if _random.random() < 0.03
        else _random.uniform(-0.02, 1) * scale
    )


def _generate_readings() -> list[tuple]:
    datasets = [
        "ir_wd_gw",
        "ir_wd_sw",
        "ir_cu",
        "ps_wd_gw",
        "te_wd_sw",
        SPECIAL_CHARS_DATASET,
        "",
    ]
    keys = [
        ("ir_wd_tot", code, y, m)
        for code in (A, B, C)
        for y in range(2009, 2022)
        for m in range(1, 13)
    ]
    keys += [
        (dataset, code, year, month)
        for dataset in datasets
        for code in (A, D, LONG_CODE, "7", "")
        for year, month in [(1999, 12), (2019, 11), (2019, 12), (2020, 2), (2020, 5)]
    ]
    keys += [("ir_wd_tot", A, 2020, 7)] * 40
    keys += [(None, A, 2020, 1), ("ir_cu", None, 2020, 1)]
    keys += [("ir_cu", A, year, 1) for year in (None, 0, 999, 2**31 - 1)]
    keys += [("ir_cu", A, 2020, month) for month in (None, 0, 13, -(2**31))]
    rows = [
        (
            index,
            *key,
            _value(10),
            parse_utc("2010-01-03T23:00") + timedelta(hours=_random.randrange(100_000)),
        )
        for index, key in enumerate(keys)
    ]
    tied_timestamp = parse_utc("2021-12-31T23:59:59")
    rows += [
        (9001, "ir_cu", B, 2020, 1, 50.0, tied_timestamp),
        (9002, "ir_cu", B, 2020, 1, 60.0, tied_timestamp),
    ]
    rows += [
        (9003, "only_codes", A, 2020, 1, 999.0, parse_utc("1969-12-31T23:59:59.5"))
    ]
    return rows + rows[::9]


def _matrices() -> list[tuple]:
    months = [(year, month) for year in range(1999, 2021) for month in (2, 1, 7)]
    csv_body = "\n".join(
        f"{_value(5)},{month}.0,{_value(5)},{year}\r" for year, month in months
    )
    dirty_csv = (
        f"'Year', MONTH ,\"{A}\",{LONG_CODE},Remark\n"
        "2020,1,1.5e0,NA,\n2020,1,' 2.25 ',1d,0x10\n2020,3,-999,999.5,1e999\n2020.0,4,.5,5.,+7\n"
        "\nYear,Month,1,2,3\n2020,13,1,1,1\n2020.5,1,1,1,1\n2020,5,1\n2020,6,1,1,1,1\n1e12,1,1,1,1"
    )
    return [
        *make_matrix_rows(
            "total.csv", "ir_wd_tot", f"{A[1:]},Month,{B},Year\r\n{csv_body}"
        ),
        *make_matrix_rows("consumed.csv", "ir_cu", f"{B},month,{C},year\n{csv_body}"),
        *make_matrix_rows("dirty.csv", "ir_wd_tot", dirty_csv),
        *make_matrix_rows("header_only.csv", "ir_wd_tot", f"year,month,{D}"),
        *make_matrix_rows("no_month.csv", "ir_cu", f"year,mon,{A}\n2020,1,5"),
        *make_matrix_rows(
            "twice.csv", "ps_wd_gw", f"year,month,{A},{A[1:]}\n2020,1,5,6"
        ),
        *make_matrix_rows("no_header.csv", "ps_wd_gw", f"year,month,{A}\n2020,1,5")[1:],
        *make_matrix_rows(
            "odd name.csv",
            SPECIAL_CHARS_DATASET,
            f"year,month,{A}\n2019,2,3.7\n2020,2,888",
        ),
        *make_matrix_rows("nameless.csv", "", f"year,month,{B}\n2020,2,1.3"),
        *make_matrix_rows("shadowed.csv", "ps_cu", f"year,month,{B}\n2020,2,4.1"),
        *make_matrix_rows(
            "no_watersheds.csv", SPECIAL_CHARS_DATASET, "year,month\n2015,1"
        ),
    ]


def _generate_monthly_volumes(unit_ids: list[str | None]) -> list[tuple]:
    months = [(2019, month) for month in range(1, 13)] + [
        (2020, 2),
        (2020, 2),
        (1999, 1),
        (2020, 13),
    ]
    rows = [
        (unit_id, year, month, _value(1e6))
        for unit_id in unit_ids
        for year, month in [*months, (None, None)]
    ]
    return [
        *rows,
        *rows[::7],
        (unit_ids[0], 2018, 4, None),
        (unit_ids[0], 2020, 9, 999 * 30 * M3_PER_MGAL),
    ]


_COUNTIES = [
    ("01001", "Lake", "AA", "Alpha"),
    ("01003", "Lake", "AA", "Alpha"),
    ("02001", "Lake", "BB", "Beta"),
    ("02003", "O'Brien", "BB", "Beta"),
    ("02005", 'Pine, "Upper"', "BB", "Beta"),
    ("03001", "Doña Ana", "CC", "Gamma"),
    ("03003", " Two\nLines ", "CC", "Gamma"),
    ("03005", "", "CC", "Gamma"),
]
_PLANT_COUNTIES = [(name, state) for _, name, state, _ in _COUNTIES] + [
    ("'Lake'", "BB"),
    ("LAKE County ", "BB"),
    ("Lakes", "AA"),
    ("Dona Ana", "CC"),
    ("Obrien", "BB"),
    ("Lake", None),
    (None, "AA"),
    ("Offshore", "AA"),
]
_PLANT_KEYS = [
    (county, year)
    for county in _PLANT_COUNTIES
    for year in (2008, 2016, 2016, 2020, 999, None)
]
_PLANT_CODES = ["P1", "P2", "P3", "p3", "P4", "", None]
_DELIVERY_HEADER = "plant_code,plant_name,county,state,year,cooling_type,cu_mgd,wd_mgd"
_AREAS = ["W1", "w1", "007", "W3", "W9", None]

EDGE_CASE_TABLES = {
    "huc_monthly": _generate_readings(),
    "matrix_lines": _matrices(),
    "huc_volume": _generate_monthly_volumes(
        [A, A[1:], f"{B[1:]}.0", LONG_CODE, D, None]
    ),
    "wsa_monthly": _generate_monthly_volumes(_AREAS),
    "wsa_annual": [
        *(
            (area, year, _value(1e4), _value(200))
            for area in _AREAS
            for year in (2019, 2020, 2020, 888, None)
        ),
        *(
            ("W3", 2001, population, 100.0)
            for population in (*NO_DATA_VALUES, -50.0, 0.0)
        ),
        *(("007", 2002, 1000.0, per_capita_use) for per_capita_use in NO_DATA_VALUES),
    ],
    "plant_annual": [
        (index, _PLANT_CODES[index % len(_PLANT_CODES)], "Works, Inc", *county, year)
        + (_random.choice(["tower", "pond", None]), _value(2), _value(20))
        for index, (county, year) in enumerate(_PLANT_KEYS)
    ],
    "huc_state": [
        (A, "AA", 0.7),
        (A, "BB", 0.3),
        (A, "BB", 0.3),
        (A, None, 0.1),
        (B, "BB", 1.0),
        (B, "AA", NAN),
        (C, "BB", -0.25),
        (C, "CC", INF),
        (C, "BB", 0.6),
        (LONG_CODE, "ZZ", 999.0),
        ("990000000009", "CC", None),
        (None, "EE", 1.0),
    ],
    "huc_county": [
        (A[1:], "1001", "Lake", *(_value(1) for _ in range(21))),
        (A, "02003", "O'Brien", *(_value(1) for _ in range(21))),
        (B, "02003", "Other Name", *(_value(1) for _ in range(21))),
        make_huc_county_row(B, "03001", "Doña Ana", 0.25),
        make_huc_county_row(B, "03001", "Doña Ana", 0.25),
        make_huc_county_row(B, "03001", None, -0.125),
        make_huc_county_row(C, "99999", "Unknown", 0.5),
        make_huc_county_row(C, "02005", 'Pine, "Upper"', 0.5),
        make_huc_county_row(D, "03003", " Two\nLines ", 888.0),
        make_huc_county_row(LONG_CODE, "03005", "", 1.0),
        make_huc_county_row(None, "01001", "Lake", 1.0),
        make_huc_county_row(C, None, "Lake", None),
    ],
    "wsa_county": [
        (0, "W1", "Lake", None, 0.1),
        (1, "W3", "Lake", "Beta", 0.5),
        (2, "W1", "Lake", "Alpha", 0.6),
        (3, "W1", "Lake", "Alpha", 0.6),
        (4, "W1", 'Pine, "Upper"', "Beta", NAN),
        (5, "W1", 'Pine, "Upper"', "Beta", NAN),
        (6, "007", "Lake", "Alpha", 1.0),
        (7, "007", " Two\nLines ", "Gamma", None),
        (8, "W3", "Lake", "Beta", -0.2),
        (9, "W3", "", None, 0.3),
        (10, "W3", None, "Beta", 0.3),
        (11, None, "Lake", "Alpha", 1.0),
        (12, "W4", "Nowhere", "Beta", INF),
    ],
    "states": [
        ("AA", "Alpha", b"\x01\xaa", "crs"),
        ("BB", "Beta", b"\x01\xbb", None),
        ("CC", "Gamma", None, "crs"),
        ("DD", "Delta", b"", "crs"),
    ],
    "counties": [
        (*county, None if county[0] == "01003" else county[0].encode(), "crs")
        for county in _COUNTIES
    ],
    "source_files": [
        (
            "plants/delivery_1.csv",
            f'\ufeff{_DELIVERY_HEADER}\r\nP1,"Works, ""North""",Lake ,AA,2016.0,,NA," 4.5 "\r\n\r\n'
            'P1,"open,Lake,AA,2016,pond,1,2\r\nP8,Mill,Doña Ana,CC,2021,tower,"1,204.5",888\r\n'
            'P8,"",,,2021,tower,<0.01,1e1\r\n,Mill,Lake,AA,2016,pond,1,2\r\nP9,Mill,Lake,AA,1950,,1,2\r\n'
            "P9,Mill,Lake,AA,2016.5,,1,2\r\nP9,too,few\r\n".encode(),
        ),
        (
            "plants/delivery_2.csv",
            b'"WD_MGD", Cu_Mgd ,extra,cooling_type,year,state,county,plant_name,plant_code\n'
            b"7,nan,x,pond,2016,BB,O'Brien,Mill,P1",
        ),
        ("plants/delivery_3.csv", b"plant_code,year\nP1,2016\n"),
        (
            "plants/delivery_4.csv",
            f"{_DELIVERY_HEADER},YEAR\nP1,a,b,c,2016,d,1,2,2016\n".encode(),
        ),
        ("plants/delivery_5.csv", b""),
        *build_layer_files(
            "layers/huc_state_1", ["HUC12", "STUSPS", "FRAC2"], [(A, "AA", 0.5)]
        ),
        *build_layer_files(
            "layers/wsa_county_1",
            ["wsa_agidf", "name", "state_name", "fraction"],
            [("W1", "Elm", "Beta", 1)],
        ),
    ],
}
