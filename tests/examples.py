"""Synthetic example dataset with three watersheds, two service areas and five plant records."""

import calendar

from pyspark.sql import DataFrame, SparkSession

from tests.support import M3_PER_MGAL, make_huc_county_row, frame, make_matrix_rows

A = "010100000001"
B = "010100000002"
Z = "010100000009"

# In the leap year 2000, A's rate equals the month number, and B's is 10 except for two no-data sentinel values.
_MATRIX = f'"Year", Month ,{A[1:]},{B}\n1999,12,50,50\n' + "\n".join(
    f"2000,{month},{month},{({2: 999, 3: 888}).get(month, 10)}"
    for month in range(1, 13)
)

_PLANTS = [
    ("Washington", "AA", 2008, 1, 10),
    ("Washington", "BB", 2008, 2, 20),
    ("O'Brien", "CC", 2008, 4, 40),
    ("Lake", "DD", 2008, 999, 5),
    ("Lake", "DD", 2009, 3, 6),
]
_STATES = {"AA": "Alpha", "BB": "Beta", "CC": "Gamma", "DD": "Delta"}
_COUNTIES = [
    ("01001", "Pine", "DD"),
    ("01003", "Lake", "DD"),
    ("02001", "Washington", "AA"),
    ("03001", "Washington", "BB"),
    ("04001", "O'Brien", "CC"),
]

EXAMPLE_TABLES = {
    "matrix_lines": make_matrix_rows("total.csv", "ir_wd_tot", _MATRIX),
    "huc_volume": [
        (A[1:], 2001, 1, 31 * M3_PER_MGAL),
        (A[1:], 2001, 1, 93 * M3_PER_MGAL),
        (B[1:], 2001, 2, 999),
    ],
    "plant_annual": [
        (
            index,
            f"P{index}",
            "Works",
            county,
            state,
            year,
            "tower",
            consumption,
            withdrawal,
        )
        for index, (county, state, year, consumption, withdrawal) in enumerate(_PLANTS)
    ],
    "wsa_annual": [
        ("W1", 2000, 10_000, 100),
        ("W2", 2000, 2000, 150),
        ("W2", 2001, 999, 150),
    ],
    "wsa_monthly": [
        ("W1", 2001, month, 2 * calendar.monthrange(2001, month)[1] * M3_PER_MGAL)
        for month in range(1, 13)
    ],
    "huc_state": [(A, "AA", 0.75), (A, "BB", 0.25), (B, "BB", 1.0), (Z, "CC", 1.0)],
    "huc_county": [
        make_huc_county_row(A, "1001", "Pine", 0.5),
        make_huc_county_row(A, "01003", "Lake", 999),
        make_huc_county_row(B, "01003", "Lake", 1.0),
        make_huc_county_row(Z, "01005", "Elm", 1.0),
    ],
    "wsa_county": [
        (0, "W1", "Lake", "Delta", 0.75),
        (1, "W1", "Pine", "Delta", 0.25),
        (2, "W2", "Lake", "Epsilon", 1.0),
    ],
    "states": [(code, name, code.encode(), "crs") for code, name in _STATES.items()],
    "counties": [
        (geoid, name, code, _STATES[code], geoid.encode(), "crs")
        for geoid, name, code in _COUNTIES
    ],
}


def make_example_tables(
    spark: SparkSession, **overrides: list[tuple]
) -> dict[str, DataFrame]:
    """Create the example DataFrames, replacing the rows of any table named in ``overrides``."""
    return {
        name: frame(spark, name, rows)
        for name, rows in (EXAMPLE_TABLES | overrides).items()
    }
