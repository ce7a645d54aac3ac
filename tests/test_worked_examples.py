"""Tests for every audit and analysis job, using small synthetic inputs and hand-calculated expected results.

April, June, September and November have 30 days, so a rate of 1 mgd in one of them is 30 mgal.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pytest

from aquatally.cli import JOBS
from aquatally.plans import analysis, audits
from aquatally.sources.tables import SCHEMAS
from tests.examples import EXAMPLE_TABLES, A, B, Z
from tests.support import (
    M3_PER_MGAL,
    NAN,
    assert_rows,
    make_huc_county_row,
    make_matrix_rows,
    make_reading_rows,
    parse_utc,
    write_tables,
)

DISTANT_HUC12 = "020100000001"
MONTHS = range(1, 13)


@dataclass(frozen=True)
class Case:
    """Input tables and expected rows for selected columns. Omitted tables come from EXAMPLE_TABLES or are empty."""

    tables: dict
    columns: str
    expected: list
    where: str = "true"


def readings(*rows):
    return {"huc_monthly": make_reading_rows(rows)}


def make_april_readings(dataset="d", **rates):
    return [
        (dataset, {"a": A, "b": B, "z": Z, "far": DISTANT_HUC12}[alias], 2001, 4, rate)
        for alias, rate in rates.items()
    ]


def plants(*rows):
    """Build plant_annual rows from (county, state) pairs, each consuming 1 mgd and withdrawing 12 mgd."""
    return [
        (n, f"P{n}", "Works", county, state, 2008, "tower", 1.0, 12.0)
        for n, (county, state) in enumerate(rows)
    ]


# The example crosswalk maps 75% of A to AA and 25% to BB, B to BB, and Z to CC.
CASES = {
    # The dataset covers April, June and September; September's file has no watershed columns. A reports zero in April
    # and has June data in only one file. B is masked in April and June. BB's weights are 0.25 for A and 1 for B.
    "state_report_coverage": Case(
        {
            "matrix_lines": [
                *make_matrix_rows(
                    "1.csv", "d", f"year,month,{A},{B}\n2001,4,0,999\n2001,6,888,NA"
                ),
                *make_matrix_rows("2.csv", "d", f"year,month,{A}\n2001,6,5\n2001,6,7"),
                *make_matrix_rows("3.csv", "d", "year,month\n2001,9"),
            ],
            "huc_state": [
                *EXAMPLE_TABLES["huc_state"],
                (A, "DD", -1.0),
                (None, "EE", 1.0),
            ],
        },
        "stusps watersheds reporting_watersheds reported_share masked_share",
        [
            ("AA", 1, 1, 2 / 3, 0.0),
            ("BB", 2, 1, 2 / 15, 8 / 15),
            ("CC", 1, 0, 0.0, 0.0),
            ("DD", 1, 1, None, None),
            ("EE", 0, 0, None, None),
        ],
    ),
    "apportionment_mass_balance": Case(
        readings(*make_april_readings(a=4.0, far=1.0))
        | {"huc_state": [(A, "AA", 0.5), (A, None, 0.25)]},
        "input_mgal assigned_mgal stateless_mgal unmapped_mgal unmapped_watersheds assigned_share",
        [(150.0, 60.0, 30.0, 30.0, 1, 0.4)],
    ),
    "county_name_pooling": Case(
        {},
        "county effect namesakes plant_rows plant_states first_state wd_mgd name_matched_mgd",
        [
            ("O'Brien", "lost", 1, 1, 1, "CC", 40.0, 0.0),
            ("Washington", "pooled", 2, 2, 2, "AA", 30.0, 60.0),
        ],
    ),
    "crosswalk_fraction_audit": Case(
        {
            "huc_state": [
                (A, "AA", 0.5),
                (A, "BB", 0.25),
                (B, "BB", 1.0),
                (B, "CC", None),
                (Z, "CC", 1.0),
            ],
            "wsa_county": [
                (0, "W1", "Lake", "Delta", 0.75),
                (1, "W1", "Lake", "Delta", 0.75),
            ],
        },
        "crosswalk unit year pieces missing fraction_sum status",
        [
            ("huc_county", A, 2000, 2, 1, 0.5, "under"),
            ("huc_state", A, 0, 2, 0, 0.75, "under"),
            ("huc_state", B, 0, 2, 1, 1.0, "incomplete"),
            ("wsa_county", "W1", 0, 2, 0, 1.5, "over"),
        ],
        where="year <= 2000",
    ),
    "crosswalk_unmatched_units": Case(
        readings(
            *make_april_readings("ir_cu", a=1.0, b=1.0, z=1.0),
            *make_april_readings(far=1.0),
            *make_april_readings(far=None),
        ),
        "source crosswalk unit side row_count",
        [
            ("huc_monthly", "huc_state", DISTANT_HUC12, "data_only", 2),
            ("huc_volume", "huc_state", Z, "crosswalk_only", 1),
            ("wsa_monthly", "wsa_county", "W2", "crosswalk_only", 1),
        ],
    ),
    "crosswalk_year_drift": Case(
        {
            "huc_county": [
                (A, "01001", "Pine", 0.75, *[0.25] * 20),
                (A, "01003", "Lake", 0.25, *[0.5] * 20),
            ]
        },
        "year shift main_county previous_main_county",
        [(2001, 0.375, "01003", "01001"), (2002, 0.0, "01003", "01003")],
        where="year <= 2002",
    ),
    "irrigation_county_conflicts": Case(
        {
            "huc_county": [
                *EXAMPLE_TABLES["huc_county"],
                make_huc_county_row(B, "1003", "Lakes", 1),
            ]
        },
        "county_geoid county_name pieces finding",
        [("01003", "Lakes", 1, "other_name"), ("01005", "Elm", 1, "unknown_id")],
    ),
    "join_natural_fanout": Case(
        {"wsa_county": [(row_ord, "W1", "Lake", None, 0.25) for row_ord in range(3)]},
        "county joined_rows rejoined_rows joined_mgd rejoined_mgd",
        [("Lake", 3, 9, 0.75, 2.25)],
    ),
    "matrix_repeated_watersheds": Case(
        {
            "matrix_lines": make_matrix_rows(
                "1.csv", "d", f"year,month,{A},{B}\n2001,4,2,5"
            )
            + make_matrix_rows("2.csv", "d", f"year,month,{A}\n2001,6,4")
        },
        "huc12 files reported_mgd excess_mgd",
        [(A, 2, 6.0, 3.0)],
    ),
    # The rates (1 to 8, and 45) have median 5. The absolute deviations (0, 1, 1, 2, 2, 3, 3, 4, 40) have median 2.
    "monthly_rate_outliers": Case(
        readings(
            *(
                ("d", A, 2000 + n, 4, float(rate))
                for n, rate in enumerate([*range(1, 9), 45])
            )
        ),
        "year rate_mgd median_mgd mad_mgd score",
        [(2008, 45.0, 5.0, 2.0, 13.49)],
    ),
    "no_data_profile": Case(
        readings(
            *(
                ("d", A, 2001, 4, rate)
                for rate in (None, NAN, 999.0, 999.0, 888.0, 0.0, -2.0, 7.0)
            )
        ),
        "row_count missing code_999 code_888 zeros negatives min_value max_value",
        [(8, 2, 2, 1, 1, 1, -2.0, 7.0)],
        where="source = 'huc_monthly'",
    ),
    "plant_county_resolution": Case(
        {
            "plant_annual": plants(
                ("Washington", "BB"),
                ("OBRIEN County", "CC"),
                ("Lakes", "DD"),
                ("Lake", "AA"),
            )
        },
        "row_ord match_kind candidates county_geoid",
        [
            (0, "exact", 1, "03001"),
            (1, "plain", 1, "04001"),
            (2, "near", 1, "01003"),
            (3, "none", 0, None),
        ],
    ),
    "provisional_vs_published": Case(
        readings(
            *make_april_readings(a=1.0, b=8.0, far=1.0), *make_april_readings(a=3.0)
        )
        | {
            "matrix_lines": make_matrix_rows(
                "m.csv", "d", f"year,month,{A},{B},{Z}\n2001,4,5,7,1\n2001,5,999,999,2"
            )
        },
        "in_both published_only provisional_only published_mgd provisional_mgd mean_abs_gap_mgd",
        [(2, 2, 1, 6.0, 5.0, 2.0)],
    ),
    "revision_impact": Case(
        {
            "huc_monthly": make_reading_rows(make_april_readings(a=1.0, b=2.0, z=4.0))
            + [
                (7, "d", A, 2001, 4, 3.0, parse_utc("2021-06-01")),
                (8, "d", B, 2001, 4, 999.0, parse_utc("2021-06-01")),
            ]
        },
        "watershed_months revised_months withdrawn_months first_mgal current_mgal",
        [(3, 2, 1, 210.0, 210.0)],
    ),
    "series_gaps": Case(
        readings(
            ("d", A, 2000, 10, 0.0),
            ("d", A, 2000, 12, 888.0),
            ("d", A, 2001, 2, 1.0),
            ("d", A, 2001, 5, None),
        ),
        "gap_start gap_end months masked_months",
        [(date(2000, 11, 1), date(2001, 1, 1), 3, 1)],
    ),
    "source_total_reconciliation": Case(
        readings(
            *make_april_readings("ir_wd_gw", a=1.0, b=1.0, z=1.0),
            *make_april_readings("ir_wd_sw", a=2.0, b=2.0),
            *make_april_readings("ir_wd_tot", a=3.02, b=3.04),
        ),
        "huc12 finding gw_mgd sw_mgd total_mgd",
        [(B, "mismatch", 1.0, 2.0, 3.04), (Z, "incomplete", 1.0, None, None)],
    ),
    "state_apportionment_bounds": Case(
        readings(*make_april_readings(a=4.0, b=1.0, z=-1.0)),
        "stusps low_mgal apportioned_mgal high_mgal border_watersheds",
        [("AA", 0.0, 90.0, 120.0, 1), ("BB", 30.0, 60.0, 150.0, 1)],
    ),
    "state_county_reconciliation": Case(
        readings(*make_april_readings("ir_wd_tot", a=4.0))
        | {
            "huc_county": [
                make_huc_county_row(A, "2001", "Washington", 0.6),
                make_huc_county_row(A, "01001", "Pine", 0.4),
            ]
        },
        "stusps direct_mgal county_mgal ratio",
        [("AA", 90.0, 72.0, 0.8), ("BB", 30.0, None, None), ("DD", None, 48.0, None)],
    ),
    "thermoelectric_reconciliation": Case(
        {
            "plant_annual": plants(("Washington", "AA")),
            "matrix_lines": make_matrix_rows(
                "m.csv", "te_wd_gw", f"year,month,{A}\n2008,4,3"
            )
            + make_matrix_rows("m.csv", "te_wd_sw", f"year,month,{A}\n2008,4,5"),
        },
        "stusps use plant_mgd watershed_mgd ratio",
        [
            ("AA", "cu", 1.0, None, None),
            ("AA", "wd", 12.0, 6.0, 2.0),
            ("BB", "wd", None, 2.0, None),
        ],
    ),
    # The dataset covers February and April (58 days in total), and its first month has 28 days.
    "annualization_method_gap": Case(
        readings(*make_april_readings(a=5.8), ("d", B, 2001, 2, 999.0)),
        "months mgal day_weighted_mgd first_month_mgd reported_days_mgd",
        [(1, 174.0, 3.0, 174 / 336, 5.8)],
    ),
    "approx_active_watersheds": Case(
        readings(*make_april_readings(a=1.0, b=1.0, z=0.0), ("d", A, 2002, 4, 1.0)),
        "",
        [("d", None, None, 2), ("d", "AA", None, 1), ("d", "BB", None, 2)],
        where="year IS NULL",
    ),
    "approx_rate_quantiles": Case(
        readings(*(("d", A, 2001, 4, float(rate)) for rate in range(-1, 102))),
        "",
        [("d", 2001, 101, 51.0, 91.0, 100.0)],
        where="year = 2001",
    ),
    "county_population_served": Case(
        {
            "wsa_annual": [
                ("W1", 2000, 4000, 100),
                ("W2", 2000, 1000, 200),
                ("W3", 2000, 999, 888),
            ],
            "wsa_county": [
                (n, f"W{n}", "Lake", "Delta", share)
                for n, share in enumerate([0.75, 1.0, 1.0], start=1)
            ],
        },
        "county service_areas population gallons_per_person",
        [("Lake", 3, 4999.0, 125.0)],
    ),
    "hydrologic_unit_rollup": Case(
        readings(
            *make_april_readings(a=1.0, b=2.0), ("d", DISTANT_HUC12, 2001, 6, 4.0)
        ),
        "digits unit watersheds mgal mgd",
        [(0, "", 3, 210.0, 3.5), (2, "01", 2, 90.0, 1.5), (2, "02", 1, 120.0, 2.0)],
        where="digits <= 2",
    ),
    "state_annual_change": Case(
        readings(
            ("d", A, 2000, 4, 4.0),
            *make_april_readings(a=8.0, b=4.0),
            ("d", A, 2005, 4, 16.0),
        ),
        "year mgd previous_ratio mean5_mgd national_share",
        [
            (2000, 3.0, None, 3.0, 0.75),
            (2001, 6.0, 2.0, 4.5, 0.5),
            (2005, 12.0, None, 9.0, 0.75),
        ],
        where="stusps = 'AA'",
    ),
    "state_sector_budget": Case(
        readings(
            *make_april_readings("ir_wd_gw", b=1.0),
            *make_april_readings("ir_wd_sw", b=2.0),
            *make_april_readings("te_wd_sw", b=5.0),
        ),
        "stusps irrigation_mgd supply_mgd thermoelectric_mgd total_mgd groundwater_share",
        [("BB", 3.0, 0.0, 5.0, 8.0, 0.125)],
    ),
    "state_water_year_volumes": Case(
        readings(
            ("d", B, 2000, 9, 1.0), ("d", B, 2000, 11, 2.0), *make_april_readings(b=4.0)
        ),
        "water_year water_month mgal running_mgal",
        [(2000, 12, 30.0, 30.0), (2001, 2, 60.0, 60.0), (2001, 7, 120.0, 180.0)],
    ),
    # In the example data, W1 consumes 2 mgd in every month of 2001.
    "supply_consumptive_fraction": Case(
        {"wsa_annual": [("W1", 2001, 80_000, 100), ("W2", 2001, 10_000, 100)]},
        "wsa_agidf months wd_mgd cu_mgd consumed_share",
        [("W1", 12, 8.0, 2.0, 0.25), ("W2", 0, 1.0, None, None)],
    ),
    # W1 withdraws 365 mgal, and April accounts for half of its consumption.
    "supply_monthly_disaggregation": Case(
        {
            "wsa_annual": [("W1", 2001, 10_000, 100), ("W2", 2001, 20_000, 100)],
            "wsa_monthly": [
                ("W1", 2001, month, 11.0 if month == 4 else 1.0) for month in MONTHS
            ],
        },
        "wsa_agidf basis wd_mgd",
        [("W1", "consumption", 182.5 / 30), ("W2", "days", 2.0)],
        where="month = 4",
    ),
    "top_watersheds_by_state": Case(
        readings(
            *(
                ("d", f"0{n}", 2001, 4, rate)
                for n, rate in enumerate([1.0, 2.0, 2.0, 3.0, 4.0, 8.0, -9.0])
            )
        )
        | {"huc_state": [(f"0{n}", "AA", 1.0) for n in range(7)]},
        "place huc12 state_share",
        [
            (1, "05", 0.4),
            (2, "04", 0.2),
            (3, "03", 0.15),
            (4, "01", 0.1),
            (5, "02", 0.1),
        ],
    ),
    "volumes_to_monthly_rates": Case(
        {
            "huc_volume": [
                (A[1:], 2000, 2, 29 * M3_PER_MGAL),
                (f"{A}.0", 2000, 2, 87 * M3_PER_MGAL),
                (A, 2000, 2, 888),
            ]
        },
        "huc12 month_start days reports usable mean_mgd min_mgd max_mgd",
        [(A, date(2000, 2, 1), 29, 3, 2, 2.0, 1.0, 3.0)],
    ),
    "watershed_annual_rates": Case(
        readings(
            *make_april_readings(a=1.0, b=999.0),
            ("d", A, 2001, 6, 1.0),
            ("d", B, 2001, 9, None),
        ),
        "huc12 year2000 year2001",
        [(A, None, 0.6667), (B, None, 0.0)],
    ),
    # July's multi-year average is the mean of 1 and 25.
    "watershed_seasonality": Case(
        readings(
            *(("d", A, 2001, month, 1.0) for month in MONTHS),
            ("d", A, 2002, 7, 25.0),
            *make_april_readings(b=1.0),
        ),
        "huc12 peak_month peak_mgd peaking_factor summer_share active_months",
        [(A, 7, 13.0, 6.5, 0.625, 12)],
    ),
    # The first four years give six pairwise slopes of 1, and the final year adds four negative slopes.
    "watershed_trends": Case(
        readings(
            *(
                ("d", A, 2001 + n, month, rate)
                for n, rate in enumerate([1, 2, 3, 4, 0])
                for month in MONTHS
            )
        ),
        "complete_years kendall_s sen_slope",
        [(5, 2, 1.0)],
    ),
    # The volumes 30, 60 and 150 have pairwise differences of 30, 120 and 90.
    "watershed_use_concentration": Case(
        readings(*make_april_readings(a=1.0, b=2.0, z=5.0, far=0.0)),
        "watersheds total_mgal watersheds_50 watersheds_90 gini",
        [(3, 240.0, 1, 3, 1 / 3)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because jobs on tiny tables leave most cores idle."""

    def run_case(name, case_dir):
        case = CASES[name]
        data_dir = write_tables(
            case_dir, **(dict.fromkeys(SCHEMAS, []) | EXAMPLE_TABLES | case.tables)
        )
        assert_rows(
            JOBS[name](spark, data_dir).filter(case.where), case.columns, case.expected
        )

    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in case_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    outcomes[name].result()


def test_cases_cover_all_audits_and_analyses_except_sampled_estimate():
    assert {*audits.__all__, *analysis.__all__} - CASES.keys() == {
        "sampled_national_estimate"
    }
