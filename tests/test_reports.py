"""Tests for each report, using examples small enough to verify by hand."""

import calendar

import pytest

from aquatally.plans.reports.irrigation import irrigation_report
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.state import rates_report, volumes_report
from aquatally.plans.reports.supply import consumption_report, withdrawal_report
from aquatally.plans.reports.thermoelectric import thermoelectric_report
from tests.examples import EXAMPLE_TABLES, A, B, make_example_tables
from tests.support import M3_PER_MGAL, assert_rows, make_matrix_rows


@pytest.fixture(scope="module")
def tables(spark):
    return make_example_tables(spark)


def test_state_rates_are_rounded_before_weighting_and_masked_months_count_as_zero(
    tables,
):
    # Annual rates: A is 2384 / 366 = 6.5137, and B is 3060 / 366 = 8.3607.
    expected = [("AA", 4.885275, None), ("BB", 9.989125, None), ("CC", 0.0, None)]
    assert_rows(
        rates_report(tables).table, "stusps year2000 year2001", expected, rel=1e-12
    )


def test_coverage_is_computed_per_file_and_duplicate_lines_count_twice(spark):
    lines = make_matrix_rows(
        "short.csv", "ir_cu", f"year,month,{B}\n2001,1,1\n2001,1,1\n2001,2,4"
    )
    lines += make_matrix_rows("other.csv", "ir_cu", f"month,year,{B}\n3,2001,10")
    table = rates_report(make_example_tables(spark, matrix_lines=lines)).table
    assert_rows(
        table,
        "stusps year2001",
        [("AA", 0.0), ("BB", round(174 / 90, 4) + 10), ("CC", 0.0)],
    )


@pytest.mark.parametrize(
    ("rules", "in_bb"), [(Rules.ORIGINAL, 0.2672), (Rules.CORRECTED, 0.2627)]
)
def test_only_corrected_rules_mask_volume_of_999(tables, rules, in_bb):
    expected = [("AA", 0.7881), ("BB", in_bb), ("CC", 0.0)]
    assert_rows(volumes_report(tables, rules).table, "stusps year2001", expected)


@pytest.mark.parametrize(
    ("rules", "rate"), [(Rules.ORIGINAL, 0.0), (Rules.CORRECTED, 666.0)]
)
def test_only_original_rules_mask_mean_rate_of_888(spark, rules, rate):
    tables = make_example_tables(
        spark, huc_volume=[(A, 2001, 4, 888 * 30 * M3_PER_MGAL)]
    )
    assert_rows(
        volumes_report(tables, rules).table.filter("stusps = 'AA'"),
        "year2001",
        [(rate,)],
    )


def test_original_plant_report_double_counts_same_name_counties_and_drops_names_with_apostrophes(
    tables,
):
    expected = [("Lake", 0.0, 3.0, 5.0, 6.0), ("Washington", 6.0, None, 60.0, None)]
    table = thermoelectric_report(tables, Rules.ORIGINAL).table
    assert_rows(table, "county cumgd2008 cumgd2009 wdmgd2008 wdmgd2009", expected)


def test_corrected_plant_report_groups_by_state_and_county(tables):
    expected = [
        ("AA", "Washington", 1.0, 10.0),
        ("BB", "Washington", 2.0, 20.0),
        ("CC", "O'Brien", 4.0, 40.0),
        ("DD", "Lake", 0.0, 5.0),
    ]
    table = thermoelectric_report(tables, Rules.CORRECTED).table
    assert_rows(table, "state county cumgd2008 wdmgd2008", expected)


def test_original_withdrawals_merge_same_name_counties_under_first_state_per_year(
    tables,
):
    expected = [
        ("Lake", "Delta", 1.05, None),
        ("Lake", "Epsilon", None, 0.0),
        ("Pine", "Delta", 0.25, None),
    ]
    assert_rows(
        withdrawal_report(tables, Rules.ORIGINAL).table,
        "county state wdgpd_2000 wdgpd_2001",
        expected,
    )


def test_corrected_withdrawals_separate_same_name_counties_and_do_not_mask_population_of_999(
    tables,
):
    expected = [
        ("Lake", "Delta", 0.75, None),
        ("Lake", "Epsilon", 0.3, 0.14985),
        ("Pine", "Delta", 0.25, None),
    ]
    assert_rows(
        withdrawal_report(tables, Rules.CORRECTED).table,
        "county state wdgpd_2000 wdgpd_2001",
        expected,
    )


@pytest.mark.parametrize(
    ("rules", "lake", "pine"),
    [(Rules.ORIGINAL, 24e-6, 24e-6), (Rules.CORRECTED, 1.5, 0.5)],
)
def test_consumption_report_with_constant_rate_of_two_mgd(tables, rules, lake, pine):
    assert_rows(
        consumption_report(tables, rules).table,
        "county cumgd2001",
        [("Lake", lake), ("Pine", pine)],
    )


def test_month_with_null_service_area_counts_toward_coverage(spark):
    volumes = [*EXAMPLE_TABLES["wsa_monthly"][:1], (None, 2001, 2, None)]
    table = consumption_report(
        make_example_tables(spark, wsa_monthly=volumes), Rules.CORRECTED
    ).table
    covered_days = sum(calendar.monthrange(2001, month)[1] for month in (1, 2))
    assert_rows(
        table, "cumgd2001", [(0.5 * 31 / covered_days,), (1.5 * 31 / covered_days,)]
    )


@pytest.mark.parametrize(
    ("rules", "pine", "lake"),
    [(Rules.ORIGINAL, 3.204301, 8.225806), (Rules.CORRECTED, 3.256831, 8.360656)],
)
def test_irrigation_divides_by_372_or_covered_days_depending_on_rules(
    tables, rules, pine, lake
):
    totals = irrigation_report(tables, rules, ["ir_wd_tot"], range(2000, 2001)).totals
    assert_rows(totals, "county_geoid mgd", [("01001", pine), ("01003", lake)])
