from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, from_json, lit

from aquatally.functions import aggregates, numbers, periods, text, units
from tests.support import (
    INF,
    M3_PER_MGAL,
    NAN,
    frame,
    collect_sorted_rows,
    setting,
    parse_utc,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark):
    """Apply a column function to a list of values, with Spark's ANSI mode on and off."""

    def apply(column_fn, data_type, values):
        df = frame(spark, f"place int, value {data_type}", enumerate(values))
        return [
            result
            for _, result in sorted(
                df.select("place", column_fn(col("value"))).collect()
            )
        ]

    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield apply


def test_masks_only_exact_sentinels_and_non_finite_values(evaluate):
    values = [999, 888.0, NAN, INF, -INF, None, 999.5, -999, 0]
    assert evaluate(numbers.mask_no_data, "double", values) == [None] * 6 + [
        999.5,
        -999,
        0,
    ]


def test_parse_number_accepts_only_decimal_strings(evaluate):
    valid = {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "7.": 7, "1.5E-2\r": 0.015}
    invalid = [
        "",
        "NA",
        "nan",
        "Infinity",
        "1d",
        "0x1p3",
        "1,204.5",
        "<0.01",
        "1 2",
        ".",
        "1e",
        None,
    ]
    assert evaluate(numbers.parse_number, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_whole_number_returns_null_for_non_integers_and_overflow(evaluate):
    assert evaluate(numbers.whole_number, "double", [2000.0, 2000.5, 1e12, NAN]) == [
        2000,
        None,
        None,
        None,
    ]


def test_round_half_even_matches_numpy(evaluate):
    values = [0.03125, 0.09375, -0.03125, 1.00005, 2.67495, 1234.56785]
    rounded = evaluate(numbers.round_half_even, "double", values)
    assert rounded[:3] == [0.0312, 0.0938, -0.0312]
    assert rounded == np.round(values, 4).tolist()


def test_median_of_even_odd_and_empty_arrays(evaluate):
    def compute_median(json_col):
        return numbers.sorted_median(from_json(json_col, "array<double>"))

    assert evaluate(
        compute_median, "string", ["[1, 2, 4, 9]", "[1, 2, 9]", "[5]", "[]"]
    ) == [3, 2, 5, None]


def test_watershed_codes_are_zero_padded_without_truncation(evaluate):
    raw_codes = ["10100000001", "10100000001.0", "0101000000012", "1.05", "", None]
    expected = [
        "010100000001",
        "010100000001",
        "0101000000012",
        "000000001.05",
        "0" * 12,
        None,
    ]
    assert evaluate(text.watershed_code, "string", raw_codes) == expected


def test_normalizes_header_names(evaluate):
    assert evaluate(text.header_name, "string", ['"Year"', " Month \r", "' A b '"]) == [
        "year",
        "month",
        "a b",
    ]


def test_normalizes_county_names(evaluate):
    names = [
        " O'Brien County ",
        "DOÑA ANA",
        "County",
        "Lake County County",
        "St. Mary's 2",
    ]
    expected = ["obrien", "doñaana", "county", "lakecounty", "stmarys2"]
    assert evaluate(text.plain_county_name, "string", names) == expected


def test_csv_quoting_round_trips_fields_of_any_length(evaluate):
    def round_trip(value):
        return text.unquote_csv(
            text.split_csv(concat_ws(",", lit("a"), text.quote_csv(value)))[1]
        )

    values = ["Acme, Inc", '"', 'say "hi", twice', "", " padded ", '",' * 50_000]
    assert evaluate(round_trip, "string", values) == values


def test_days_in_february_follow_gregorian_leap_year_rules(evaluate):
    day_counts = evaluate(
        lambda year: periods.days_in_month(year, lit(2)),
        "int",
        [1900, 2000, 2001, 2004],
    )
    assert day_counts == [28, 29, 28, 29]


def test_water_year_starts_in_october(evaluate):
    assert evaluate(periods.water_month, "int", [10, 12, 1, 9]) == [1, 3, 4, 12]
    assert evaluate(
        lambda month: periods.water_year(lit(2000), month), "int", [9, 10]
    ) == [2000, 2001]


def test_dates_and_weeks_are_in_utc(evaluate):
    timestamps = [
        parse_utc("2021-01-03T23:59:59"),
        parse_utc("2021-01-04T00:00"),
        parse_utc("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(periods.utc_date, "timestamp", timestamps)[2] == date(1969, 12, 31)
    week_starts = evaluate(
        lambda ts: periods.week_start(periods.utc_date(ts)), "timestamp", timestamps
    )
    assert week_starts == [date(2020, 12, 28), date(2021, 1, 4), date(1969, 12, 29)]


def test_unit_conversions(evaluate):
    (rate,) = evaluate(
        lambda m3: units.volume_to_rate(m3, lit(31)), "double", [62 * M3_PER_MGAL]
    )
    assert rate == pytest.approx(2)
    assert evaluate(
        lambda pop: units.per_capita_withdrawal(pop, lit(150)), "double", [2000]
    ) == [0.3]


def test_first_label_skips_nulls_and_ignores_row_order(spark):
    rows = [("a", 3, "late"), ("a", 1, None), ("a", 2, "early"), ("b", 0, None)]
    labels_df = frame(spark, "key string, place int, label string", rows).repartition(3)
    result_df = labels_df.groupBy("key").agg(
        aggregates.first_label(col("label"), col("place"))
    )
    assert collect_sorted_rows(result_df) == [("a", "early"), ("b", None)]
