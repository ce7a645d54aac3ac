import random
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import asc, col, desc, lit, md5

from aquatally.operators import annualize
from aquatally.operators.apportion import (
    apportion,
    compute_fixed_weights,
    unpivot_weights,
    compute_yearly_weights,
)
from aquatally.operators.columns import (
    SchemaError,
    compute_once,
    conform_schema,
    normalize_headers,
    rename_checked,
)
from aquatally.operators.components import connected_components
from aquatally.operators.joins import join_reports, natural_join, salted_lookup
from aquatally.operators.ranking import add_running_totals, top_n_per_group
from aquatally.operators.reshape import build_dense_tiles, pivot_units_mean, pivot_years
from aquatally.operators.screening import validate_monthly
from tests.support import (
    NAN,
    assert_rows,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    setting,
)


def test_headers_are_normalized_and_must_be_unique(spark):
    df = spark.range(1).selectExpr("id", "id", "id")
    assert normalize_headers(df.toDF('"Year"', " Month ", "HUC12")).columns == [
        "year",
        "month",
        "huc12",
    ]
    with pytest.raises(SchemaError, match="year"):
        normalize_headers(df.toDF("Year", " year", "month"))


def test_renaming_missing_column_raises(spark):
    with pytest.raises(ValueError, match="lacks the column.* name"):
        rename_checked(spark.range(1), {"name": "county"})


def test_conform_schema_casts_valid_values_and_nulls_invalid_values(spark):
    rows = [
        (10100000001.0, "2000.0", "1e3", "9007199254740993"),
        (NAN, "2000.5", "NA", "x"),
    ]
    types = {"huc12": "string", "year": "int", "rate": "double", "id": "bigint"}
    typed_df = conform_schema(
        frame(spark, "huc12 double, year string, rate string, id string", rows), types
    )
    assert collect_sorted_rows(typed_df) == [
        (None, None, None, None),
        ("10100000001", 2000, 1000.0, 9007199254740993),
    ]


def test_compute_once_prevents_inlining_expression_into_filter(spark):
    hashed_df = compute_once(spark.range(3), {"digest": md5(col("id").cast("string"))})
    assert (
        get_physical_plan(hashed_df.filter("digest > 'a' AND digest < 'd'")).count(
            "md5"
        )
        == 1
    )


def test_validation_keeps_valid_rows_and_rejects_others_with_first_failure_reason(
    spark,
):
    rows = [
        ("a", 2000, 1),
        (None, 1, 13),
        ("a", None, 1),
        ("a", 2001, 1),
        ("a", 2000, None),
        ("a", 2000, 0),
    ]
    result = validate_monthly(
        frame(spark, "id string, year int, month int", rows), ["id"], range(2000, 2001)
    )
    assert collect_sorted_rows(result.kept) == [("a", 2000, 1)]
    reason_counts = collect_sorted_rows(result.rejected.groupBy("reason").count())
    assert reason_counts == [
        ("invalid_month", 2),
        ("missing_id", 1),
        ("year_out_of_range", 2),
    ]


@given(rate=st.floats(0.001, 500), year=st.sampled_from([1900, 2000, 2001]))
def test_constant_rate_is_preserved_by_day_weighting_but_not_first_month_method(
    spark, rate, year
):
    rows = [("a", year, month, rate) for month in [*range(1, 13), 2, 2]]
    readings = frame(spark, "unit string, year int, month int, rate double", rows)
    annual = annualize.compute_annual_volumes(readings, ["unit"], "rate").join(
        annualize.build_coverage_calendar(readings), "year"
    )
    day_weighted, first_month = annual.select(
        annualize.day_weighted_rate(), annualize.first_month_rate()
    ).first()
    assert day_weighted == pytest.approx(rate)
    assert first_month == pytest.approx(rate * (366 if year == 2000 else 365) / 372)


@given(
    units=st.lists(
        st.tuples(st.floats(0, 1e3), st.floats(0, 1)), min_size=1, max_size=8
    )
)
def test_apportion_preserves_total_when_weights_sum_to_one(spark, units):
    values = frame(
        spark,
        "unit int, mgd double",
        [(unit, mgd) for unit, (mgd, _) in enumerate(units)],
    )
    crosswalk_rows = [(unit, unit % 3, share) for unit, (_, share) in enumerate(units)]
    crosswalk_rows += [(unit, unit % 2, 1 - share) for unit, _, share in crosswalk_rows]
    weights = compute_fixed_weights(
        frame(spark, "unit int, region int, part double", crosswalk_rows),
        ["unit", "region"],
        "part",
    )
    region_totals = apportion(
        values.repartition(3).join(weights, "unit"), ["region"], "mgd"
    )
    assert sum(mgd for _, mgd in collect_sorted_rows(region_totals)) == pytest.approx(
        sum(mgd for mgd, _ in units)
    )


def test_yearly_weights_treat_sentinels_as_zero_and_require_all_year_columns(spark):
    crosswalk = frame(
        spark,
        "unit string, f2000 double, f2001 string",
        [("a", 0.5, "999"), ("a", 0.25, "x")],
    )
    weights = unpivot_weights(
        compute_yearly_weights(crosswalk, ["unit"], "f{}", [2000, 2001]), ["unit"]
    )
    assert collect_sorted_rows(weights) == [
        ("a", 2000, 2, 0, 0.75),
        ("a", 2001, 2, 2, 0.0),
    ]
    with pytest.raises(SchemaError, match="f2002"):
        compute_yearly_weights(crosswalk, ["unit"], "f{}", [2001, 2002])


def test_pivot_units_averages_duplicates_per_watershed(spark):
    duplicated = "010100000001"
    single = "010100000002"
    masked = "010100000003"
    other_region = "010200000001"
    rows = [
        (1, duplicated, 1.0),
        (1, duplicated, 2.0),
        (1, duplicated, 6.0),
        (1, single, 10.0),
        (1, masked, None),
        (1, other_region, 7.0),
    ]
    long_df = frame(
        spark,
        "month int, unit string, rate double",
        [*rows, (2, single, 5.0), (2, None, 1.0)],
    )
    assert collect_sorted_rows(
        pivot_units_mean(long_df, ["month"], "unit", "rate")
    ) == [
        (1, "01010000", [(duplicated, 3.0), (single, 10.0), (masked, None)]),
        (1, "01020000", [(other_region, 7.0)]),
        (2, "01010000", [(single, 5.0)]),
    ]


def test_dense_tiles_cover_all_periods_with_consistent_units(spark):
    rows = [(1, "a2", 2.0), (1, "a1", 1.0), (2, "a2", 5.0), (2, "b1", 7.0)]
    cells = frame(spark, "month int, unit string, rate double", rows)
    assert collect_sorted_rows(
        build_dense_tiles(cells, ["month"], "unit", "rate", 1)
    ) == [
        (1, "a", ["a1", "a2"], [1.0, 2.0]),
        (1, "b", ["b1"], [None]),
        (2, "a", ["a1", "a2"], [None, 5.0]),
        (2, "b", ["b1"], [7.0]),
    ]


def test_pivot_years_orders_columns_by_measure_then_year_and_raises_on_duplicates(
    spark,
):
    long_df = frame(
        spark,
        "county string, year int, cu double, wd double",
        [("Lake", 2009, 1.0, 2.0)],
    )
    wide_df = pivot_years(
        long_df, ["county"], {"cu": "cumgd{}", "wd": "wdmgd{}"}, [2008, 2009]
    )
    assert wide_df.columns == [
        "county",
        "cumgd2008",
        "cumgd2009",
        "wdmgd2008",
        "wdmgd2009",
    ]
    assert collect_sorted_rows(wide_df) == [("Lake", None, 1.0, None, 2.0)]
    with pytest.raises(PySparkException, match="several rows for 2009"):
        pivot_years(
            long_df.union(long_df), ["county"], {"cu": "cumgd{}"}, [2009]
        ).collect()


def test_natural_join_is_null_safe_and_fans_out_on_duplicate_keys(spark):
    layer = frame(
        spark, "id string, part double", [("a", None), ("a", None), ("b", NAN)]
    )
    assert collect_sorted_rows(
        natural_join(layer, layer.withColumn("n", lit(1))).groupBy("id").count()
    ) == [("a", 4), ("b", 1)]
    with pytest.raises(SchemaError):
        natural_join(layer, spark.range(1).toDF("other"))


def test_join_reports_raises_on_duplicate_value_columns(spark):
    report = frame(spark, "county string, cumgd2008 double", [])
    with pytest.raises(SchemaError, match="cumgd2008"):
        join_reports(report, report, ["county"])


def test_salted_lookup_matches_each_hot_key_row_once(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    joined_df = salted_lookup(
        skewed_df,
        frame(spark, "key string, found int", [("hot", 1), ("1", 2)]),
        ["key"],
        "id",
    )
    assert collect_sorted_rows(joined_df.groupBy("found").count()) == [
        (None, 1999),
        (1, 1000),
        (2, 1),
    ]


def test_top_n_applies_group_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert "Partial" in get_physical_plan(top_df).rpartition("WindowGroupLimit")[2]
    assert_rows(
        top_df, "key place id", [(0, 1, 98), (0, 2, 96), (1, 1, 99), (1, 2, 97)]
    )


def test_running_totals_are_exact_across_partitions_of_skewed_group(spark):
    rows = [
        ("hot" if row_id % 10 else "cold", row_id, float(row_id % 7))
        for row_id in range(500)
    ]
    skewed_df = frame(spark, "key string, id int, value double", rows)
    expected = []
    for key in ("cold", "hot"):
        sorted_rows = sorted(
            (row for row in rows if row[0] == key), key=lambda row: (-row[2], row[1])
        )
        prefix_sums = list(accumulate((row[2] for row in sorted_rows), initial=0.0))
        expected += [
            (key, rank + 1, row[1], prefix_sums[rank], prefix_sums[-1])
            for rank, row in enumerate(sorted_rows)
        ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ranked_df = add_running_totals(
            skewed_df, ["key"], [desc("value"), asc("id")], "value"
        )
    assert len(ranked_df.inputFiles()) == 8
    assert_rows(ranked_df, "key rank id sum_before group_sum", expected)


def test_connected_components_handles_chain_star_self_loop_and_reciprocal_edges(spark):
    chain = random.Random(1).sample(range(1000, 1400), 400)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (9, 8),
        (8, 9),
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(frame(spark, "a int, b int", edges), "a", "b")
        )
    )
    expected = (
        dict.fromkeys(range(1001, 1400), 1000)
        | dict.fromkeys([*range(101, 400), 500], 100)
        | {9: 8}
    )
    assert roots == expected
