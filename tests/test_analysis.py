"""Check estimates against exact results and rank-based statistics against their definitions."""

import random
from itertools import combinations

import numpy as np
import pytest

from aquatally.plans import analysis
from aquatally.plans.analysis.patterns import measure_concentration
from aquatally.plans.sql import READINGS_CTE, masked
from tests.support import (
    assert_rows,
    frame,
    make_reading_rows,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
)

POSITIVE_READINGS_CTE = (
    f"WITH {READINGS_CTE}, positive AS (FROM used WHERE {masked('rate_mgd')} > 0)"
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data):
    return odd_data if request.param == "odd" else get_sample_data_dir("sf0.01")


def by_key(rows, num_key_columns):
    return {tuple(row[:num_key_columns]): row[num_key_columns:] for row in rows}


def exact(query, data_dir, num_key_columns):
    return by_key(
        [list(row.values()) for row in run_sql(query, data_dir).to_pylist()],
        num_key_columns,
    )


def test_approx_quantiles_have_rank_error_within_half_a_percent(spark, data_dir):
    query = f"""{POSITIVE_READINGS_CTE} SELECT dataset, coalesce(year, 0), list(rate_mgd ORDER BY rate_mgd)
                    FROM positive GROUP BY dataset, ROLLUP (year)"""
    groups = exact(query, data_dir, 2)
    estimates = by_key(
        collect_sorted_rows(analysis.approx_rate_quantiles(spark, data_dir)), 2
    )
    assert estimates.keys() == groups.keys()
    for key, (values,) in groups.items():
        count, *quantiles = estimates[key]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(np.array(values) == quantile) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_sketches_estimate_distinct_watersheds_for_every_grouping_set(
    spark, data_dir, tmp_path
):
    query = f"""{POSITIVE_READINGS_CTE} SELECT dataset, stusps, year, count(DISTINCT huc12)
                    FROM positive JOIN huc_state USING (huc12) WHERE stusps IS NOT NULL
                    GROUP BY dataset, CUBE (stusps, year)"""
    exact_counts = exact(query, data_dir, 3)
    estimates = by_key(
        collect_sorted_rows(
            analysis.approx_active_watersheds(spark, data_dir, str(tmp_path))
        ),
        3,
    )
    assert estimates == {
        key: (pytest.approx(count, rel=0.05, abs=2),)
        for key, (count,) in exact_counts.items()
    }
    assert spark.read.parquet(f"{tmp_path}/sketches").count() == sum(
        None not in key for key in exact_counts
    )


def test_national_estimate_is_consistent_with_sampled_watersheds(
    spark, data_dir, tmp_path
):
    estimates = by_key(
        collect_sorted_rows(
            analysis.sampled_national_estimate(spark, data_dir, str(tmp_path))
        ),
        2,
    )
    sampled_codes = {
        code
        for (code,) in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/sampled_watersheds")
        )
    }
    query = f"WITH {READINGS_CTE} SELECT dataset, year, list(huc12), list(mgal) FROM volumes GROUP BY ALL"
    groups = exact(query, data_dir, 2)
    assert estimates.keys() == groups.keys()
    within_tolerance = []
    for key, (codes, volumes) in groups.items():
        sample = np.array(
            [
                volume
                for code, volume in zip(codes, volumes, strict=True)
                if code in sampled_codes
            ]
        )
        assert estimates[key] == pytest.approx(
            (len(sample), 10 * sample.sum(), np.sqrt(90 * sample @ sample))
        )
        size_ok = abs(len(sample) - len(codes) / 10) <= 1.5 * np.sqrt(len(codes)) + 1
        within_tolerance.append(
            size_ok
            and abs(10 * sample.sum() - sum(volumes)) <= 15 * np.linalg.norm(volumes)
        )
    assert np.mean(within_tolerance) >= 0.8


def test_gini_index_matches_pairwise_definition(spark):
    rates = [
        float(rate) for rate in random.Random(5).choices([1, 1, 2, 3, 50, 400], k=60)
    ]
    readings = [
        ("mixed", f"{code}", 2001, 4, rate)
        for code, rate in enumerate([*rates, 0.0, -5.0, None])
    ]
    readings += [("equal", f"{code}", 2001, 4, 0.1) for code in range(10)] + [
        ("single", "1", 2001, 4, 3.0)
    ]
    gini = sum(abs(a - b) for a, b in combinations(rates, 2)) / (
        len(rates) * sum(rates)
    )
    result_df = measure_concentration(
        frame(spark, "huc_monthly", make_reading_rows(readings))
    )
    assert_rows(
        result_df,
        "dataset watersheds gini",
        [("equal", 10, 0.0), ("mixed", 60, gini), ("single", 1, 0.0)],
    )
    assert_rows(
        result_df.filter("dataset = 'equal'"), "watersheds_50 watersheds_90", [(5, 9)]
    )
