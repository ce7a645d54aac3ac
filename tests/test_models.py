"""Tests that evaluate the models on holdout rows and check for data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from aquatally.plans import models
from aquatally.plans.models.balancing import balance_allocation
from aquatally.plans.models.plants import model_consumption
from aquatally.plans.models.regimes import cluster_profiles
from aquatally.plans.models.seasonal import forecast_months, impute_months
from aquatally.plans.sql import READINGS_CTE, masked
from aquatally.sources.tables import load_table
from tests.examples import EXAMPLE_TABLES, A, B
from tests.support import (
    NAN,
    assert_rows,
    assert_tables_equal,
    make_huc_county_row,
    frame,
    make_reading_rows,
    run_sql,
    get_sample_data_dir,
)

HOLDOUT_PREDICATE = "(12 * year + month) % 11 = 0"


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data):
    return odd_data if request.param == "odd" else get_sample_data_dir("sf0.01")


def compute_error_ratio(
    result, baseline_sql, data_dir, join_keys, actual_col, estimate_col
):
    """Validate ``result`` against the baseline query and return its MAE relative to the ``naive`` estimate's."""
    expected = run_sql(baseline_sql, data_dir).to_pandas()
    merged = result.toPandas().merge(
        expected, "outer", join_keys, indicator=True, validate="1:1"
    )
    assert (merged["_merge"] == "both").all()
    np.testing.assert_allclose(merged[actual_col], merged["truth"])
    assert np.isfinite(merged[estimate_col]).all() and (merged[estimate_col] >= 0).all()
    return (merged[estimate_col] - merged["truth"]).abs().sum() / (
        merged["naive"] - merged["truth"]
    ).abs().sum()


def test_imputation_beats_series_mean_baseline(spark, data_dir, odd_data):
    baseline_sql = f"""
        WITH {READINGS_CTE}
        SELECT dataset, huc12, year, month, rate AS truth, naive
        FROM (SELECT DISTINCT dataset, huc12, year, month FROM used)
        LEFT JOIN rates USING (dataset, huc12, year, month)
        JOIN (SELECT dataset, huc12, avg(rate) AS naive FROM rates WHERE NOT {HOLDOUT_PREDICATE} GROUP BY ALL)
        USING (dataset, huc12)
        WHERE rate IS NULL OR {HOLDOUT_PREDICATE}"""
    result = models.impute_masked_months(spark, data_dir)
    join_keys = ["dataset", "huc12", "year", "month"]
    ratio = compute_error_ratio(
        result, baseline_sql, data_dir, join_keys, "actual_mgd", "estimate_mgd"
    )
    # The odd_data tables are random noise with no signal to learn, so the threshold does not apply.
    assert ratio <= 0.7 or data_dir == odd_data


def test_forecast_beats_series_mean_baseline(spark, data_dir, odd_data):
    baseline_sql = f"""
        WITH {READINGS_CTE}, irrigation AS (FROM rates WHERE dataset = 'ir_wd_tot')
        SELECT huc12, month, rate AS truth, naive
        FROM (SELECT huc12, avg(rate) AS naive, unnest(range(1, 13)) AS month
              FROM irrigation WHERE year < 2020 GROUP BY huc12 HAVING count(*) >= 24)
        LEFT JOIN (FROM irrigation WHERE year = 2020) USING (huc12, month)"""
    result = models.forecast_irrigation_withdrawal(spark, data_dir)
    ratio = compute_error_ratio(
        result, baseline_sql, data_dir, ["huc12", "month"], "actual_mgd", "forecast_mgd"
    )
    assert ratio <= 0.6 or data_dir == odd_data


def test_plant_model_beats_global_ratio_baseline(spark, data_dir, odd_data):
    baseline_sql = f"""
        WITH used AS (
            SELECT row_ord, wd_mgd, CASE WHEN {masked("cu_mgd")} >= 0 THEN cu_mgd END AS truth,
                   year <= 2017 AND truth IS NOT NULL AS trains
            FROM plant_annual WHERE year BETWEEN 2008 AND 2020 AND {masked("wd_mgd")} >= 0)
        SELECT row_ord, truth, wd_mgd * (SELECT sum(truth) / sum(wd_mgd) FROM used WHERE trains) AS naive
        FROM used WHERE NOT trains"""
    result = models.plant_consumption_model(spark, data_dir)
    ratio = compute_error_ratio(
        result, baseline_sql, data_dir, ["row_ord"], "actual_cu_mgd", "estimate_cu_mgd"
    )
    assert ratio <= 0.5 or data_dir == odd_data


@pytest.mark.parametrize(
    ("model", "table", "measure", "unseen", "actual"),
    [
        (impute_months, "huc_monthly", "rate_mgd", HOLDOUT_PREDICATE, "actual_mgd"),
        (forecast_months, "huc_monthly", "rate_mgd", "year >= 2020", "actual_mgd"),
        (model_consumption, "plant_annual", "cu_mgd", "year > 2017", "actual_cu_mgd"),
    ],
)
def test_holdout_values_do_not_leak_into_estimates(
    spark, model, table, measure, unseen, actual
):
    df = load_table(spark, get_sample_data_dir("sf0.001"), table)
    perturbed_df = df.withColumn(
        measure, expr(f"if({unseen} AND {measure} < 800, {measure} / 7, {measure})")
    )
    assert_tables_equal(
        model(perturbed_df).drop(actual).toArrow(), model(df).drop(actual).toArrow()
    )


def test_imputation_interpolates_unobserved_months_and_is_robust_to_outliers(spark):
    values = [("d", A, 2001, 3, 2.0), ("d", A, 2001, 4, 999.0), ("d", A, 2001, 6, 8.0)]
    values += [
        ("d", B, year, 7, 500.0 if year == 2003 else 1.0) for year in range(2000, 2015)
    ]
    values += [("d", B, 2015, 7, NAN), ("d", "no rates", 2001, 3, None)]
    estimates = impute_months(
        frame(spark, "huc_monthly", make_reading_rows(values))
    ).where("actual_mgd IS NULL")
    assert_rows(
        estimates, "huc12 month estimate_mgd", [(A, 4, 4.0), (B, 7, 1.0)], rel=0.05
    )


def test_forecast_includes_series_that_ended_early(spark):
    values = [
        ("d", A, year, month, float(month))
        for year in (2003, 2004)
        for month in range(1, 13)
    ]
    forecasts = forecast_months(
        frame(
            spark, "huc_monthly", make_reading_rows(values + [("d", B, 2019, 1, 1.0)])
        )
    )
    assert_rows(
        forecasts,
        "huc12 month actual_mgd forecast_mgd",
        [(A, m, None, float(m)) for m in range(1, 13)],
    )


def test_unknown_cooling_types_fall_back_to_size_then_global_ratio(spark):
    train = [("tower", 2010, 7.0, 10.0)] * 3 + [
        ("tower", 2010, 700.0, 10.0),
        ("river", 2010, 5.0, 500.0),
    ]
    test = [
        ("tower", 2019, None, 100.0),
        (None, 2019, -1.0, 12.0),
        ("new", 2010, 888.0, 0.5),
        (None, 2019, 0.0, 0.0),
    ]
    rows = [
        (i, "P", "", "", "", year, cooling, *rates)
        for i, (cooling, year, *rates) in enumerate(test + train)
    ]
    expected = [(0, None, 70.0), (1, None, 8.4), (2, None, 0.005), (3, 0.0, 0.0)]
    assert_rows(model_consumption(frame(spark, "plant_annual", rows)), "", expected)


def test_clusters_converge_with_lower_inertia_than_peak_quarter_baseline(
    spark, data_dir
):
    normals_sql = f"""
        WITH {READINGS_CTE}
        SELECT huc12, list(normal ORDER BY month) AS normals
        FROM (SELECT huc12, month, avg(rate) AS normal FROM rates WHERE dataset = 'ir_wd_tot' GROUP BY ALL)
        GROUP BY huc12 HAVING count(*) = 12 AND sum(normal) > 0 ORDER BY huc12"""
    expected = run_sql(normals_sql, data_dir).to_pydict()
    profiles = np.array(expected["normals"]) / np.sum(
        expected["normals"], axis=1, keepdims=True
    )
    result = (
        models.seasonal_profile_clusters(spark, data_dir)
        .toPandas()
        .sort_values("huc12")
    )

    def get_centroids(labels):
        return np.array([profiles[labels == label].mean(axis=0) for label in labels])

    centroids = get_centroids(result["cluster"].to_numpy())
    peaks = profiles.argmax(axis=1)
    distances = np.linalg.norm(profiles - centroids, axis=1)
    min_distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2).min(
        axis=1
    )
    assert result["huc12"].tolist() == expected["huc12"]
    assert result["peak_month"].tolist() == (peaks + 1).tolist()
    assert set(result["cluster"]) <= {0, 1, 2, 3}
    np.testing.assert_allclose(result["distance"], distances, atol=1e-12)
    assert np.isclose(distances, min_distances).mean() >= 0.99
    assert (
        len(profiles) < 40
        or (distances**2).sum()
        <= 0.5 * ((profiles - get_centroids(peaks // 3)) ** 2).sum()
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    readings = load_table(spark, get_sample_data_dir("sf0.001"), "huc_monthly")
    assert_tables_equal(
        cluster_profiles(readings.repartition(5)).toArrow(),
        cluster_profiles(readings).toArrow(),
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    # Two adjacent grid cells are poor initial centroids, so one iteration is not enough to converge.
    monkeypatch.setattr(
        "aquatally.plans.models.regimes._starting_centres",
        lambda points, *_: points[:2],
    )
    readings = load_table(spark, get_sample_data_dir("sf0.01"), "huc_monthly")
    assert cluster_profiles(readings).select("cluster").distinct().count() == 2
    monkeypatch.setattr("aquatally.plans.models.regimes.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_profiles(readings)


def test_balancing_preserves_watershed_totals_and_reaches_feasible_targets(spark):
    values = [("ir_wd_tot", A, 2001, 4, 10.0), ("ir_wd_tot", B, 2001, 4, 1.0)]
    readings = frame(spark, "huc_monthly", make_reading_rows(values))
    crosswalk_rows = [
        make_huc_county_row(A, "02001", "", 0.2),
        make_huc_county_row(A, "03001", "", 0.6),
        make_huc_county_row(B, "03001", "", 0.5),
    ]
    layers = (
        frame(spark, name, EXAMPLE_TABLES[name]) for name in ("huc_state", "counties")
    )
    balanced = balance_allocation(
        readings, frame(spark, "huc_county", crosswalk_rows), *layers
    )
    assert_rows(
        balanced,
        "county_geoid start_mgal balanced_mgal",
        [("02001", 60.0, 225.0), ("03001", 195.0, 105.0)],
    )
