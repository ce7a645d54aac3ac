"""Check that every job with a reference SQL query returns the same result as that query.

The physical plans of the result and of every table the job writes must also be free of unscalable operators.
"""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from aquatally.cli import JOB_PACKAGES, JOBS
from aquatally.execution import materialize
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    plans_of_writes,
    get_sample_data_dir,
)

REFERENCE_QUERIES = {
    name: statement
    for package in JOB_PACKAGES
    for name in package.__all__
    if (
        statement := getattr(
            importlib.import_module(f"{package.__name__}.sql"), name.upper(), None
        )
    )
}
UNSCALABLE_PLAN_NODES = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
)


def check_plan(plan):
    assert not UNSCALABLE_PLAN_NODES.findall(plan), plan


def check_job(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    check_plan(get_physical_plan(result_df))
    assert_matches_sql(result_df, REFERENCE_QUERIES[name], data_dir)


@pytest.fixture(scope="module")
def checks(request, spark, odd_data):
    """Run the selected checks concurrently, since jobs on tiny tables leave most cores idle."""
    data_dirs = {"odd": odd_data, "sample": get_sample_data_dir("sf0.001")}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with plans_of_writes(check_plan):
        pool = ThreadPoolExecutor(6)
        yield {
            (case["name"], case["data"]): pool.submit(
                check_job, spark, case["name"], data_dirs[case["data"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd", "sample"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(checks, name, data):
    checks[name, data].result()


def test_detects_unscalable_plan_in_materialized_table(spark):
    with plans_of_writes(check_plan), pytest.raises(AssertionError, match="NestedLoop"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_only_jobs_not_expressible_in_sql_lack_reference_query():
    assert set(JOBS) - set(REFERENCE_QUERIES) == {
        "approx_active_watersheds",
        "approx_rate_quantiles",
        "crosswalk_replacement_impact",
        "forecast_irrigation_withdrawal",
        "impute_masked_months",
        "layer_validation",
        "plant_consumption_model",
        "sampled_national_estimate",
        "scan_boundary_layers",
        "seasonal_profile_clusters",
    }
