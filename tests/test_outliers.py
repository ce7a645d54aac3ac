"""Tests for outlier detection across many watersheds."""

import re

from aquatally.plans.audits.estimates import READINGS_PER_TASK, find_outliers
from tests.support import assert_rows, frame, get_physical_plan, make_reading_rows


def test_readings_are_repartitioned_by_input_size_before_aggregation(spark):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    readings = spark.range(num_tasks * READINGS_PER_TASK).selectExpr(
        "string(id % 5) AS dataset",
        "string(id DIV 420) AS huc12",
        "int(id % 7) + 2000 AS year",
        "int(id % 12) + 1 AS month",
        "double(id % 100) AS rate_mgd",
    )
    _, pre_shuffle_plan = get_physical_plan(find_outliers(readings)).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", pre_shuffle_plan)[1]) >= num_tasks
    )


def test_duplicate_readings_are_averaged_regardless_of_task_count(spark):
    inliers = [("d", "a", 2000 + offset, 1, float(offset)) for offset in range(8)]
    duplicates = [("d", "a", 2008, 1, rate) for rate in (40.0, 60.0, 999.0)]
    outliers = find_outliers(
        frame(spark, "huc_monthly", make_reading_rows(inliers + duplicates)),
        readings_per_task=1,
    )
    assert_rows(outliers, "year rate_mgd median_mgd mad_mgd", [(2008, 50.0, 4.0, 2.0)])
