"""Totals, alerts and delivery statistics, updated incrementally from the stream of provisional monthly rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    datediff,
    expr,
    last_day,
    when,
)

from aquatally.functions.numbers import mask_no_data
from aquatally.functions.periods import (
    CALENDAR_YEARS,
    MONTHS,
    days_in_year,
    month_start,
    utc_date,
    week_start,
)
from aquatally.operators.annualize import count_non_null_months, year_volume
from aquatally.operators.reshape import aggregate_by_slot, union_by_name
from aquatally.operators.screening import first_failure_reason
from aquatally.plans.crosswalks import compute_state_weights
from aquatally.plans.ingest.revisions import (
    DATASET_MONTH_COLUMNS,
    open_current_rates_table,
    merge_readings,
)
from aquatally.plans.readings import (
    SERIES_KEY,
    get_readings_with_rate,
    validate_readings,
    get_valid_readings,
)
from aquatally.sinks.versioned import VersionedTable
from aquatally.streaming.live import WATERSHED_BUCKET, StreamingTable

# A reading is late if it is received more than this many days after its month has ended.
LATE_THRESHOLD_DAYS = 60

# Field order matters: readings are compared by received_at, then by reading_id.
_READING_STRUCT = "struct(received_at, reading_id, rate_mgd)"


def stream_monthly_state_totals(
    readings: DataFrame, huc_state: DataFrame, output_dir: str
) -> StreamingTable:
    """Maintain each state's monthly total of current watershed rates as revisions update or retract them.

    Totals for the affected dataset-month partitions are recomputed from the current rates table. Nothing is
    subtracted, so updates accumulate no rounding error, and a total is deleted once all its rates are retracted.
    """
    spark = readings.sparkSession
    rates_table = open_current_rates_table(spark, f"{output_dir}/current_rates")
    totals_table = VersionedTable(
        spark,
        f"{output_dir}/state_months",
        "dataset string, stusps string, year int, month int, watersheds bigint, mgd double",
        split_by=DATASET_MONTH_COLUMNS,
    )
    weights = compute_state_weights(huc_state)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if partitions := merge_readings(rates_table, batch_df):
            joined = (
                rates_table.read(partitions)
                .filter("rate_mgd IS NOT NULL")
                .join(weights, "huc12")
            )
            grouped = joined.groupBy("dataset", "stusps", "year", "month")
            totals_table.replace(
                grouped.agg(
                    count("*").alias("watersheds"),
                    expr("sum(rate_mgd * weight) AS mgd"),
                ),
                partitions,
            )

    return StreamingTable(totals_table, readings, process_batch)


def stream_overuse_alerts(
    consumption: DataFrame, withdrawal: DataFrame, output_dir: str
) -> StreamingTable:
    """Maintain alerts for watershed-months whose current consumption exceeds their current withdrawal.

    The two streams are unioned into one aggregation whose state holds only the latest reading from each. A
    stream-stream join would retain and match every revision. An alert is deleted when a revision resolves it.
    """
    keys = ["huc12", "year", "month"]
    table = VersionedTable(
        consumption.sparkSession,
        f"{output_dir}/overuse_alerts",
        "huc12 string, year int, month int, cu_mgd double, wd_mgd double, last_received_at timestamp",
        split_by=["month"],
    )
    streams = {
        "cu": get_valid_readings(consumption, CALENDAR_YEARS),
        "wd": get_valid_readings(withdrawal, CALENDAR_YEARS),
    }
    updates = (
        union_by_name(
            stream.selectExpr(*keys, f"{_READING_STRUCT} AS {name}")
            for name, stream in streams.items()
        )
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in streams))
        .selectExpr(
            *keys,
            "cu.rate_mgd AS cu_mgd",
            "wd.rate_mgd AS wd_mgd",
            "greatest(cu.received_at, wd.received_at) AS last_received_at",
        )
    )
    return StreamingTable(
        table,
        updates,
        lambda batch_df, _: table.upsert(batch_df, keys, keep=expr("cu_mgd > wd_mgd")),
    )


def stream_year_completeness(readings: DataFrame, output_dir: str) -> StreamingTable:
    """Track how many months of each watershed-year have a rate, and when all twelve were first present.

    ``first_annual_mgd`` is the annual rate computed from each month's first reading, before any revision.
    """
    keys = [*SERIES_KEY, "year"]
    table = VersionedTable(
        readings.sparkSession,
        f"{output_dir}/year_completeness",
        "dataset string, huc12 string, year int, months int, completed_at timestamp, first_annual_mgd double",
        split_by=["dataset", WATERSHED_BUCKET],
    )
    is_complete = col("months") == len(MONTHS)
    updates = (
        get_readings_with_rate(readings)
        .groupBy(*keys)
        .agg(
            aggregate_by_slot(f"min({_READING_STRUCT})", "month", MONTHS).alias(
                "firsts"
            )
        )
        .withColumn("months", count_non_null_months("firsts"))
        .select(
            *keys,
            "months",
            when(is_complete, array_max("firsts.received_at")).alias("completed_at"),
            when(is_complete, year_volume("firsts.rate_mgd") / days_in_year()).alias(
                "first_annual_mgd"
            ),
        )
    )
    return StreamingTable(
        table, updates, lambda batch_df, _: table.upsert(batch_df, keys)
    )


def stream_weekly_delivery_counts(
    readings: DataFrame, output_dir: str
) -> StreamingTable:
    """Count new, redelivered, invalid and late readings per dataset and week received.

    A second table stores the delivery count of each reading. Duplicates share the same ``received_at``, so a batch
    is merged only with its own dataset-week partitions, and is aggregated map-side no matter how often a single
    reading is duplicated.
    """
    spark = readings.sparkSession
    week_keys = ["dataset", "week_start", "year"]
    deliveries_table = VersionedTable(
        spark,
        f"{output_dir}/delivered_readings",
        "reading_id bigint, dataset string, week_start date, bad_keys boolean, no_data boolean,"
        " late boolean, copies bigint, year int",
        split_by=["dataset", "week_start"],
    )
    weekly_table = VersionedTable(
        spark,
        f"{output_dir}/delivery_weeks",
        "dataset string, week_start date, readings bigint, redeliveries bigint, bad_keys bigint,"
        " no_data bigint, late bigint, year int",
        split_by=deliveries_table.split_by,
    )
    has_valid_key = first_failure_reason(
        validate_readings(readings, CALENDAR_YEARS).conditions
    ).isNull()
    received_date = utc_date("received_at")
    quality_flags = {
        "bad_keys": ~has_valid_key,
        "no_data": has_valid_key & mask_no_data(col("rate_mgd")).isNull(),
        "late": when(
            has_valid_key,
            datediff(received_date, last_day(month_start())) > LATE_THRESHOLD_DAYS,
        ),
    }
    flagged = readings.withColumns(
        {**quality_flags, "week_start": week_start(received_date)}
    ).selectExpr(
        "reading_id",
        "dataset",
        "week_start",
        *quality_flags,
        "1L AS copies",
        "year(week_start) AS year",
    )

    def count_deliveries(df: DataFrame) -> DataFrame:
        return df.groupBy("reading_id", *week_keys, *quality_flags).agg(
            F.sum("copies").alias("copies")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if partitions := deliveries_table.merge(batch_df, count_deliveries, batch_id):
            agg_exprs = [
                expr("count(*) AS readings"),
                expr("sum(copies - 1) AS redeliveries"),
            ]
            agg_exprs += [count_if(name).alias(name) for name in quality_flags]
            weekly_table.replace(
                deliveries_table.read(partitions).groupBy(*week_keys).agg(*agg_exprs),
                partitions,
            )

    return StreamingTable(weekly_table, flagged, process_batch)
