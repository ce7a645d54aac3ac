"""Public-supply consumption by state and county, updated incrementally from streams of monthly volumes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr

from aquatally.execution import cached, nested_literal, collect_bounded
from aquatally.functions.numbers import has_data, mask_no_data, round_half_even
from aquatally.functions.periods import MONTHS, REPORT_YEARS, days_in_month
from aquatally.functions.text import watershed_code
from aquatally.functions.units import volume_to_rate
from aquatally.operators.annualize import (
    day_weighted_rate,
    days_in_month_set,
    month_set,
    year_volume,
)
from aquatally.operators.reshape import means_by_slot
from aquatally.operators.screening import validate_monthly
from aquatally.plans.crosswalks import STATE_COUNTY_KEY, compute_supply_weights
from aquatally.plans.reports.state import compute_state_totals
from aquatally.sinks.versioned import VersionedTable, get_partition_years
from aquatally.streaming.live import WATERSHED_BUCKET, StreamingTable


def stream_state_consumption(
    volumes: DataFrame, huc_state: DataFrame, output_dir: str
) -> StreamingTable:
    """Maintain each state's annual consumption from a stream of watershed volumes, using the corrected rules.

    Streaming state holds the monthly means per watershed-year. Each state's share is stored per watershed bucket,
    so a batch reallocates only the affected buckets. A whole year is recomputed only when one of its months first
    appears, because that changes the day count used as the denominator for every watershed.
    """
    open_table = partial(VersionedTable, volumes.sparkSession, split_by=["bucket"])
    bucket_schema = "year int, bucket int, month_set int"
    watersheds_table = open_table(
        f"{output_dir}/watershed_consumption",
        f"{bucket_schema}, huc12 string, mgal double",
    )
    shares_table = open_table(
        f"{output_dir}/bucket_consumption",
        f"{bucket_schema}, stusps string, mgd double",
    )
    report_table = open_table(
        f"{output_dir}/state_consumption",
        "stusps string, year int, mgd double",
        split_by=[],
    )
    updates = (
        validate_monthly(volumes, ["huc12"], REPORT_YEARS)
        .kept.withColumn(
            "rate_mgd",
            volume_to_rate(mask_no_data(col("ps_cu_m3_mtot")), days_in_month()),
        )
        .groupBy(watershed_code(col("huc12")).alias("huc12"), "year")
        .agg(
            means_by_slot("month", MONTHS, "rate_mgd").alias("monthly"),
            month_set().alias("month_set"),
        )
        .withColumns({"bucket": expr(WATERSHED_BUCKET), "mgal": year_volume("monthly")})
        .drop("monthly")
    )

    def collect_month_masks(df: DataFrame) -> dict[int, int]:
        return dict(collect_bounded(df.groupBy("year").agg(bit_or("month_set"))))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if not (partitions := watersheds_table.upsert(batch_df, ["huc12", "year"])):
            return
        years = get_partition_years(partitions)
        previous_masks = collect_month_masks(shares_table.read(years))
        incoming_masks = collect_month_masks(watersheds_table.read(partitions))
        merged_masks = {
            year: previous_masks.get(year, 0) | incoming_masks[year] for year in years
        }
        stale_partitions = [
            *partitions,
            *(year for year in years if merged_masks[year] != previous_masks.get(year)),
        ]
        annual_rates = (
            watersheds_table.read(stale_partitions)
            .withColumn(
                "month_set",
                nested_literal(merged_masks, "map<string, int>")[
                    col("year").cast("string")
                ],
            )
            .withColumn("covered_days", days_in_month_set("month_set"))
            .withColumn("mgd", round_half_even(day_weighted_rate()))
        )
        shares_table.replace(
            compute_state_totals(
                annual_rates, huc_state, ["year", "bucket", "month_set"]
            ),
            stale_partitions,
        )
        report_table.replace(
            shares_table.read(years)
            .groupBy("stusps", "year")
            .agg(F.sum("mgd").alias("mgd")),
            years,
        )

    return StreamingTable(report_table, updates, process_batch)


def stream_county_consumption(
    volumes: DataFrame, wsa_county: DataFrame, output_dir: str
) -> StreamingTable:
    """Maintain each county's monthly consumption from a stream of service-area volumes.

    ``pairs`` counts the (volume, crosswalk row) pairs that contribute to a total. Both metrics are additive, so
    each batch is aggregated and allocated independently, then merged into the table. No other state is kept.
    """
    table = VersionedTable(
        volumes.sparkSession,
        f"{output_dir}/county_consumption",
        "state string, county string, year int, month int, pairs bigint, cu_mgd double",
    )
    volume = col("ps_cu_m3_mtot")
    weights = compute_supply_weights(wsa_county)

    def sum_by_county_month(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*STATE_COUNTY_KEY, "year", "month")
        return grouped.agg(
            F.sum("pairs").alias("pairs"), F.sum("cu_mgd").alias("cu_mgd")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        allocated = (
            batch_df.groupBy("wsa_agidf", "year", "month")
            .agg(
                count("*").alias("reports"),
                volume_to_rate(F.sum(volume), days_in_month()).alias("mgd"),
            )
            .join(weights, "wsa_agidf")
            .selectExpr("*", "reports * pieces AS pairs", "mgd * weight AS cu_mgd")
        )
        with cached(sum_by_county_month(allocated)) as batch_totals:
            table.merge(batch_totals, sum_by_county_month, batch_id)

    valid_volumes = validate_monthly(volumes, ["wsa_agidf"], REPORT_YEARS).kept.filter(
        has_data(volume)
    )
    return StreamingTable(table, valid_volumes, process_batch)
