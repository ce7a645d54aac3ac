"""Named streaming jobs. Each monitors ``feed_dir`` and loads its crosswalk, if any, from ``data_dir``."""

from pyspark.sql import SparkSession

from aquatally.plans.readings import (
    IRRIGATION_CONSUMPTION,
    IRRIGATION_WITHDRAWAL,
    filter_by_datasets,
)
from aquatally.sources.tables import load_table
from aquatally.streaming import matrices, readings, volumes
from aquatally.streaming.live import StreamingTable, read_parquet_stream

STREAMS = (
    "state_consumption",
    "county_consumption",
    "state_months",
    "overuse_alerts",
    "year_completeness",
    "delivery_weeks",
    "national_months",
)


def open_stream(
    spark: SparkSession, name: str, feed_dir: str, data_dir: str, output_dir: str
) -> StreamingTable:
    """Build the stream that updates the table at ``output_dir/name``, without starting it."""
    match name:
        case "state_consumption":
            stream_df = read_parquet_stream(spark, feed_dir, "huc_volume")
            return volumes.stream_state_consumption(
                stream_df, load_table(spark, data_dir, "huc_state"), output_dir
            )
        case "county_consumption":
            stream_df = read_parquet_stream(spark, feed_dir, "wsa_monthly")
            crosswalk_df = load_table(spark, data_dir, "wsa_county")
            return volumes.stream_county_consumption(
                stream_df, crosswalk_df, output_dir
            )
        case "state_months":
            stream_df = read_parquet_stream(spark, feed_dir, "huc_monthly")
            return readings.stream_monthly_state_totals(
                stream_df, load_table(spark, data_dir, "huc_state"), output_dir
            )
        case "overuse_alerts":
            stream_df = read_parquet_stream(spark, feed_dir, "huc_monthly")
            consumption_df = filter_by_datasets(stream_df, IRRIGATION_CONSUMPTION)
            withdrawal_df = filter_by_datasets(stream_df, IRRIGATION_WITHDRAWAL)
            return readings.stream_overuse_alerts(
                consumption_df, withdrawal_df, output_dir
            )
        case "year_completeness":
            return readings.stream_year_completeness(
                read_parquet_stream(spark, feed_dir, "huc_monthly"), output_dir
            )
        case "delivery_weeks":
            return readings.stream_weekly_delivery_counts(
                read_parquet_stream(spark, feed_dir, "huc_monthly"), output_dir
            )
        case "national_months":
            return matrices.stream_matrix_folder(spark, feed_dir, output_dir)
    raise ValueError(f"Unknown stream {name!r}; choose from {', '.join(STREAMS)}")
