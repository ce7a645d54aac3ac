"""SparkSession helpers and the default configuration that the jobs are tuned for."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    # Crosswalks grow with the data, so they have no broadcast hint. AQE broadcasts a join side when runtime
    # statistics show that it is small, and otherwise splits the skewed partitions of the shuffle join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Compressed matrix text is expensive to process per byte, so even small inputs benefit from parallelism.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # The JVM's case mappings are sufficient for column and county names and avoid ICU's load time.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a call site for every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streams have no watermark and never evict state, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "aquatally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the defaults.

    The jobs produce the same results in any other session, regardless of time zone or ANSI mode.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONFIG, **(settings or {})})
        .getOrCreate()
    )


def copy_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy ``spark``'s config to a new session and apply ``settings``, isolating the tuning from other jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static configs cannot be set, but they are application-wide, so both sessions already share them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
