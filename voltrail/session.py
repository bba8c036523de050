"""Build a Spark session tuned for the jobs. The library's results do not depend on this configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The legacy INT96 encoding has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a year of daily partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "366",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The trips plan alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the Py4J calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("voltrail").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring the previous value on exit."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)
