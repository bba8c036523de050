"""Trips and charging sessions as SQL views over the snapshot table."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.distributed.slices import assign_slices
from voltrail.operators.sessions import charging_sessions
from voltrail.operators.trips import trips
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.snapshots import read_snapshots

SNAPSHOT_VIEW = "vehicle_status"
TRIPS_VIEW = "trips"
SESSIONS_VIEW = "charging_sessions"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def publish_views(
    spark: SparkSession, snapshot_table: str, settings: Settings = DEFAULTS
) -> None:
    """Create or replace the temporary views `vehicle_status`, `trips` and `charging_sessions`.

    The views are not materialized: every query computes them from the snapshots, and vehicle filters are pushed down
    to the scan. Rows that this application appends to the table are visible to the next query.
    """
    snapshots = publish_view(read_snapshots(spark, snapshot_table), SNAPSHOT_VIEW)
    # After a write, Spark refreshes file listings only for cached plans. The views share this empty plan's file index.
    snapshots.limit(0).unpersist().persist()
    history = assign_slices(snapshots)
    publish_view(trips(history, settings), TRIPS_VIEW)
    publish_view(charging_sessions(history, settings), SESSIONS_VIEW)


def query_views(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL on the published views, refreshing first to include rows appended by other applications.

    Clients that submit SQL directly can get the same behavior with `REFRESH TABLE vehicle_status`.
    """
    spark.catalog.refreshTable(SNAPSHOT_VIEW)
    return spark.sql(sql)
