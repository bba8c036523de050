"""Streaming aggregation of hourly fleet activity that stays exact with late or duplicate snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.clock import HOUR, period_start
from voltrail.operators.activity import hourly_activity
from voltrail.sources.schemas import TIMESTAMP_COLUMN
from voltrail.sources.snapshots import (
    collect_distinct_dates,
    follow_snapshots,
    read_snapshots,
)
from voltrail.sources.versioned import VersionedTable, partition_by_month
from voltrail.sources.workspace import stage
from voltrail.streaming.sinks import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch


def keep_hourly_activity(
    spark: SparkSession,
    snapshot_table: str,
    location: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a stream that recomputes the activity for every hour that receives new snapshots.

    Exact distinct counts without a watermark would keep every snapshot key in the state store indefinitely.
    The snapshot table already holds those keys, so the affected hours are reread from it instead.
    """
    snapshots = follow_snapshots(spark, snapshot_table)
    hour_start = period_start(TIMESTAMP_COLUMN, HOUR)
    table = VersionedTable(spark, location, partition_by_month("hour_start"))
    if not table.exists:
        table.create(hourly_activity(snapshots).schema)

    def process_batch(batch: DataFrame) -> None:
        affected_hours = stage(batch.select(hour_start.alias("hour_start")).distinct())
        stored_snapshots = read_snapshots(
            spark, snapshot_table, collect_distinct_dates(affected_hours, "hour_start")
        )
        # Safe to broadcast, as there is at most one row per calendar hour.
        updated_activity = hourly_activity(
            stored_snapshots.join(
                F.broadcast(affected_hours),
                hour_start == F.col("hour_start"),
                "left_semi",
            )
        )
        table.replace_groups(affected_hours, updated_activity)

    return start_foreach_batch(snapshots, location, interval, process_batch)
