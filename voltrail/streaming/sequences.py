"""Streams that incrementally refresh trips, sessions, home events and outages, however late a snapshot arrives.

A micro-batch only identifies the affected vehicles and dates. Those dates are reread from the source snapshot table
and passed to `jobs.derived`. Replaying a batch after a failure repairs any partially applied updates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.jobs import derived
from voltrail.operators.open_trips import SETTLED_AT
from voltrail.operators.outages import find_ongoing_outages
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN
from voltrail.sources.snapshots import follow_snapshots, read_snapshots
from voltrail.sources.versioned import UNDATED_PARTITION
from voltrail.sources.workspace import stage
from voltrail.streaming.sinks import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch


def keep_trips(
    spark: SparkSession,
    snapshot_table: str,
    location: str,
    settings: Settings = DEFAULTS,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a stream that maintains the trips table, including trips in progress."""
    return _start_incremental_refresh(
        spark,
        derived.trips_derivation(location, None, settings),
        snapshot_table,
        interval,
    )


def keep_charging_sessions(
    spark: SparkSession,
    snapshot_table: str,
    location: str,
    settings: Settings = DEFAULTS,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a stream that maintains charging sessions. Sessions in progress reflect the data received so far."""
    return _start_incremental_refresh(
        spark, derived.sessions_derivation(location, settings), snapshot_table, interval
    )


def keep_home_events(
    spark: SparkSession,
    snapshot_table: str,
    location: str,
    chargers: DataFrame,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a stream that maintains home arrival and departure events. Assumes `chargers` does not change."""
    return _start_incremental_refresh(
        spark,
        derived.home_events_derivation(location, chargers),
        snapshot_table,
        interval,
    )


def keep_polling_outages(
    spark: SparkSession,
    snapshot_table: str,
    location: str,
    settings: Settings = DEFAULTS,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a stream that maintains polling outages. Every micro-batch updates ongoing outages for all vehicles."""
    tables = derived.DerivedTables(
        spark, derived.outages_derivation(location, settings)
    )
    outages_table, last_seen_table = tables.results

    def process_batch(batch: DataFrame) -> None:
        _refresh_batch_digests(spark, tables, snapshot_table, batch)
        ongoing_outages = find_ongoing_outages(
            last_seen_table.read(), settings
        ).withColumn(SETTLED_AT, F.col("resumed_at"))
        outages_table.replace(
            ongoing_outages, [UNDATED_PARTITION], unstored=[SETTLED_AT]
        )

    return start_foreach_batch(
        follow_snapshots(spark, snapshot_table), location, interval, process_batch
    )


def _start_incremental_refresh(
    spark: SparkSession,
    derivation: derived.Derivation,
    snapshot_table: str,
    interval: str | None,
) -> StreamingQuery:
    process_batch = partial(
        _refresh_batch_digests,
        spark,
        derived.DerivedTables(spark, derivation),
        snapshot_table,
    )
    location = derivation.outputs[0].location
    return start_foreach_batch(
        follow_snapshots(spark, snapshot_table), location, interval, process_batch
    )


def _refresh_batch_digests(
    spark: SparkSession,
    tables: derived.DerivedTables,
    snapshot_table: str,
    batch: DataFrame,
) -> None:
    """Recompute the daily digests for the vehicles and dates in a micro-batch.

    If the batch holds at least half of the rows for those dates, all vehicles are recomputed, since filtering
    would add a shuffle and exclude few rows.
    """
    vehicle_days = batch.select(
        VEHICLE_ID_COLUMN, derived.day_of(TIMESTAMP_COLUMN).alias(derived.DAY)
    )
    rows_per_day = dict(vehicle_days.groupBy(derived.DAY).count().collect())
    snapshots = read_snapshots(spark, snapshot_table, rows_per_day.keys())
    refresh_all_vehicles = 2 * sum(rows_per_day.values()) >= snapshots.count()
    tables.update(
        snapshots,
        rows_per_day.keys(),
        None if refresh_all_vehicles else stage(vehicle_days.distinct()),
    )
