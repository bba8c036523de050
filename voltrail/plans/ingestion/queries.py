"""Queries that ingest polls and maintain the snapshot table."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from voltrail.jobs import ingest, publish
from voltrail.operators import polls
from voltrail.operators.trips import TRIP_ARRAY_COLUMNS
from voltrail.plans.enrichment.queries import coordinate_enrichment
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources import landing, snapshots
from voltrail.sources.schemas import BASE_STATUS_SCHEMA, STATUS_COLUMNS
from voltrail.sources.tables import read_status, read_table, get_table_path
from voltrail.sources.versioned import read_latest_version
from voltrail.sources.workspace import new_temp_path


def poll_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw polls and vehicle records that fail validation and return them with their rejection reasons."""
    quarantine_table = new_temp_path(spark, "quarantine")
    landing.quarantine(
        polls.rejected_records(
            polls.parse_poll_records(read_table(spark, data_dir, "garage_polls"))
        ),
        quarantine_table,
    )
    return landing.read_quarantine(spark, quarantine_table)


def ingest_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty, loaded, rejected and late counts for all received polls, per garage and day."""
    return polls.ingestion_report(
        polls.parse_poll_records(read_table(spark, data_dir, "garage_polls"))
    )


def create_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a snapshot table, bulk-load the history partitioned by day, and read it back."""
    table = new_temp_path(spark, "snapshots")
    snapshots.create_table(spark, table)
    # Read the input with its stored types so that the load can reject type mismatches.
    snapshots.append_snapshots(
        spark.read.parquet(get_table_path(data_dir, "vehicle_status")).select(
            STATUS_COLUMNS
        ),
        table,
    )
    return snapshots.read_snapshots(spark, table)


def evolve_status_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the address columns to a table with the base schema, append newer snapshots, and read the full table."""
    table = new_temp_path(spark, "snapshots")
    snapshots.create_table(spark, table, BASE_STATUS_SCHEMA)
    snapshots.append_snapshots(read_table(spark, data_dir, "status_archive"), table)
    snapshots.evolve_table_schema(spark, table)
    snapshots.append_snapshots(read_status(spark, data_dir), table)
    return snapshots.read_snapshots(spark, table).select(STATUS_COLUMNS)


def merge_polls_into_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw polls into the snapshot history, deduplicating by vehicle and poll time."""
    warehouse = _create_warehouse(spark)
    ingest.merge_history(read_status(spark, data_dir), warehouse.snapshots)
    ingest.merge_polls(
        read_table(spark, data_dir, "garage_polls"),
        warehouse.snapshots,
        warehouse.quarantine,
    )
    return snapshots.read_snapshots(spark, warehouse.snapshots).select(STATUS_COLUMNS)


def polls_to_trips(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    delay_days: int = 2,
) -> DataFrame:
    """Merge the polls after `as_of`, run the backfill `delay_days` later, then publish and return the trips."""
    run_settings = replace(settings, as_of=settings.as_of + timedelta(days=delay_days))
    warehouse = _create_warehouse(spark)
    raw_polls = read_table(spark, data_dir, "garage_polls")
    lookup = coordinate_enrichment(spark, data_dir)
    publish.polls_to_trips(
        spark,
        raw_polls,
        lookup,
        warehouse,
        run_settings,
        history=read_status(spark, data_dir),
    )
    return read_latest_version(spark, warehouse.trips).drop(*TRIP_ARRAY_COLUMNS)


def upsert_trip_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish historical trips, upsert trips from the raw polls, and return the changes."""
    warehouse = _create_warehouse(spark)
    ingest.merge_history(read_status(spark, data_dir), warehouse.snapshots)
    publish.publish_tables(spark, warehouse, settings)
    return publish.upsert_trips(
        read_table(spark, data_dir, "garage_polls"), warehouse, settings
    )


def _create_warehouse(spark: SparkSession) -> publish.Warehouse:
    return publish.Warehouse.under(new_temp_path(spark, "warehouse"))
