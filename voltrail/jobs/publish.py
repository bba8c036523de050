"""Publish the trip and charging session tables, and run the end-to-end pipeline that produces them."""

from copy import copy
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from voltrail.jobs import ingest
from voltrail.jobs.backfill import EnrichedSnapshots, run_backfill
from voltrail.jobs.derived import DerivedTables, trips_derivation
from voltrail.operators.changes import diff_places, extract_places, diff_trips
from voltrail.settings import DEFAULTS, Settings


class Revision(NamedTuple):
    """The rewritten partitions of a table, before and after an update. Includes every changed row."""

    old: DataFrame
    new: DataFrame


@dataclass(frozen=True)
class Warehouse:
    """The locations of the tables that the pipeline writes."""

    snapshots: str
    quarantine: str
    enriched: str
    trips: str
    charging_sessions: str

    @classmethod
    def under(cls, base_path: str) -> "Warehouse":
        """Return a warehouse with each table in a subdirectory of `base_path` named after its field."""
        return cls(**{name: f"{base_path}/{name}" for name in cls.__dataclass_fields__})


def polls_to_trips(
    spark: SparkSession,
    deliveries: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    history: DataFrame | None = None,
) -> None:
    """Merge any older `history` and then the polls into the snapshot table, enrich it, and publish the results.

    Each stage is idempotent and reads only the previous stage's stored output, so the pipeline can be rerun from
    the beginning after an interruption at any point.
    """
    if history is not None:
        ingest.merge_history(history, warehouse.snapshots)
    ingest.merge_polls(deliveries, warehouse.snapshots, warehouse.quarantine)
    run_backfill(spark, warehouse.snapshots, lookup, warehouse.enriched, settings)
    publish_tables(spark, warehouse, settings)


def publish_tables(
    spark: SparkSession, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> list[Revision]:
    """Incrementally update trips and charging sessions from the enriched snapshots, and return both revisions.

    Only days with new or newly enriched rows since the last completed run are read.
    """
    snapshots = EnrichedSnapshots(spark, warehouse.snapshots, warehouse.enriched)
    tables = DerivedTables(
        spark, trips_derivation(warehouse.trips, warehouse.charging_sessions, settings)
    )
    fingerprints = snapshots.editions()
    published = tables.progress.get("editions", {})
    old_tables, rewritten = [copy(table) for table in tables.results], [[], []]
    if changed_days := {
        day
        for day, fingerprint in fingerprints.items()
        if published.get(day) != fingerprint
    }:
        rewritten = tables.update(
            snapshots.read(changed_days),
            changed_days,
            progress={"editions": fingerprints},
        )
    return [
        Revision(old.read(days), new.read(days))
        for old, new, days in zip(old_tables, tables.results, rewritten)
    ]


def upsert_trips(
    deliveries: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge polls into the snapshot table, update the published trips and sessions, and return the trip changes.

    If a run is interrupted after the merge, the next run completes it.
    """
    ingest.merge_polls(deliveries, warehouse.snapshots, warehouse.quarantine)
    trips, _ = publish_tables(deliveries.sparkSession, warehouse, settings)
    return diff_trips(trips.old, trips.new)


def propagate_backfill(
    spark: SparkSession, lookup: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Run the backfill, propagate its values to the published trips and sessions, and return the changed places."""
    run_backfill(spark, warehouse.snapshots, lookup, warehouse.enriched, settings)
    trips, sessions = publish_tables(spark, warehouse, settings)
    return diff_places(
        extract_places(trips.old, sessions.old), extract_places(trips.new, sessions.new)
    )
