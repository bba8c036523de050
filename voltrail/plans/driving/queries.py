"""Queries that sessionize snapshots into driving segments and trips."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.distributed.slices import assign_slices
from voltrail.jobs import views
from voltrail.models import missed_trips, states
from voltrail.operators import events, fixes, labelling, quality, segments
from voltrail.operators import trips as trip_operators
from voltrail.operators.segments import (
    DRIVE_COLUMNS,
    ENDPOINT_COLUMNS,
    ENERGY_COLUMNS,
    SEGMENT_KEY,
)
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.tables import read_status, get_table_path

VEHICLE_SUMMARY_SQL = """
    WITH events AS (
        SELECT vehicle_id, true AS is_trip, array_size(segments) AS segments,
               array_size(charge_sessions) AS charges, distance_km, kwh_consumed, NULL AS kwh_added
        FROM trips
        UNION ALL
        SELECT vehicle_id, false, NULL, NULL, NULL, NULL, kwh_added
        FROM charging_sessions
    )
    SELECT vehicle_id,
           count_if(is_trip) AS trip_count,
           zeroifnull(sum(segments)) AS segment_count,
           zeroifnull(sum(charges)) AS mid_trip_charges,
           zeroifnull(sum(distance_km)) AS distance_km,
           zeroifnull(sum(kwh_consumed)) AS kwh_consumed,
           count_if(NOT is_trip) AS session_count,
           zeroifnull(sum(kwh_added)) AS kwh_added
    FROM events
    GROUP BY vehicle_id
"""


def trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and return the `trips` view, with distance, energy, locations, segments and charging sessions."""
    return views.publish_view(
        trip_operators.trips(read_status(spark, data_dir), settings), views.TRIPS_VIEW
    )


def repaired_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build trips after repairing invalid odometer, charge level, position and state readings."""
    repaired = quality.repair_readings(read_status(spark, data_dir))
    return trip_operators.trips(repaired, settings).drop(
        *trip_operators.TRIP_ARRAY_COLUMNS
    )


def driving_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return continuous driving segments, excluding those that cover no distance."""
    return segments.driving_segments(read_status(spark, data_dir), settings).select(
        *SEGMENT_KEY, *DRIVE_COLUMNS
    )


def segment_endpoints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's start and end locations, using the nearest GPS fixes with no other segment in between."""
    return segments.driving_segments(read_status(spark, data_dir), settings).select(
        *SEGMENT_KEY, *ENDPOINT_COLUMNS
    )


def segment_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's trip and energy use, measured if the SoC drop is large enough and estimated otherwise."""
    segments_df = segments.driving_segments(read_status(spark, data_dir), settings)
    return segments_df.select(*SEGMENT_KEY, "trip_id", "distance_km", *ENERGY_COLUMNS)


def trip_charges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the charging sessions that start during a trip, each with its associated trip."""
    return events.trip_charges(
        events.vehicle_events(read_status(spark, data_dir), settings)
    )


def trip_charging_stops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each mid-trip charging stop's location, type, power, charge levels and distance before and after."""
    return events.charging_stops(
        events.vehicle_events(read_status(spark, data_dir), settings)
    )


def carry_location_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last and next known position for each snapshot."""
    return fixes.carry_location_fixes(read_status(spark, data_dir))


def label_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each snapshot with its driving segment, trip and charging session."""
    return labelling.label_snapshots(read_status(spark, data_dir), settings)


def publish_sql_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the `trips` and `charging_sessions` views and query them in SQL for a per-vehicle summary."""
    views.publish_views(spark, get_table_path(data_dir, "vehicle_status"), settings)
    return views.query_views(spark, VEHICLE_SUMMARY_SQL)


def restore_vehicle_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a driving/parked classifier to impute missing or overwritten vehicle states."""
    return states.restore_vehicle_state(read_status(spark, data_dir), settings)


def reconstruct_missed_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the unrecorded driving and charging during each polling outage."""
    history = assign_slices(read_status(spark, data_dir))
    trips_df, sessions_df = trip_operators.trips_and_sessions(
        history, settings, with_places=False
    )
    return missed_trips.reconstruct_missed_trips(
        history, trips_df, sessions_df, settings
    )
