"""Queries for dashboard status cards, logs and timelines."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.jobs.dashboard import Dashboard, publish_dashboard
from voltrail.operators import logs, status, timelines
from voltrail.operators.events import vehicle_events
from voltrail.operators.sessions import charging_sessions
from voltrail.operators.trips import TRIP_ARRAY_COLUMNS, trips_without_charging, trips
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.tables import read_status
from voltrail.sources.workspace import new_temp_path


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot per vehicle, flagging the most recent one in the fleet."""
    return status.mark_fleet_latest(status.latest_status(read_status(spark, data_dir)))


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's status card: charge level, odometer, state, temperature, time and position."""
    return status.status_report(status.latest_status(read_status(spark, data_dir)))


def estimated_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each vehicle's remaining range from its recent consumption."""
    snapshots = read_status(spark, data_dir)
    return status.estimated_range(
        status.latest_status(snapshots),
        trips_without_charging(snapshots, settings),
        settings,
    )


def landing_page(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vehicle's last known charge, range, parking location and connection status, with recent totals."""
    snapshots = read_status(spark, data_dir)
    return status.landing_page(
        snapshots, trips_without_charging(snapshots, settings), settings
    )


def recent_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fleet's 100 latest trips."""
    return logs.get_latest_events(
        trips(read_status(spark, data_dir), settings).drop(*TRIP_ARRAY_COLUMNS)
    )


def recent_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fleet's 100 latest charging sessions."""
    return logs.get_latest_events(
        charging_sessions(read_status(spark, data_dir), settings)
    )


def trip_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vehicle's 20 latest trips, formatted for display."""
    return logs.trip_log(trips_without_charging(read_status(spark, data_dir), settings))


def trip_history_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Paginate each vehicle's full trip history, newest first, with 20 trips per page."""
    return logs.trip_history_pages(
        trips_without_charging(read_status(spark, data_dir), settings)
    )


def trip_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each trip's date, distance and breakdown of driving, charging and parked time."""
    return logs.trip_details(trips(read_status(spark, data_dir), settings))


def segment_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the efficiency, speed, elevation change and location labels of each trip's driving segments."""
    return logs.segment_details(
        vehicle_events(read_status(spark, data_dir), settings, with_charges=False)
    )


def charging_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vehicle's 100 latest charging sessions, formatted for display."""
    return logs.charging_log(charging_sessions(read_status(spark, data_dir), settings))


def trip_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each trip's timeline of driving segments, charging sessions and parked intervals."""
    return timelines.trip_timeline(
        vehicle_events(read_status(spark, data_dir), settings), settings
    )


def day_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vehicle's daily timeline of driving segments, charging sessions and parked intervals."""
    return timelines.day_timeline(
        vehicle_events(read_status(spark, data_dir), settings), settings=settings
    )


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the trip, session, route, calendar and timeline serving tables and return their daily counts."""
    output_dir = new_temp_path(spark, "dashboard")
    publish_dashboard(read_status(spark, data_dir), output_dir, settings)
    return Dashboard(spark, output_dir).daily_contents()
