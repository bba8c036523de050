"""Queries that aggregate driving and charging by day and month."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.distributed.runs import LANDMARK_COLUMNS, find_runs
from voltrail.distributed.slices import (
    assign_slices,
    estimate_snapshot_count,
    spread_vehicles,
)
from voltrail.models import profiles
from voltrail.operators import activity, battery, costs, status
from voltrail.operators.segments import with_segment_details, is_segment, segment_rule
from voltrail.operators.sessions import (
    charging_sessions,
    session_rule,
    sessions_from_runs,
)
from voltrail.operators.trips import (
    trips_without_charging,
    aggregate_trips,
    trips_and_sessions,
)
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.tables import read_status, read_table
from voltrail.sources.workspace import materialize


def daily_distance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the kilometres driven per vehicle and day."""
    return activity.daily_distance(
        trips_without_charging(read_status(spark, data_dir), settings)
    )


def daily_charging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the energy charged per vehicle and day."""
    return activity.daily_charging(
        charging_sessions(read_status(spark, data_dir), settings)
    )


def fleet_daily_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fleet-wide daily driving and charging totals, including days with no activity."""
    history = assign_slices(read_status(spark, data_dir))
    trips, sessions = trips_and_sessions(history, settings, with_places=False)
    return activity.fleet_daily_activity(
        trips, sessions, estimate_snapshot_count(history)
    )


def activity_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly driving and charging calendars per vehicle, with a heatmap intensity for each day."""
    history = assign_slices(read_status(spark, data_dir))
    trips, sessions = trips_and_sessions(history, settings, with_places=False)
    return activity.activity_calendar(trips, sessions, estimate_snapshot_count(history))


def trailing_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vehicle's distance, driving time, energy and efficiency over the last 7 and 30 days."""
    snapshots = read_status(spark, data_dir)
    return status.trailing_stats(
        snapshots, trips_without_charging(snapshots, settings), settings
    )


def rolling_daily_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rolling 7-day and 30-day distance and efficiency for every day of each vehicle's history."""
    return activity.rolling_daily_stats(
        trips_without_charging(read_status(spark, data_dir), settings)
    )


def monthly_vehicle_statement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize driving, charging, cost and idle battery losses per vehicle and month."""
    history = assign_slices(read_status(spark, data_dir))
    driving_rule = segment_rule(settings)
    # Only one landmark can be tracked per pass. The recalibration rule needs it, so segment locations are skipped.
    other_rules = (
        session_rule(settings),
        battery.rest_rule(settings),
        battery.recalibration_rule(),
    )
    runs = materialize(
        find_runs(history, replace(driving_rule, landmark=None), *other_rules)
    )
    null_location = F.lit(None).cast(
        history.select(driving_rule.landmark).schema[0].dataType
    )
    segments = spread_vehicles(runs.filter(is_segment()), history).withColumns(
        dict.fromkeys(LANDMARK_COLUMNS, null_location)
    )
    chargers, rates = (
        read_table(spark, data_dir, name)
        for name in ("home_chargers", "electricity_rates")
    )
    return costs.monthly_statement(
        aggregate_trips(
            with_segment_details(segments, settings), settings, with_charges=False
        ),
        costs.charging_cost(sessions_from_runs(runs, settings), chargers, rates),
        battery.phantom_drain_from_runs(runs, settings),
        battery.recalibration_loss_from_runs(runs, settings),
    )


def usage_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster vehicles into four groups by driving and charging behaviour."""
    trips, sessions = trips_and_sessions(
        read_status(spark, data_dir), settings, with_places=False
    )
    return profiles.usage_profiles(profiles.usage_features(trips, sessions, settings))
