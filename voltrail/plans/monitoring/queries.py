"""Queries for data quality and polling health."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import activity, homes, outages, quality, sketches
from voltrail.operators.sessions import charging_sessions
from voltrail.operators.trips import trips_without_charging
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.tables import read_status, read_table


def audit_status_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-vehicle issues that distort trips: duplicates, missing states, rollbacks and invalid readings."""
    return quality.audit_status(read_status(spark, data_dir))


def audit_home_chargers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which home chargers never match a charging session and why, since this overstates their owners' costs."""
    status = read_status(spark, data_dir)
    chargers = read_table(spark, data_dir, "home_chargers")
    return homes.audit_home_chargers(
        chargers, charging_sessions(status, settings), status
    )


def odometer_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each vehicle's total trip distance with its odometer distance."""
    status = read_status(spark, data_dir)
    return quality.reconcile_odometer(status, trips_without_charging(status, settings))


def polling_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the periods in the stored history when a vehicle stopped reporting."""
    return outages.polling_outages(read_status(spark, data_dir), settings)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots received and vehicles reporting, driving and charging for each hour of the stored history."""
    return activity.hourly_activity(read_status(spark, data_dir))


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct vehicle counts per country, daily and over the trailing 7 and 30 days."""
    return sketches.active_vehicles(read_status(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of charge level, charging power and temperature to monitor sensor drift."""
    return sketches.sensor_quantiles(read_status(spark, data_dir))
