"""Queries for idle battery losses and battery health."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.distributed.slices import assign_slices
from voltrail.models import ageing
from voltrail.operators import battery
from voltrail.operators.trips import trips_and_sessions
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.tables import read_status


def phantom_drain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the charge lost during each long parked period."""
    return battery.phantom_drain(read_status(spark, data_dir), settings)


def recalibration_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the charge lost to state-of-charge recalibration at the start of charging."""
    return battery.recalibration_loss(read_status(spark, data_dir), settings)


def battery_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each battery's monthly gains and losses while charging, driving and idle."""
    return battery.battery_balance(read_status(spark, data_dir), settings)


def battery_capacity_estimates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate battery capacity and health from each sufficiently large charging session."""
    return battery.estimate_capacities(read_status(spark, data_dir), settings)


def battery_degradation_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Model fleet-wide capacity loss against mileage and predict each vehicle's capacity after another 50,000 km."""
    return ageing.degradation_model(
        battery_capacity_estimates(spark, data_dir, settings)
    )


def forecast_battery_life(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast when each battery will fall below 70% capacity, based on driving and charging behaviour."""
    history = assign_slices(read_status(spark, data_dir))
    trips, sessions = trips_and_sessions(history, settings, with_places=False)
    estimates = battery.estimate_capacities(history, settings)
    return ageing.forecast_battery_life(history, estimates, trips, sessions, settings)
