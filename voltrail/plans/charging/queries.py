"""Queries for charging sessions, cost and load."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.jobs.views import SESSIONS_VIEW, publish_view
from voltrail.models import charging as charging_models
from voltrail.operators import charging, costs, places, sessions
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.tables import read_status, read_table


def charging_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and return the `charging_sessions` view, with each session's energy, peak power, type and location."""
    return publish_view(_load_sessions(spark, data_dir, settings), SESSIONS_VIEW)


def classify_charging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each session as fast or slow, keeping the vehicle-reported type for comparison."""
    return sessions.classify_charging(
        _load_sessions(spark, data_dir, settings), settings
    )


def charging_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vehicle's monthly charging cost, at home and away from home."""
    chargers, rates = (
        read_table(spark, data_dir, name)
        for name in ("home_chargers", "electricity_rates")
    )
    return costs.charging_cost(
        _load_sessions(spark, data_dir, settings), chargers, rates
    )


def charging_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charging power by state of charge, for AC and DC."""
    return charging.charging_curve(read_status(spark, data_dir))


def fleet_charging_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fleet's hourly energy demand and peak number of vehicles charging concurrently."""
    return charging.fleet_charging_load(_load_sessions(spark, data_dir, settings))


def charging_sites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each session with a known location to a physical site and report how widely the site is shared."""
    return places.charging_sites(_load_sessions(spark, data_dir, settings))


def infer_charging_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train an AC/DC classifier to label sessions from vehicles that report no usable charging type."""
    return charging_models.infer_charging_type(
        _load_sessions(spark, data_dir, settings), settings
    )


def predict_charge_duration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a model to predict charging duration from start and target state of charge and available power."""
    return charging_models.predict_charge_duration(
        _load_sessions(spark, data_dir, settings), settings
    )


def _load_sessions(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return sessions.charging_sessions(read_status(spark, data_dir), settings)
