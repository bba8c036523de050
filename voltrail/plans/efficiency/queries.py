"""Queries for energy consumption and the factors that affect it."""

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession

from voltrail.models import consumption
from voltrail.operators import efficiency, sketches
from voltrail.operators.efficiency import TripFilter
from voltrail.operators.trips import trips_without_charging
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.tables import read_status

# Default filter for `filter_trips`: daytime trips of typical duration, in late winter and spring, in the main markets.
DAYTIME_TRIPS = TripFilter(
    from_date=date(2024, 2, 1),
    to_date=date(2024, 4, 14),
    from_time=time(6),
    before_time=time(18),
    min_minutes=10,
    max_minutes=240,
    start_countries=("XA", "XB", "QM", "QN"),
    end_countries=("XA", "XB", "XC", "QM", "QN"),
)


def efficiency_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-trip data for scatter plots of efficiency against temperature, speed and net elevation change."""
    return efficiency.efficiency_features(
        _load_trips(spark, data_dir, settings), settings
    )


def filter_trips(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    trip_filter: TripFilter = DAYTIME_TRIPS,
) -> DataFrame:
    """Return efficiency features for trips filtered by date, time of day, duration and location."""
    return efficiency.filter_trips(
        _load_trips(spark, data_dir, settings), trip_filter, settings
    )


def efficiency_by_conditions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fleet efficiency binned by temperature, speed and net elevation change."""
    return efficiency.efficiency_by_conditions(
        efficiency_features(spark, data_dir, settings)
    )


def approx_efficiency_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate monthly quantiles of trip efficiency across the fleet."""
    return sketches.efficiency_quantiles(efficiency_features(spark, data_dir, settings))


def sample_efficiency_scatter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Downsample trips for plotting, stratified by temperature so that rare temperatures stay represented."""
    return efficiency.sample_by_temperature_band(
        efficiency_features(spark, data_dir, settings)
    )


def efficiency_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a multiple regression of consumption on temperature, speed and elevation change."""
    return consumption.efficiency_regression(
        _load_trips(spark, data_dir, settings), settings
    )


def robust_efficiency_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the effects of temperature, speed and elevation change with a fit that is robust to bad readings."""
    return consumption.robust_efficiency_fit(
        _load_trips(spark, data_dir, settings), settings
    )


def efficiency_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find trips with anomalous consumption for their conditions, which suggests faults or bad readings."""
    return consumption.find_efficiency_outliers(
        _load_trips(spark, data_dir, settings), settings
    )


def temperature_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Model each vehicle's consumption against temperature and estimate its winter and summer range."""
    return consumption.temperature_sensitivity(
        _load_trips(spark, data_dir, settings), settings
    )


def predict_trip_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train an energy model on trips with measured consumption to improve on a flat per-kilometre estimate."""
    return consumption.predict_trip_energy(
        _load_trips(spark, data_dir, settings), settings
    )


def _load_trips(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return trips_without_charging(read_status(spark, data_dir), settings)
