"""Queries for vehicle routes and destinations."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.distributed.slices import assign_slices
from voltrail.operators import efficiency, homes, places, routes
from voltrail.operators.trips import trips_without_charging, trips
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.tables import read_status, read_table


def trip_route_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each trip's numbered route points, falling back to a line between its endpoints if it has none."""
    return routes.route_points(_load_routes(spark, data_dir, settings))


def trip_route_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each trip's map centre, start and end markers, and path."""
    return routes.route_maps(_load_routes(spark, data_dir, settings))


def route_climb(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each route's path length, ascent and descent."""
    return routes.route_climb(_load_routes(spark, data_dir, settings))


def simplify_routes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simplify each route while preserving its shape, so that densely polled trips can still be rendered."""
    return routes.simplify_routes(trip_route_points(spark, data_dir, settings))


def origin_destination_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fleet's trip volume, typical duration and efficiency by origin and destination city."""
    return efficiency.origin_destination_flows(
        trips(read_status(spark, data_dir), settings)
    )


def frequent_places(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each vehicle's frequent destinations and likely home location."""
    return places.find_frequent_places(
        trips_without_charging(read_status(spark, data_dir), settings)
    )


def home_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all home charger arrival and departure events in the stored history."""
    return homes.home_events(
        read_status(spark, data_dir), read_table(spark, data_dir, "home_chargers")
    )


def _load_routes(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    history = assign_slices(read_status(spark, data_dir))
    return routes.build_route_points(
        history, trips_without_charging(history, settings), settings
    )
