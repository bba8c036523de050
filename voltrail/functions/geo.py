"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltrail.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0

# Precision of coordinate lookup keys, about one metre.
COORDINATE_DECIMALS = 5


def rounded_degrees(
    degrees: ColumnOrName, decimals: int = COORDINATE_DECIMALS
) -> Column:
    """Round a coordinate for use as a join key. Ties round away from zero, and negative zero is normalized.

    Spark's `round` converts every value through a decimal string. Plain arithmetic gives the same double
    except near ties, so only those values use the slow path.
    """
    scale = 10.0**decimals
    scaled = as_column(degrees) * scale
    is_unambiguous = F.abs(scaled - F.rint(scaled)) < 0.499
    return (
        F.when(is_unambiguous, F.rint(scaled) / scale).otherwise(
            F.round(degrees, decimals)
        )
        + 0.0
    )


def has_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether both coordinates are non-null."""
    return F.isnotnull(latitude) & F.isnotnull(longitude)


def has_real_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check for a non-null position other than (0, 0), which GPS receivers report when they have no signal."""
    return has_position(latitude, longitude) & (
        (as_column(latitude) != 0) | (as_column(longitude) != 0)
    )


def has_valid_coordinates() -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Combine latitude and longitude into a struct."""
    return F.struct(
        as_column(latitude).alias("latitude"), as_column(longitude).alias("longitude")
    )


def distance_m(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in metres between two position structs, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(destination["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(destination["longitude"] - origin["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    half_chord = F.sqrt(
        F.abs(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2))
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
