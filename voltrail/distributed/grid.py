"""A 3D grid index that turns proximity searches into equi-joins.

Positions are converted to earth-centred Cartesian coordinates in metres. Euclidean distance increases with
great-circle distance, and unlike a latitude/longitude grid this needs no special cases at the poles or antimeridian.
"""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.geo import EARTH_RADIUS_M

AXES = ("x", "y", "z")

# Child cells along each edge of a parent cell. A power of two, so that cells nest exactly in floating point.
SUBDIVISION = 8


def point() -> Column:
    """Convert a row's `latitude` and `longitude` to an earth-centred Cartesian point."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return _vector(EARTH_RADIUS_M * component for component in unit_vector)


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def cell(position: Column, cell_size_m: float) -> Column:
    """Return the index of the grid cell that contains a point."""
    return _vector(F.floor(position[axis] / cell_size_m) for axis in AXES)


def explode_nearby_cells(
    df: DataFrame,
    position: Column,
    radius_m: float,
    cell_size_m: float,
    cell_column: str,
) -> DataFrame:
    """Explode each row into one per cell within `radius_m` on every axis: at most 8 if cells are twice the radius."""
    for axis in AXES:
        index_range = F.sequence(
            F.floor((position[axis] - radius_m) / cell_size_m),
            F.floor((position[axis] + radius_m) / cell_size_m),
        )
        df = df.withColumn(f"{cell_column}_{axis}", F.explode(index_range))
    index_columns = [f"{cell_column}_{axis}" for axis in AXES]
    return df.withColumn(cell_column, _vector(map(F.col, index_columns))).drop(
        *index_columns
    )


def compute_bounding_boxes(
    points_df: DataFrame, cell_size_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate points into one row per `keys` and non-empty `cell`, with their bounding `box`.

    A box holds its `low` and `high` corners and a `witness`, one of the cell's points chosen as its representative.
    """
    position = F.col("point")
    box = F.struct(
        _vector(F.min(position[axis]) for axis in AXES).alias("low"),
        _vector(F.max(position[axis]) for axis in AXES).alias("high"),
        F.min(position).alias("witness"),
    )
    return points_df.groupBy(*keys, cell(position, cell_size_m).alias("cell")).agg(
        box.alias("box")
    )


def point_bounding_box(position: Column) -> Column:
    """Return the bounding box of a single point."""
    return F.struct(
        position.alias("low"), position.alias("high"), position.alias("witness")
    )


def distance_lower_bound(box_a: Column, box_b: Column) -> Column:
    """Return a lower bound on the distance between any point in `box_a` and any point in `box_b`."""
    return _norm(
        F.greatest(
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    )


def representative_distance(box_a: Column, box_b: Column) -> Column:
    """Return the distance between box representatives: an upper bound on the minimum, exact for single-point boxes."""
    return distance(box_a["witness"], box_b["witness"])


def distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two points, in metres."""
    return _norm(point_a[axis] - point_b[axis] for axis in AXES)


def _vector(components: Iterable[Column]) -> Column:
    return F.struct(
        *(
            component.alias(axis)
            for axis, component in zip(AXES, components, strict=True)
        )
    )


def _norm(components: Iterable[Column]) -> Column:
    return F.sqrt(
        reduce(operator.add, (F.pow(component, 2) for component in components))
    )
