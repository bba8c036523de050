"""An exact nearest-neighbour join whose cost per position does not grow with the density of the places."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed import grid
from voltrail.functions.geo import distance_m, position
from voltrail.sources.schemas import COORDINATE_COLUMNS

# Place coordinates have a resolution of about one metre, so a cell of this size contains only a few places.
FINEST_CELL_M = 4.0

# Distances are rounded to millimetres for comparison, so a place that is this much farther could still tie.
TIE_MARGIN_M = 0.002


def find_nearest_place(
    coordinates_df: DataFrame, places_df: DataFrame, radius_m: float
) -> DataFrame:
    """Return the nearest `place` struct and its `distance_m` for each distinct coordinate with a place in `radius_m`.

    Ties are broken by lowest latitude, then longitude. The search runs over progressively finer grids. At each
    level it prunes the cells that cannot match or improve on a coordinate's nearest candidate so far.
    `places_df` is read once per level and should be materialized.
    """
    search_radius_m = grid.arc_to_chord_m(radius_m) + TIE_MARGIN_M
    cell_size_m = 2 * search_radius_m
    points_df = places_df.select(
        F.struct(*places_df.columns).alias("place"), grid.point().alias("point")
    )
    query_box = grid.point_bounding_box(F.col("origin"))
    cell_box = F.col("box")
    distance_upper_bound = F.min(
        grid.representative_distance(query_box, cell_box)
    ).over(Window.partitionBy(*COORDINATE_COLUMNS))

    query_df = coordinates_df.select(*COORDINATE_COLUMNS, grid.point().alias("origin"))
    query_df = grid.explode_nearby_cells(
        query_df, F.col("origin"), search_radius_m, cell_size_m, "parent"
    )
    while cell_size_m > FINEST_CELL_M:
        children_df = grid.compute_bounding_boxes(
            points_df, cell_size_m / grid.SUBDIVISION
        ).withColumn("parent", grid.cell(cell_box["witness"], cell_size_m))
        query_df = (
            query_df.join(children_df, "parent")
            .withColumn("at_least", grid.distance_lower_bound(query_box, cell_box))
            .filter(F.col("at_least") <= search_radius_m)
            .withColumn("best_seen", distance_upper_bound)
            .filter(F.col("at_least") <= F.col("best_seen") + TIE_MARGIN_M)
            .select(*COORDINATE_COLUMNS, "origin", F.col("cell").alias("parent"))
        )
        cell_size_m /= grid.SUBDIVISION

    distance_mm = F.round(F.col("distance_m") * 1000)
    sort_key = F.struct(distance_mm, "place.latitude", "place.longitude")
    return (
        query_df.join(
            points_df.withColumn("parent", grid.cell(F.col("point"), cell_size_m)),
            "parent",
        )
        .withColumn("distance_m", distance_m(position(), F.col("place")))
        .filter(distance_mm <= radius_m * 1000)
        .groupBy(COORDINATE_COLUMNS)
        .agg(F.min_by(F.struct("place", "distance_m"), sort_key).alias("nearest"))
        .select(*COORDINATE_COLUMNS, "nearest.*")
    )
