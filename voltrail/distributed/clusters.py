"""Exact distance-based clustering of positions that avoids all-pairs comparisons in dense areas.

Grid cells are small enough that any two points in the same cell are within the radius. Each cell is therefore a
single graph node regardless of its point count, and only the edges between neighbouring cells need to be computed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed import grid
from voltrail.distributed.components import connected_components
from voltrail.sources.workspace import materialize

# Just above the square root of 3, the diagonal of a unit cube.
CELLS_PER_RADIUS = 1.75


def cluster_by_radius(
    df: DataFrame, radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a `cluster` label using single-linkage clustering per `keys`, linking rows at most `radius_m` apart.

    `df` must have latitude and longitude columns. It is read several times and should be materialized.
    """
    chord_m = grid.arc_to_chord_m(radius_m)
    cell_size_m = chord_m / CELLS_PER_RADIUS
    points_df = df.withColumn("point", grid.point())
    cells_df = materialize(
        grid.compute_bounding_boxes(points_df, cell_size_m, keys).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    components_df = connected_components(
        _find_connected_cells(points_df, cells_df, chord_m, cell_size_m, keys)
    )
    cluster = F.coalesce("component", "node").alias("cluster")
    labels_df = cells_df.join(components_df, "node", "left").select(
        *keys, "cell", cluster
    )
    return (
        points_df.withColumn("cell", grid.cell(F.col("point"), cell_size_m))
        .join(labels_df, [*keys, "cell"], "left")
        .select(*df.columns, "cluster")
    )


def cluster_by_density(
    df: DataFrame, radius_m: float, min_points: int, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Run DBSCAN per `keys`, dropping noise and adding `cluster`, the smallest `row_id` of the cluster's core points.

    A core point has at least `min_points` points within the radius, including itself. A border point is assigned
    to the cluster of its core neighbour with the smallest id. `df` should be materialized. It is windowed by
    `keys`, so these must identify groups of bounded size, such as a vehicle's trips.
    """
    chord_m = grid.arc_to_chord_m(radius_m)
    id_columns = [*keys, row_id]
    cell_window = Window.partitionBy(
        *keys, grid.cell(grid.point(), chord_m / CELLS_PER_RADIUS)
    )
    # All points in a dense cell are core points. Only the few points in each sparse cell need a neighbour search.
    sparse_df = df.withColumn("cell_rows", F.count("*").over(cell_window)).filter(
        F.col("cell_rows") < min_points
    )
    non_core_pairs_df = materialize(
        _join_neighbours(sparse_df, df, chord_m, keys, row_id)
        .withColumn("neighbours", F.count("*").over(Window.partitionBy(*id_columns)))
        .filter(F.col("neighbours") < min_points)
    )
    core_df = cluster_by_radius(
        materialize(df.join(non_core_pairs_df, id_columns, "left_anti")), radius_m, keys
    )
    core_df = materialize(
        core_df.withColumn(
            "cluster", F.min(row_id).over(Window.partitionBy(*keys, "cluster"))
        )
    )
    border_labels_df = (
        non_core_pairs_df.join(
            core_df.select(*keys, F.col(row_id).alias("neighbour"), "cluster"),
            [*keys, "neighbour"],
        )
        .groupBy(id_columns)
        .agg(F.min_by("cluster", "neighbour").alias("cluster"))
    )
    return core_df.unionByName(df.join(border_labels_df, id_columns))


def _join_neighbours(
    sparse_df: DataFrame,
    df: DataFrame,
    chord_m: float,
    keys: Sequence[str],
    row_id: str,
) -> DataFrame:
    """Pair rows in sparse cells with all rows within `chord_m`. Few are near any one row, so output grows linearly."""
    query_df = sparse_df.select(*keys, row_id, grid.point().alias("here"))
    candidates_df = df.select(
        *keys, F.col(row_id).alias("neighbour"), grid.point().alias("there")
    )
    return (
        grid.explode_nearby_cells(
            query_df, F.col("here"), chord_m, 2 * chord_m, "block"
        )
        .join(
            candidates_df.withColumn("block", grid.cell(F.col("there"), 2 * chord_m)),
            [*keys, "block"],
        )
        .filter(grid.distance(F.col("here"), F.col("there")) <= chord_m)
        .select(*keys, row_id, "neighbour")
    )


def _find_connected_cells(
    points_df: DataFrame,
    cells_df: DataFrame,
    chord_m: float,
    cell_size_m: float,
    keys: Sequence[str],
) -> DataFrame:
    """Return the edges `(a, b)` between cell nodes that have points within `chord_m` of each other.

    A pair of bounding boxes is resolved if their representative points are in range or their bounds are not.
    Unresolved pairs are repeatedly subdivided, in the worst case until each box is a single point.
    """
    box_a, box_b = F.col("box_a"), F.col("box_b")
    is_connected = F.max(grid.representative_distance(box_a, box_b) <= chord_m).over(
        Window.partitionBy("a", "b")
    )
    pairs_df = _find_neighbouring_cells(cells_df, chord_m, keys)
    edge_dfs = []
    while True:
        evaluated_df = materialize(
            pairs_df.filter(
                grid.distance_lower_bound(box_a, box_b) <= chord_m
            ).withColumn("touches", is_connected)
        )
        edge_dfs.append(evaluated_df.filter("touches").select("a", "b"))
        pairs_df = evaluated_df.filter(~F.col("touches"))
        if pairs_df.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        subcells_df = grid.compute_bounding_boxes(
            points_df, cell_size_m / grid.SUBDIVISION, keys
        )
        for box_column in ("box_a", "box_b"):
            parent = grid.cell(F.col(box_column)["witness"], cell_size_m).alias(
                "parent"
            )
            children_df = subcells_df.withColumnRenamed("box", box_column).select(
                *keys, parent, box_column
            )
            pairs_df = (
                pairs_df.select("*", parent)
                .drop(box_column)
                .join(children_df, [*keys, "parent"])
                .drop("parent")
            )
        cell_size_m /= grid.SUBDIVISION


def _find_neighbouring_cells(
    cells_df: DataFrame, chord_m: float, keys: Sequence[str]
) -> DataFrame:
    """Return the unique pairs of cells that could be connected. The grid geometry bounds the pairs per cell."""
    # Along any axis, a cell's representative point is at most one cell width from the point that forms the edge.
    search_radius_m = chord_m * (1 + 2 / CELLS_PER_RADIUS)
    block_size_m = 2 * search_radius_m
    left_df = cells_df.select(
        *keys, F.col("node").alias("a"), F.col("box").alias("box_a")
    )
    right_df = cells_df.select(
        *keys, F.col("node").alias("b"), F.col("box").alias("box_b")
    )
    return (
        grid.explode_nearby_cells(
            left_df, F.col("box_a.witness"), search_radius_m, block_size_m, "block"
        )
        .join(
            right_df.withColumn(
                "block", grid.cell(F.col("box_b.witness"), block_size_m)
            ),
            [*keys, "block"],
        )
        .filter(F.col("a") < F.col("b"))
        .drop("block")
    )
