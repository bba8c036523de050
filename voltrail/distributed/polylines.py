"""Distributed Ramer-Douglas-Peucker simplification for paths of any length.

A span is the part of a path between two retained points. Spans that fit in one task, normally entire paths, are
simplified in batches with NumPy. Longer spans are first split iteratively by Spark jobs.

On repetitive routes, splits are unbalanced and remove only one or two points from an end. Both the Spark and NumPy
stages handle this by replacing sections that are not being split with their convex hull vertices. A section's maximum
distance from any segment occurs at a hull vertex, so splitting can continue until a hull vertex is the farthest point.
"""

import sys
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed import max_group_rows
from voltrail.distributed.runs import Measure
from voltrail.functions.numbers import clamp, zero_if_null
from voltrail.sources.workspace import stage

POINT_COLUMNS = ["point_number", "latitude", "longitude"]
PATH_TYPE = "array<struct<point_number bigint, latitude double, longitude double>>"
DISTANCE_DECIMALS = 9

# Fall back to the bounding box when a convex hull has more vertices than this.
MAX_HULL_VERTICES = 64
# Use the hull optimization on spans of at least this size that split within 1 / END_SEGMENT_DIVISOR of an end.
MIN_PEELED_POINTS = 512
END_SEGMENT_DIVISOR = 8

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify(points: DataFrame, keys: Sequence[str], tolerance: float) -> DataFrame:
    """Simplify each path and return the retained points, treating degrees as planar coordinates.

    `point_number` must be consecutive within each path. Distance ties are resolved in favor of the earliest point.
    `points` is read several times and should be materialized.
    """
    limit = max(max_group_rows(points.sparkSession) // 10, 3)
    points = points.select(*keys, F.struct(*POINT_COLUMNS).alias("point"))
    long_paths = points.filter(F.col("point.point_number") == limit + 1).select(*keys)
    if long_paths.isEmpty():
        return _simplify_spans(_collect_spans(points, keys), keys, tolerance)
    simplified_short_paths = _simplify_spans(
        _collect_spans(points.join(long_paths, list(keys), "left_anti"), keys),
        keys,
        tolerance,
    )
    spans = _split_long_paths(
        points.join(long_paths, list(keys), "left_semi"), keys, tolerance, limit
    )
    return simplified_short_paths.unionByName(
        _simplify_spans(spans, keys, tolerance).distinct()
    )


def _collect_spans(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return points.groupBy(*keys).agg(
        F.sort_array(F.collect_list("point")).alias("span")
    )


def _split_long_paths(
    points: DataFrame, keys: Sequence[str], tolerance: float, limit: int
) -> DataFrame:
    """Split long paths into spans of at most `limit` points. Adjacent spans share an endpoint.

    In each iteration, a task receives three full chunks of a span: the first, the last and the one containing the
    farthest point. Other chunks are reduced to their convex hulls. The task applies all splits within the three full
    chunks, leaving at most two long spans.
    """
    point = F.col("point")
    start = F.col("start")
    end = F.col("end")
    span_key = [*keys, "start"]
    point_number = point["point_number"]
    is_long = end["point_number"] - start["point_number"] >= limit
    exceeds_tolerance = F.col("farthest.offset") > tolerance
    farthest = F.struct(
        _offset(point, start, end).alias("offset"),
        (-point_number).alias("earliest"),
        point,
    )

    def get_chunk_id(path_point: Column) -> Column:
        return F.floor(path_point["point_number"] / (limit // 3))

    is_full_chunk = F.col("chunk").isin(
        get_chunk_id(start), get_chunk_id(end), get_chunk_id(F.col("farthest.point"))
    )
    point_lists = {"whole": True, "outlined": False}

    @F.arrow_udf(PATH_TYPE)
    def compute_hulls(chunks: pa.Array) -> pa.Array:
        return _to_list_array([_compute_chunk_hull(chunk.values) for chunk in chunks])

    @F.arrow_udf(PATH_TYPE)
    def split_batch(whole: pa.Array, hulls: pa.Array, pivots: pa.Array) -> pa.Array:
        return _to_list_array(
            [
                _split_span_with_hulls(*span, tolerance)
                for span in zip(whole, hulls, pivots)
            ]
        )

    chunked = points.withColumn("chunk", get_chunk_id(point))
    pending = stage(
        _with_group_aggregates(
            chunked,
            keys,
            {"start": Measure(F.min, point), "end": Measure(F.max, point)},
        )
    )
    spans = []
    while not pending.filter(is_long).isEmpty():
        with_farthest = stage(
            _with_group_aggregates(
                pending.filter(is_long),
                span_key,
                {"farthest": Measure(F.max, farthest)},
            )
        )
        straight_spans = with_farthest.filter(
            ~exceeds_tolerance & (point == start)
        ).select(*keys, F.array(start, end).alias("span"))
        to_split = with_farthest.filter(exceeds_tolerance)
        new_spans = stage(
            to_split.groupBy(
                *span_key, "chunk", F.col("farthest.point.point_number").alias("pivot")
            )
            .agg(
                *(
                    F.collect_list(F.when(is_full_chunk == is_full, point)).alias(name)
                    for name, is_full in point_lists.items()
                )
            )
            .withColumn("outlined", compute_hulls("outlined"))
            .groupBy(*span_key, "pivot")
            .agg(*(F.flatten(F.collect_list(name)).alias(name) for name in point_lists))
            .select(
                *span_key,
                F.explode(split_batch(*point_lists, "pivot")).alias("new_start")
            )
            .withColumn(
                "new_end",
                F.lead("new_start").over(
                    Window.partitionBy(*span_key).orderBy("new_start")
                ),
            )
            .dropna(subset="new_end")
        )
        # A new span is final unless it has an interior chunk, which may have been reduced to its hull.
        chunk_ids = F.sequence(
            get_chunk_id(F.col("new_start")), get_chunk_id(F.col("new_end"))
        )
        final_spans = new_spans.filter(F.size(chunk_ids) <= 2).select(
            *keys, F.array("new_start", "new_end").alias("span")
        )
        pending = stage(
            to_split.join(
                new_spans.filter(F.size(chunk_ids) > 2).withColumn(
                    "chunk", F.explode(chunk_ids)
                ),
                [*span_key, "chunk"],
            )
            .filter(
                point_number.between(
                    F.col("new_start.point_number"), F.col("new_end.point_number")
                )
            )
            .select(
                *keys,
                "chunk",
                point,
                F.col("new_start").alias("start"),
                F.col("new_end").alias("end")
            )
        )
        spans += [
            straight_spans,
            final_spans,
            _collect_spans(pending.filter(~is_long), span_key).drop("start"),
        ]
    return reduce(DataFrame.unionByName, spans)


def _with_group_aggregates(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Add group-level aggregates to each row, pre-aggregating by `chunk` so no task needs all of a group's rows."""
    group_window = Window.partitionBy(*keys)
    partial_aggregates = [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]
    per_chunk = df.groupBy(*keys, "chunk").agg(*partial_aggregates)
    group_aggregates = per_chunk.withColumns(
        {
            name: measure.aggregate(name).over(group_window)
            for name, measure in measures.items()
        }
    )
    return df.join(group_aggregates, [*keys, "chunk"])


def _offset(point: Column, start: Column, end: Column) -> Column:
    """Return the distance from `point` to the line segment between `start` and `end`."""
    x, y = (point[axis] - start[axis] for axis in ("longitude", "latitude"))
    dx, dy = (end[axis] - start[axis] for axis in ("longitude", "latitude"))
    projection = zero_if_null(
        clamp(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), 0.0, 1.0)
    )
    scale = 10.0**DISTANCE_DECIMALS
    return F.rint(F.hypot(x - projection * dx, y - projection * dy) * scale) / scale


def _simplify_spans(
    spans: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    @F.arrow_udf(PATH_TYPE)
    def simplify_batch(batch: pa.Array) -> pa.Array:
        points = batch.flatten()
        bounds = np.concatenate(([0], np.cumsum(batch.value_lengths().to_numpy())))
        keep_mask, hull_mask = np.zeros((2, len(points)), dtype=bool)
        keep_mask[bounds[:-1]] = keep_mask[bounds[1:] - 1] = True
        keep_indices = _split_spans(
            _to_plane_coordinates(points), keep_mask, hull_mask, tolerance
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(keep_indices, bounds).astype(np.int32),
            points.take(keep_indices),
        )

    return spans.select(*keys, F.inline_outer(simplify_batch("span")))


def _to_plane_coordinates(points: pa.StructArray) -> np.ndarray:
    return np.column_stack(
        [points.field(axis).to_numpy() for axis in ("longitude", "latitude")]
    )


def _to_list_array(paths: list[pa.StructArray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, paths)], dtype=np.int32), pa.concat_arrays(paths)
    )


def _compute_chunk_hull(points: pa.StructArray) -> pa.StructArray:
    """Return a chunk's hull vertices, all assigned the `point_number` of the first input point."""
    if not len(points):
        return points
    longitudes, latitudes = _compute_hull(_to_plane_coordinates(points)).T
    point_numbers = np.full(len(latitudes), points.field("point_number")[0].as_py())
    return pa.StructArray.from_arrays(
        [point_numbers, latitudes, longitudes], fields=list(points.type)
    )


def _split_span_with_hulls(
    whole: pa.Scalar, hull_vertices: pa.Scalar, pivot: pa.Scalar, tolerance: float
) -> pa.StructArray:
    """Return the retained points that can be determined from a span's full chunks and the hulls of the rest."""
    points = pa.concat_arrays(
        [whole.values, hull_vertices.values.cast(whole.values.type)]
    )
    sort_indices = np.argsort(points.field("point_number").to_numpy())
    points = points.take(sort_indices)
    keep_mask = points.field("point_number").to_numpy() == pivot.as_py()
    keep_mask[[0, -1]] = True
    return points.take(
        _split_spans(
            _to_plane_coordinates(points),
            keep_mask,
            sort_indices >= len(whole),
            tolerance,
        )
    )


def _split_spans(
    coords: np.ndarray, keep_mask: np.ndarray, hull_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Extend `keep_mask` in place and return the retained indices. Each pass splits all pending spans at once.

    A span is not split if its farthest point is a hull vertex.
    """
    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        keep_indices = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(keep_indices, pending)
        distances = _offsets(
            coords[pending],
            coords[keep_indices[span_ids - 1]],
            coords[keep_indices[span_ids]],
        )
        max_distances = np.zeros(len(keep_indices))
        np.maximum.at(max_distances, span_ids, distances)
        candidates = np.flatnonzero(
            (distances == max_distances[span_ids]) & (distances > tolerance)
        )
        first_candidates = candidates[np.diff(span_ids[candidates], prepend=0) > 0]
        splits = first_candidates[~hull_mask[pending[first_candidates]]]
        starts = keep_indices[span_ids[splits] - 1]
        pivots = pending[splits]
        ends = keep_indices[span_ids[splits]]
        keep_mask[pivots] = True

        lengths = ends - starts
        is_unbalanced = (
            np.minimum(pivots - starts, ends - pivots) < lengths // END_SEGMENT_DIVISOR
        )
        for i in np.flatnonzero(is_unbalanced & (lengths >= MIN_PEELED_POINTS)):
            span_slice = slice(starts[i], ends[i] + 1)
            _split_near_endpoints(
                coords[span_slice],
                keep_mask[span_slice],
                hull_mask[span_slice],
                tolerance,
            )

        was_split = np.zeros(len(keep_indices), dtype=bool)
        was_split[span_ids[splits]] = True
        pending = pending[was_split[span_ids] & ~keep_mask[pending]]
    return np.flatnonzero(keep_mask)


def _split_near_endpoints(
    coords: np.ndarray, keep_mask: np.ndarray, hull_mask: np.ndarray, tolerance: float
) -> None:
    """Mark all splits near a span's endpoints in `keep_mask`, replacing the middle section with its hull."""
    end_size = len(coords) // END_SEGMENT_DIVISOR + 1
    hull_vertices = _compute_hull(coords[end_size:-end_size])

    def replace_middle(middle: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.concatenate([values[:end_size], middle, values[-end_size:]])

    middle_mask = np.ones(len(hull_vertices), dtype=bool)
    reduced_keep_mask = replace_middle(~middle_mask, keep_mask)
    _split_spans(
        replace_middle(hull_vertices, coords),
        reduced_keep_mask,
        replace_middle(middle_mask, hull_mask),
        tolerance,
    )
    keep_mask[:end_size], keep_mask[-end_size:] = (
        reduced_keep_mask[:end_size],
        reduced_keep_mask[-end_size:],
    )


def _compute_hull(coords: np.ndarray) -> np.ndarray:
    """Compute convex hull vertices with Quickhull, falling back to the bounding box if there are too many."""
    points = coords[:, 0] + 1j * coords[:, 1]
    vertices = [points.min(), points.max()]
    edges = [(*vertices, points), (*vertices[::-1], points)]
    while edges and len(vertices) <= MAX_HULL_VERTICES:
        start, end, candidates = edges.pop()
        relative = candidates - start
        direction = end - start
        cross_products = relative.imag * direction.real - relative.real * direction.imag
        if cross_products.max() > 0:
            vertices.append(candidates[cross_products.argmax()])
            edges += [
                (start, vertices[-1], candidates[cross_products > 0]),
                (vertices[-1], end, candidates[cross_products > 0]),
            ]
    if edges:
        return np.array(list(product(*zip(coords.min(axis=0), coords.max(axis=0)))))
    return np.column_stack([np.real(vertices), np.imag(vertices)])


def _offsets(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute point-to-segment distances. This is the vectorized NumPy equivalent of `_offset`."""
    relative = points - starts
    direction = ends - starts
    squared_length = (direction * direction).sum(axis=1)
    projection = (relative * direction).sum(axis=1) / np.where(
        squared_length > 0, squared_length, 1.0
    )
    residual = relative - projection.clip(0.0, 1.0)[:, None] * direction
    return np.hypot(residual[:, 0], residual[:, 1]).round(DISTANCE_DECIMALS)
