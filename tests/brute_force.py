"""Brute-force reference implementations for validating the distributed spatial algorithms."""

import math
from collections.abc import Sequence

Position = tuple[float, float]


def haversine_m(origin: Position, destination: Position) -> float:
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b - a) / 2) for a, b in zip(origin, destination)
    )
    cos_lat_product = math.cos(math.radians(origin[0])) * math.cos(
        math.radians(destination[0])
    )
    return (
        2
        * 6_371_000
        * math.asin(
            min(1.0, math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )


def radius_components(positions: dict, radius_m: float) -> list[set]:
    """Return connected components as sets of keys, linking positions within `radius_m` of each other."""
    components, unvisited = [], set(positions)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if haversine_m(positions[member], positions[other]) <= radius_m
            }
            unvisited -= neighbors
            component.extend(neighbors)
        components.append(set(component))
    return components


def dbscan(
    positions: dict[int, Position], radius_m: float, min_points: int
) -> dict[int, int]:
    """Map each non-noise point id to its cluster label, the smallest core point id in the cluster."""
    neighbors = {
        a: [b for b in positions if haversine_m(positions[a], positions[b]) <= radius_m]
        for a in positions
    }
    core_points = {
        key: position
        for key, position in positions.items()
        if len(neighbors[key]) >= min_points
    }
    cluster_ids = {
        key: min(component)
        for component in radius_components(core_points, radius_m)
        for key in component
    }
    core_neighbors = {
        key: [other for other in neighbors[key] if other in core_points]
        for key in positions
    }
    return {
        key: cluster_ids[min(core_ids)]
        for key, core_ids in core_neighbors.items()
        if core_ids
    }


def douglas_peucker(path: Sequence[Position], tolerance: float) -> list[int]:
    """Return the indexes of the points retained by Douglas-Peucker simplification."""

    def distance_to_segment(index: int, first: int, last: int) -> float:
        point, end = (
            complex(*path[other]) - complex(*path[first]) for other in (index, last)
        )
        projection = min(max((point / end).real, 0), 1) if end else 0
        return round(abs(point - projection * end), 9)

    retained_indexes = {0, len(path) - 1}
    segments = [(0, len(path) - 1)]
    for first, last in segments:
        if last - first > 1:
            farthest = max(
                range(first + 1, last),
                key=lambda index: distance_to_segment(index, first, last),
            )
            if distance_to_segment(farthest, first, last) > tolerance:
                retained_indexes.add(farthest)
                segments += [(first, farthest), (farthest, last)]
    return sorted(retained_indexes)
