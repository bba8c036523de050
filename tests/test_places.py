"""Test charging sites, frequent places, nearest addresses and simplified routes against brute-force references."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

from tests import brute_force
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql_spec
from voltrail.distributed.clusters import cluster_by_radius, cluster_by_density
from voltrail.operators.places import find_nearest_known_address
from voltrail.plans.charging.queries import charging_sites
from voltrail.plans.routes.queries import frequent_places, simplify_routes
from voltrail.sources.workspace import materialize

DEGREES_PER_METRE = 1 / 111_194.9266


def generate_positions(rng, count, spread_m):
    """Generate random positions in a town, across the antimeridian, around the North Pole and around (0, 0)."""

    def sample_offset():
        return rng.uniform(-spread_m, spread_m) * DEGREES_PER_METRE

    return [
        position
        for _ in range(count)
        for position in [
            (48 + sample_offset(), 2 + sample_offset()),
            (-16 + sample_offset(), (sample_offset() % 360) - 180),
            (90 - abs(sample_offset()), rng.uniform(-180, 180)),
            (sample_offset(), sample_offset()),
        ]
    ]


def create_positions_df(spark, rows):
    return materialize(
        spark.createDataFrame(
            rows, "owner long, id long, latitude double, longitude double"
        )
    )


def test_radius_clusters_match_brute_force_worldwide(spark):
    rng = random.Random(0)
    positions = generate_positions(rng, 60, spread_m=220) + [(48.0, 2.0)] * 50
    # Pairs of densely sampled lines whose nearest endpoints are 1 cm inside and 1 cm outside the radius.
    for longitude, gap_m in [(10.0, 49.99), (11.0, 50.01)]:
        for step in range(40):
            positions += [
                (-step * 0.3 * DEGREES_PER_METRE, longitude),
                ((gap_m + step * 0.3) * DEGREES_PER_METRE, longitude),
            ]
    positions_df = create_positions_df(
        spark, [(0, point_id, *position) for point_id, position in enumerate(positions)]
    )

    ids_by_cluster = defaultdict(set)
    for point_id, cluster in collect_sorted_rows(
        cluster_by_radius(positions_df, 50.0), "id", "cluster"
    ):
        ids_by_cluster[cluster].add(point_id)

    assert sorted(ids_by_cluster.values(), key=min) == sorted(
        brute_force.radius_components(dict(enumerate(positions)), 50.0), key=min
    )


def test_density_clusters_match_brute_force_per_owner(spark):
    rng = random.Random(1)
    positions_by_owner = {
        owner: dict(
            enumerate(
                generate_positions(rng, 25, spread_m=420) + [(5.0, 5.0)] * (3 + owner)
            )
        )
        for owner in range(2)
    }
    positions_df = create_positions_df(
        spark,
        [
            (owner, point_id, *position)
            for owner, positions in positions_by_owner.items()
            for point_id, position in positions.items()
        ],
    )
    expected = [
        (owner, *assignment)
        for owner, positions in positions_by_owner.items()
        for assignment in brute_force.dbscan(positions, 150.0, 4).items()
    ]
    assert_rows_equal(
        collect_sorted_rows(
            cluster_by_density(positions_df, 150.0, 4, ["owner"], "id"),
            "owner",
            "id",
            "cluster",
        ),
        expected,
    )


def test_nearest_known_address_matches_brute_force(spark):
    rng = random.Random(2)
    equidistant_points = [
        (20.0, 30.001),
        (20.0, 29.999),
        (21.001, 30.0),
        (20.999, 30.0),
    ]
    known_points = (
        generate_positions(rng, 100, spread_m=15)
        + generate_positions(rng, 15, spread_m=900)
        + equidistant_points
    )
    query_points = (
        generate_positions(rng, 40, spread_m=1_500)
        + generate_positions(rng, 10, spread_m=40)
        + [(20.0, 30.0), (21.0, 30.0)]
    )
    lookup_df = spark.createDataFrame(
        [(*point, "Town", "XA", 1.0) for point in known_points]
        + [(*point, "Unknown", "XA", 1.0) for point in query_points[:20]],
        "latitude double, longitude double, city string, country string, altitude double",
    )
    candidates_df = spark.createDataFrame(
        query_points + known_points[:5], "latitude double, longitude double"
    )

    def find_nearest(query_point):
        distance_mm, nearest_point = min(
            (round(brute_force.haversine_m(query_point, point) * 1000), point)
            for point in known_points
        )
        return nearest_point if distance_mm <= 500_000 else (None, None)

    actual_df = find_nearest_known_address(candidates_df, lookup_df)
    expected = [
        (*query_point, *find_nearest(query_point)) for query_point in query_points
    ]
    assert any(row[-1] is None for row in expected)
    assert set(
        collect_sorted_rows(
            actual_df, "latitude", "longitude", "source_latitude", "source_longitude"
        )
    ) == set(expected)


def test_charging_sites_match_brute_force(spark, small_fleet):
    sessions = run_sql_spec(small_fleet, "charging_sessions").to_pylist()
    session_positions = {
        (row["start_time"], row["vehicle_id"], row["session_id"]): position
        for row in sessions
        if None not in (position := (row["latitude"], row["longitude"]))
        and position != (0, 0)
    }
    expected = []
    for site in brute_force.radius_components(session_positions, 50.0):
        centroid = [
            fmean(axis)
            for axis in zip(*(session_positions[session_key] for session_key in site))
        ]
        site_summary = (
            *min(site)[1:],
            len(site),
            len({vehicle_id for _, vehicle_id, _ in site}),
            *centroid,
        )
        expected += [(*session_key[1:], *site_summary) for session_key in site]
    assert_rows_equal(collect_sorted_rows(charging_sites(spark, small_fleet)), expected)


def test_frequent_places_match_brute_force(spark, small_fleet):
    trips_by_vehicle = defaultdict(dict)
    for row in run_sql_spec(small_fleet, "trips").to_pylist():
        trips_by_vehicle[row["vehicle_id"]][row["trip_id"]] = row

    expected = []
    for vehicle_id, trips in trips_by_vehicle.items():
        end_positions = {
            trip_id: (trip["end_latitude"], trip["end_longitude"])
            for trip_id, trip in trips.items()
        }
        end_positions = {
            trip_id: position
            for trip_id, position in end_positions.items()
            if None not in position and position != (0, 0)
        }
        dwell_minutes_by_trip = {
            n: (trips[n + 1]["start_time"] - trips[n]["end_time"])
            // timedelta(minutes=1)
            for n in trips
            if n + 1 in trips
        }
        visits_by_place = defaultdict(list)
        for trip_id, place_id in sorted(
            brute_force.dbscan(end_positions, 150.0, 3).items()
        ):
            visits_by_place[place_id].append(trip_id)
        dwell_minutes_by_place = {
            place_id: sum(dwell_minutes_by_trip.get(trip_id, 0) for trip_id in visits)
            for place_id, visits in visits_by_place.items()
        }
        home_id = min(
            visits_by_place,
            key=lambda place_id: (-dwell_minutes_by_place[place_id], place_id),
            default=None,
        )
        for place_id, visits in visits_by_place.items():
            centroid = [
                fmean(axis)
                for axis in zip(*(end_positions[trip_id] for trip_id in visits))
            ]
            expected.append(
                (
                    vehicle_id,
                    place_id,
                    len(visits),
                    *centroid,
                    dwell_minutes_by_place[place_id],
                    place_id == home_id,
                )
            )
    assert_rows_equal(
        collect_sorted_rows(frequent_places(spark, small_fleet)), expected
    )


def test_simplified_routes_match_brute_force(spark, small_fleet):
    columns = ["vehicle_id", "trip_id", "point_number", "latitude", "longitude"]
    routes = defaultdict(list)
    for point in collect_sorted_rows(
        run_sql_spec(small_fleet, "trip_route_points"), *columns
    ):
        routes[point[:2]].append(point)
    expected = [
        route[index]
        for route in routes.values()
        for index in brute_force.douglas_peucker([point[3:] for point in route], 0.002)
    ]
    assert_rows_equal(
        collect_sorted_rows(simplify_routes(spark, small_fleet)), expected
    )
