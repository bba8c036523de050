"""Test driving segments, trips and charging sessions against hand-calculated results."""

from datetime import date

import pytest

from tests.builders import (
    IGNITION_ON,
    combine_vehicle_histories,
    at,
    charging,
    drive,
    create_df,
    snapshot,
)
from tests.comparison import assert_rows_equal, assert_tables_equal, collect_sorted_rows
from voltrail import Settings, charging_sessions, driving_segments, trips
from voltrail.operators import activity, efficiency, logs, routes, timelines
from voltrail.operators.events import trip_charges
from voltrail.operators.trips import CHARGING_COLUMNS, trips_without_charging
from voltrail.sources.workspace import materialize

# Drive from A to B, fast charge, continue to C, and return to A after a long stop.
ORDINARY_DAY = [
    snapshot(
        time,
        state,
        place,
        mileage=mileage,
        soc=soc,
        external_temperature=temperature,
        **charging_fields,
    )
    for time, state, place, mileage, soc, temperature, charging_fields in [
        ("08:00", "parked", "A", 1000, 80, 10, {}),
        ("08:05", IGNITION_ON, None, 1000, 80, 10, {}),
        ("08:20", IGNITION_ON, None, 1020, 75, 11, {}),
        ("08:35", IGNITION_ON, None, 1040, 70, 12, {}),
        (
            "08:40",
            "parked",
            "B",
            1040,
            70,
            12,
            {"is_charging": "charging", "charging_power": 50, "charging_type": "dc"},
        ),
        (
            "09:00",
            "parked",
            "B",
            1040,
            90,
            12,
            {"is_charging": "charging", "charging_power": 100},
        ),
        ("09:10", IGNITION_ON, None, 1040, 90, 14, {}),
        ("09:20", IGNITION_ON, None, 1050, 88, 16, {}),
        ("09:25", "parked", "C", 1050, 88, 16, {}),
        ("11:21", IGNITION_ON, None, 1050, 87, 18, {}),
        ("11:31", IGNITION_ON, None, 1055, 86, 18, {}),
        ("11:36", "parked", "A", 1055, 86, 18, {}),
    ]
]


def build_state_snapshots(*states):
    return [
        snapshot(f"08:{5 * step:02}", state, mileage=1000 + step)
        for step, state in enumerate(states)
    ]


CASES = {
    "ordinary day": ORDINARY_DAY,
    "starts driving": build_state_snapshots(IGNITION_ON, IGNITION_ON),
    "unknown state between drives": build_state_snapshots(
        IGNITION_ON, IGNITION_ON, "parked", None, IGNITION_ON, IGNITION_ON
    ),
    "unknown state first": build_state_snapshots(None, IGNITION_ON, IGNITION_ON),
    "glitch first": build_state_snapshots(
        IGNITION_ON, "parked", IGNITION_ON, IGNITION_ON
    ),
    "lookalike states": build_state_snapshots(
        "IGNITION_ON", "IGNITION_ON", "ignition_on ", "ignition_on "
    ),
    "outage while driving": [
        snapshot("08:00", IGNITION_ON, mileage=1),
        snapshot("2024-03-04T08:00", IGNITION_ON, mileage=11),
    ],
    "stop of 120:59": drive("08:00", "08:10") + drive("10:10:59", "10:20"),
    "stop of 121:00": drive("08:00", "08:10") + drive("10:11:00", "10:20"),
    "drop of 4": drive("08:00", "08:10", socs=(50, 46)),
    "drop of 3.5": drive("08:00", "08:10", socs=(50, 46.5)),
    "rise while driving": drive("08:00", "08:10", socs=(50, 51)),
    "unknown drop": drive("08:00", "08:10", socs=(None, 40)),
    "distant fixes": [
        snapshot("2024-02-01T07:00", place="A"),
        *drive("08:00", "08:10"),
        *drive("08:20", "08:30"),
        snapshot("2024-04-01T07:00", place="B"),
    ],
    "repeated reading": [
        *[snapshot("08:00", IGNITION_ON, mileage=1, external_temperature=10)] * 3,
        snapshot("08:10", IGNITION_ON, mileage=9, external_temperature=20),
    ],
    "charge at arrival": [
        snapshot("08:00", IGNITION_ON, mileage=1),
        charging("08:10", state=IGNITION_ON, mileage=9),
        charging("09:10"),
    ],
    "charge after arrival": [
        *drive("08:00", "08:10")[:2],
        charging("08:10:01"),
        charging("09:10"),
    ],
    "charge before departure": [
        charging("07:00"),
        charging("08:00", state=IGNITION_ON, mileage=1),
        snapshot("08:10", IGNITION_ON, mileage=9),
    ],
    "charge at departure": [
        charging("08:00", state=IGNITION_ON, mileage=1),
        charging("08:10", state=IGNITION_ON, mileage=9),
    ],
    "interrupted charge": [
        charging("08:00"),
        charging("08:05"),
        snapshot("08:10"),
        charging("08:15"),
        charging("08:20"),
    ],
    "blips": [
        *(charging("08:00"), snapshot("08:05")),
        *(charging("08:10:30"), charging("08:12:29"), snapshot("08:15")),
        *(charging("08:20"), charging("08:22")),
    ],
    "located late": [
        charging("08:00"),
        charging("08:05", 50, place="B"),
        charging("08:10", 60, place="C"),
    ],
    "pauses of 5:00 and 5:30": drive("08:00", "08:10")
    + drive("08:15", "08:20")
    + drive("08:25:30", "08:30"),
    "fixes at the pad": [
        snapshot("07:29:59", place="A"),
        snapshot("07:30", place="B"),
        *drive("08:00", "08:10"),
    ],
    "over midnight": drive("23:50", "2024-03-02T00:20")
    + drive("2024-03-02T00:40", "2024-03-02T00:50"),
    "no start altitude": [*drive("08:00:00", "08:00:30"), snapshot("08:20", place="C")],
}


@pytest.fixture(scope="module")
def status(spark):
    return create_df(spark, combine_vehicle_histories(CASES))


@pytest.fixture(scope="module")
def segments(status):
    return materialize(driving_segments(status))


@pytest.fixture(scope="module")
def sessions(status):
    return materialize(charging_sessions(status))


@pytest.fixture(scope="module")
def all_trips(status):
    return materialize(trips(status))


@pytest.fixture(scope="module")
def traced(status, all_trips):
    return materialize(routes.build_route_points(status, all_trips))


def collect_case_rows(df, case_name, *columns):
    return collect_sorted_rows(df.filter(df.vehicle_id == case_name), *columns)


def test_ordinary_day_segments(segments):
    columns = [
        "segment_id",
        "trip_id",
        "duration_minutes",
        "distance_km",
        "avg_external_temp",
        "start_city",
        "end_city",
    ]
    assert_rows_equal(
        collect_case_rows(segments, "ordinary day", *columns, "kwh_consumed"),
        [
            (1, 1, 30, 40, 11, "A", "B", 7.7),
            (2, 1, 10, 10, 15, "B", "C", 1.848),
            (3, 2, 10, 5, 18, "C", "A", 0.8),
        ],
    )


def test_ordinary_day_trips(all_trips):
    duration_columns = [
        f"{category}_duration_minutes"
        for category in ("total", "driving", "charging", "parked")
    ]
    metric_columns = [
        "distance_km",
        "kwh_consumed",
        "is_consumption_estimated",
        "avg_external_temp",
        "segment_count",
    ]
    assert_rows_equal(
        collect_case_rows(
            all_trips, "ordinary day", "trip_id", *duration_columns, *metric_columns
        ),
        [
            (1, 75, 40, 20, 15, 50, 9.24, False, 13, 2),
            (2, 10, 10, 0, 0, 5, 0.8, True, 18, 1),
        ],
    )
    expected_session = (
        1,
        at("08:40"),
        at("09:00"),
        20,
        70,
        90,
        15.4,
        100,
        "dc",
        "B",
        "FR",
    )
    assert_rows_equal(
        collect_case_rows(all_trips, "ordinary day", "trip_id", "charge_sessions"),
        [(1, (expected_session,)), (2, None)],
    )


def test_ordinary_day_reports(all_trips, traced):
    assert_rows_equal(
        collect_case_rows(logs.trip_log(all_trips), "ordinary day"),
        [
            (
                "ordinary day",
                1,
                "2024-03-01",
                "08:05",
                "09:20",
                "A, FR",
                "C, FR",
                50,
                75,
                9.2,
                18.5,
                False,
            ),
            (
                "ordinary day",
                2,
                "2024-03-01",
                "11:21",
                "11:31",
                "C, FR",
                "A, FR",
                5,
                10,
                0.8,
                16.0,
                True,
            ),
        ],
    )
    assert_rows_equal(
        collect_case_rows(
            efficiency.efficiency_features(all_trips),
            "ordinary day",
            "efficiency",
            "avg_speed",
            "elevation_change",
        ),
        [(18.48, 75, 20), (16, 30, -20)],
    )
    timeline = timelines.trip_timeline(all_trips.filter("trip_id = 1"))
    assert collect_case_rows(
        timeline,
        "ordinary day",
        "event_number",
        "event_type",
        "parked_minutes_after",
        "is_last",
    ) == [
        (1, "segment", None, False),
        (2, "charge", 10, False),
        (3, "segment", None, True),
    ]
    route = routes.route_maps(traced.filter("trip_id = 1"))
    assert_rows_equal(
        collect_case_rows(
            route, "ordinary day", "point_count", "center_latitude", "center_longitude"
        ),
        [(4, 48.25, 2.25)],
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("starts driving", [(1, 1, 5)]),
        ("unknown state between drives", [(1, 1, 25)]),
        ("unknown state first", [(0, 1, 5)]),
        ("glitch first", [(2, 1, 5)]),
        ("lookalike states", []),
        ("outage while driving", [(1, 1, 3 * 24 * 60)]),
        ("stop of 120:59", [(1, 1, 10), (2, 1, 9)]),
        ("stop of 121:00", [(1, 1, 10), (2, 2, 9)]),
    ],
)
def test_segment_and_trip_id_assignment(segments, name, expected):
    assert (
        collect_case_rows(segments, name, "segment_id", "trip_id", "duration_minutes")
        == expected
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("drop of 4", (3.08, False)),
        ("drop of 3.5", (1.6, True)),
        ("rise while driving", (1.6, True)),
        ("unknown drop", (1.6, None)),
    ],
)
def test_consumption_is_measured_only_when_soc_drop_meets_threshold(
    all_trips, name, expected
):
    assert_rows_equal(
        collect_case_rows(all_trips, name, "kwh_consumed", "is_consumption_estimated"),
        [expected],
    )


def test_gps_fixes_never_expire_but_do_not_propagate_across_segments(segments):
    assert collect_case_rows(
        segments, "distant fixes", "segment_id", "start_city", "end_city"
    ) == [(1, "A", None), (2, None, "B")]


def test_average_temperature_includes_duplicate_rows(segments):
    assert collect_case_rows(
        segments, "repeated reading", "segment_id", "avg_external_temp"
    ) == [(1, 12.5)]


@pytest.mark.parametrize(
    ("name", "charging_minutes"),
    [
        ("charge at arrival", 60),
        ("charge after arrival", 0),
        ("charge before departure", 0),
        ("charge at departure", 10),
    ],
)
def test_session_is_fully_attributed_to_trip_containing_its_start(
    all_trips, name, charging_minutes
):
    assert collect_case_rows(
        all_trips, name, "charging_duration_minutes", "parked_duration_minutes"
    ) == [(charging_minutes, 0)]


def test_sessions_ending_after_trip_are_flagged(all_trips):
    assert collect_sorted_rows(
        trip_charges(all_trips), "vehicle_id", "charge_number", "outlasts_trip"
    ) == [
        ("charge at arrival", 1, True),
        ("charge at departure", 1, False),
        ("ordinary day", 1, False),
    ]


def test_unknown_charging_state_ends_session(sessions):
    assert collect_case_rows(
        sessions, "interrupted charge", "session_id", "duration_minutes"
    ) == [(1, 5), (2, 5)]


def test_short_sessions_are_dropped_and_leave_id_gaps(sessions):
    assert collect_case_rows(sessions, "blips", "session_id", "duration_minutes") == [
        (3, 2)
    ]


def test_session_keeps_first_row_nulls_but_uses_first_non_null_city(sessions):
    assert collect_case_rows(
        sessions, "located late", "latitude", "start_soc", "kwh_added", "city"
    ) == [(None, None, None, "B")]


def test_timelines_show_only_gaps_above_five_minutes(all_trips):
    timeline = timelines.trip_timeline(all_trips)
    actual = collect_case_rows(
        timeline, "pauses of 5:00 and 5:30", "event_number", "parked_minutes_after"
    )
    assert actual == [(1, None), (2, 5), (3, None)]
    assert collect_case_rows(
        timeline, "charge at departure", "event_number", "event_type"
    ) == [(1, "segment"), (2, "charge")]


def test_trip_is_fully_attributed_to_start_date(all_trips, sessions):
    start_date = date(2024, 3, 1)
    actual = collect_case_rows(
        activity.daily_distance(all_trips),
        "over midnight",
        "activity_date",
        "distance_km",
    )
    assert actual == [(start_date, 20)]
    actual = collect_case_rows(
        timelines.day_timeline(all_trips, sessions), "over midnight", "activity_date"
    )
    assert actual == [(start_date,)] * 2


def test_routes_include_time_padding_and_fall_back_to_straight_line(traced):
    points = materialize(routes.route_points(traced))
    columns = ["point_number", "point_time", "latitude", "is_fallback"]
    assert collect_case_rows(points, "fixes at the pad", *columns) == [
        (1, at("07:30"), 48.3, False)
    ]
    assert collect_case_rows(points, "distant fixes", *columns) == [
        (1, None, 48.0, True),
        (2, None, 48.3, True),
    ]
    assert collect_case_rows(points, "drop of 4", *columns) == []


def test_missing_values_show_as_zero_in_details_and_as_null_in_features(all_trips):
    actual = collect_case_rows(
        logs.segment_details(all_trips),
        "no start altitude",
        "elevation_change_m",
        "avg_speed_kmh",
        "origin",
    )
    assert actual == [(120, 0, "Unknown, XX")]
    features = efficiency.efficiency_features(all_trips)
    assert collect_case_rows(
        features, "no start altitude", "elevation_change", "avg_speed"
    ) == [(None, None)]


def test_trip_detail_filters_by_vehicle_and_trip_id(all_trips):
    detail_df = logs.trip_detail(all_trips, "ordinary day", 1)
    actual = collect_sorted_rows(
        detail_df, "date_text", "driving_minutes", "charging_minutes", "parked_minutes"
    )
    assert actual == [("Mar 01, 2024", 40, 20, 15)]


def test_trips_without_charging_preserves_other_columns(status, all_trips):
    assert_tables_equal(
        trips_without_charging(status), all_trips.drop(*CHARGING_COLUMNS)
    )


def test_trips_respect_custom_settings(spark):
    settings = Settings(
        battery_kwh=50,
        trip_gap_minutes=30,
        min_soc_drop=2,
        min_charge_minutes=20,
        min_segment_km=5,
    )
    trips_df = trips(create_df(spark, ORDINARY_DAY), settings)
    assert_rows_equal(
        collect_sorted_rows(trips_df, "trip_id", "kwh_consumed", "charge_sessions"),
        [(1, 5.0, None), (2, 1.0, None)],
    )
