"""Test queries on small synthetic datasets against hand-calculated values rather than their reference SQL."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    IGNITION_ON,
    combine_vehicle_histories,
    at,
    charging,
    drive,
    elevation_batch,
    geocoder_response,
    snapshot,
    write_tables,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from voltrail.plans.catalog import discover_queries

QUERIES = discover_queries()
APRIL = date(2024, 4, 1)
KM_PER_TENTH_OF_A_DEGREE = 11.11949266445587


def day(time_of_day):
    return at(f"2024-04-12T{time_of_day}")


def build_location(latitude, altitude, city=None):
    return {"latitude": latitude, "longitude": 2.0, "altitude": altitude, "city": city}


# The vehicle loses 2 SoC points overnight, drives 30 km, loses 1 point, charges from 49% to 69%, and drives 20 km.
STOP = {"mileage": 1_030, **build_location(48.1, 300.0, "Stop")}
ONE_DAY = [
    snapshot(day("00:00"), soc=62, mileage=998),
    snapshot(day("07:55"), soc=60, mileage=998, **build_location(48.0, 100.0, "Home")),
    snapshot(day("08:00"), IGNITION_ON, soc=60, mileage=1_000, is_online="online"),
    snapshot(day("08:30"), IGNITION_ON, soc=50, mileage=1_030),
    snapshot(day("08:35"), soc=50, **STOP),
    charging(day("08:40"), 49, charging_power=48.25, charging_type="dc", **STOP),
    charging(day("09:00"), 69, charging_power=30.0, charging_type="dc", **STOP),
    snapshot(day("09:10"), IGNITION_ON, soc=69, mileage=1_030, is_charging="off"),
    snapshot(day("09:30"), IGNITION_ON, soc=64, mileage=1_050),
    snapshot(day("09:35"), mileage=1_053, **build_location(48.2, 250.0, "Work")),
]


@pytest.fixture(scope="module")
def one_day(spark, tmp_path_factory):
    rates = [{"location_kind": "road", "price_per_kwh": 0.5}]
    return write_tables(
        tmp_path_factory.mktemp("day"),
        vehicle_status=ONE_DAY + ONE_DAY[-1:],
        electricity_rates=rates,
    )


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "charging_log": [
            ("V", 1, "2024-04-12 08:40", "Stop, XX", 20, 49, 69, 15.4, 48.2, "dc")
        ],
        "trip_charging_stops": [
            ("V", 1, 1, day("08:40"), 20, "Stop, XX", "dc", 48.25, 49, 69, 15.4, 30, 20)
        ],
        # Driving 50 km used 15 SoC points, so the remaining 64 points give a range of 213 km.
        "landing_page": [
            (
                "V",
                day("09:35"),
                64,
                64 / 15 * 50,
                "online",
                "off",
                day("09:35"),
                48.2,
                2,
                "Work",
                50,
                11.55,
                50,
                11.55,
            )
        ],
        "recalibration_loss": [("V", day("08:40"), day("08:35"), 50, 49, 1, 0.77)],
        "battery_balance": [
            ("V", APRIL, "standing", 1, 0, 1.54),
            ("V", APRIL, "driving", 4, 0, 11.55),
            ("V", APRIL, "charging", 3, 15.4, 0.77),
        ],
        "monthly_vehicle_statement": [
            ("V", APRIL, 1, 50, 11.55, 1, 15.4, 0, 7.7, 15.4, 1.54, 0.77)
        ],
        "route_climb": [("V", 1, 2 * KM_PER_TENTH_OF_A_DEGREE, 200, 50, 100, 300)],
        "odometer_reconciliation": [("V", 998, 1_053, 55, 50, 5, 50 / 55)],
        "origin_destination_flows": [
            ("Home", "XX", "Work", "XX", 1, 1, 50, 90, 23.1, 1)
        ],
    }.items(),
)
def test_single_day_reports_match_expected_rows(spark, one_day, name, expected):
    assert_rows_equal(collect_sorted_rows(QUERIES[name](spark, one_day)), expected)


def test_snapshots_are_labelled_with_segment_trip_and_session(spark, one_day):
    parked = (False, None, None, False, None)
    assert [
        row[2:]
        for row in collect_sorted_rows(QUERIES["label_snapshots"](spark, one_day))
    ] == [
        *(parked, parked, (True, 1, 1, False, None), (False, 1, 1, False, None)),
        *(parked, (False, None, None, True, 1), (False, None, None, False, 1)),
        *((True, 2, 1, False, None), (False, 2, 1, False, None), parked),
    ]


def test_gps_fixes_are_forward_and_backward_filled(spark, one_day):
    actual = collect_sorted_rows(
        QUERIES["carry_location_fixes"](spark, one_day),
        "ingestion_timestamp",
        "last_city",
        "next_city",
    )
    assert [row[1:] for row in actual] == [
        *((None, "Home"), ("Home", "Home")),
        *[("Home", "Stop")] * 2,
        *[("Stop", "Stop")] * 3,
        *[("Stop", "Work")] * 2,
        *[("Work", "Work")] * 2,
    ]


def test_charging_log_keeps_latest_100_sessions_per_vehicle(result_of):
    def build_session(hour):
        start, end, unplugged_at = (
            at("00:00") + timedelta(hours=hour, minutes=minutes)
            for minutes in (0, 10, 20)
        )
        return [charging(start), charging(end), snapshot(unplugged_at)]

    fleet = {
        "busy": [row for hour in range(101) for row in build_session(hour)],
        "quiet": build_session(0),
    }
    session_keys = [
        row[:2]
        for row in result_of(
            "charging_log", vehicle_status=combine_vehicle_histories(fleet)
        )
    ]
    assert session_keys == [
        *(("busy", session_id) for session_id in range(2, 102)),
        ("quiet", 1),
    ]


def test_quality_issues_are_counted_once_per_distinct_snapshot(result_of):
    rows = [
        *[snapshot("01:00", None, soc=127, mileage=100, latitude=1.0)] * 3,
        snapshot("02:00", "North", address_state="North", latitude=0.0, longitude=0.0),
        snapshot("03:00", soc=0, mileage=99, latitude=91.0, longitude=0.0),
    ]
    assert result_of("audit_status_quality", vehicle_status=rows) == [
        ("V", 3, 2, 1, 1, 1, 1, 1, 2, 1)
    ]


def test_temperature_sensitivity_fits_linear_consumption_trend(result_of):
    def build_trip_snapshots(count):
        trip_specs = [
            (f"2024-03-0{step + 1}", (80, 50 + step), 2 * step) for step in range(count)
        ]
        drives = (
            drive(
                f"{trip_date}T08:00",
                f"{trip_date}T09:00",
                100,
                socs,
                external_temperature=temp_c,
            )
            for trip_date, socs, temp_c in trip_specs
        )
        return [row for drive_rows in drives for row in drive_rows]

    actual = result_of(
        "temperature_sensitivity",
        vehicle_status=combine_vehicle_histories(
            {"V": build_trip_snapshots(8), "too few": build_trip_snapshots(7)}
        ),
    )
    assert_rows_equal(actual, [("V", 8, 23.1, -0.385, 100 / 30 * 100, 100 / 20 * 100)])


def test_efficiency_per_band_is_distance_weighted(result_of):
    short_drive = drive("08:00", "08:10", 10, (50, 46), external_temperature=-0.5)
    long_drive = drive("08:00", "08:30", 30, (50, 44), external_temperature=-5.0)
    assert_rows_equal(
        result_of(
            "efficiency_by_conditions",
            vehicle_status=combine_vehicle_histories(
                {"a": short_drive, "b": long_drive}
            ),
        ),
        [
            ("temperature", -5, 2, 2, 40, 19.25, 23.1),
            ("speed", 60, 2, 2, 40, 19.25, 23.1),
        ],
    )


def test_charging_curve_weights_vehicles_equally_regardless_of_poll_count(result_of):
    def build_charging_snapshots(*powers):
        return [
            charging(f"0{hour}:00", 100, charging_power=kw, charging_type="dc")
            for hour, kw in enumerate(powers)
        ]

    fleet = {
        "a": build_charging_snapshots(10, 10, 10, 30),
        "b": build_charging_snapshots(20),
        "c": build_charging_snapshots(55),
    }
    assert result_of(
        "charging_curve", vehicle_status=combine_vehicle_histories(fleet)
    ) == [("dc", 95, 6, 3, 30, 20, 55)]


def test_hot_coordinates_include_only_heavy_hitters(result_of):
    latitudes = (
        [1.000001] * 3 + [0.999999] * 2 + [2 + step / 100 for step in range(1_995)]
    )
    rows = [
        snapshot("08:00", vehicle_id=str(latitude), latitude=latitude, longitude=2.0)
        for latitude in latitudes
    ]
    assert result_of("approx_hot_coordinates", vehicle_status=rows) == [(1.0, 2.0, 5)]


def test_each_requested_coordinate_has_one_outcome(result_of):
    coordinates = [(1.0, 1.0), (2.0, 2.0)]
    batches = [
        elevation_batch(1, coordinates, [5]),
        elevation_batch(2, coordinates, None, None),
    ]
    responses = [
        geocoder_response(1, {"road": "A"}),
        geocoder_response(2, {"road": "A"}, status_code=429),
    ]
    assert result_of(
        "lookup_service_report", elevation_batches=batches, geocoder_responses=responses
    ) == [
        ("elevation", date(2024, 3, 1), 4, 2, 0, 1, 1),
        ("geocoder", date(2024, 3, 1), 2, 0, 1, 1, 0),
    ]
