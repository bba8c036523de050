"""Edge case tests for status cards, lists, calendars, filters and costs."""

from datetime import date, datetime, time, timedelta

import pytest

from tests.builders import combine_vehicle_histories, at, charging, create_df, snapshot
from tests.comparison import assert_rows_equal, collect_sorted_rows
from voltrail import Settings
from voltrail.functions.numbers import band_start, round_one_decimal
from voltrail.operators import activity, battery, costs, logs, status
from voltrail.operators.charging import fleet_charging_load
from voltrail.operators.efficiency import TripFilter
from voltrail.operators.sessions import classify_charging
from voltrail.sources.schemas import ELECTRICITY_RATE_SCHEMA, HOME_CHARGER_SCHEMA

TRIP_SCHEMA = (
    "vehicle_id string, trip_id long, start_time timestamp, total_duration_minutes long, "
    "driving_duration_minutes long, distance_km long, kwh_consumed double, "
    "start_country string, end_city string, end_country string"
)
SESSION_SCHEMA = (
    "vehicle_id string, session_id long, start_time timestamp, end_time timestamp, duration_minutes long, "
    "kwh_added double, max_charging_power double, charging_type string, latitude double, longitude double"
)


def trip(trip_id, start, km=10, kwh=2.0, **columns):
    return {
        "vehicle_id": "V",
        "trip_id": trip_id,
        "start_time": at(start),
        "distance_km": km,
        "kwh_consumed": kwh,
        **columns,
    }


def session(start, end=None, kwh=None, **columns):
    return {
        "vehicle_id": "V",
        "start_time": at(start),
        "end_time": at(end or start),
        "kwh_added": kwh,
        **columns,
    }


def test_latest_status_preserves_nulls_and_flags_one_fleet_latest_row(spark):
    latest_rows = [snapshot("09:00")] * 2
    rows = combine_vehicle_histories(
        {
            "b": [snapshot("08:00", soc=50), *latest_rows],
            "B": latest_rows,
            "A": [snapshot("07:00", soc=20)],
        }
    )
    latest_df = status.mark_fleet_latest(status.latest_status(create_df(spark, rows)))
    assert collect_sorted_rows(latest_df, "vehicle_id", "soc", "is_fleet_latest") == [
        ("A", 20, False),
        ("B", None, True),
        ("b", None, False),
    ]


def test_status_cards(spark):
    histories = {
        "1": [
            snapshot(
                "23:55:07.999",
                "ignition_on",
                "A",
                soc=80,
                mileage=1234567,
                external_temperature=-3.25,
            )
        ],
        "2": [snapshot("00:00", None, latitude=48.0)],
        "3": [
            snapshot(
                "00:00",
                " öST-nord2x o'NEIL_",
                soc=0.0005,
                mileage=0,
                external_temperature=-0.04,
            )
        ],
        "4": [
            snapshot("00:00", "", soc=100, mileage=-1000, external_temperature=1000.75)
        ],
    }
    assert collect_sorted_rows(
        status.status_report(create_df(spark, combine_vehicle_histories(histories)))
    ) == [
        (
            "1",
            "80.0%",
            "1,234,567 km",
            "Ignition On",
            "-3.2 °C",
            "2024-03-01 23:55:07 UTC",
            48.0,
            2.0,
        ),
        ("2", "N/A", "N/A", "None", "N/A", "2024-03-01 00:00:00 UTC", None, None),
        (
            "3",
            "0.0005%",
            "0 km",
            " Öst-Nord2X O'Neil ",
            "-0.0 °C",
            "2024-03-01 00:00:00 UTC",
            None,
            None,
        ),
        (
            "4",
            "100.0%",
            "-1,000 km",
            "",
            "1000.8 °C",
            "2024-03-01 00:00:00 UTC",
            None,
            None,
        ),
    ]


def test_display_rounding_and_bands_ignore_floating_point_noise(spark):
    values_df = spark.createDataFrame(
        [(5 / 100 * 77,), (3.75,), (-0.5,), (4.999999999,), (None,)], "value double"
    )
    assert collect_sorted_rows(
        values_df.select(round_one_decimal("value"), band_start("value", 5))
    ) == [
        (None, None),
        (-0.5, -5),
        (3.8, 0),
        (3.8, 0),
        (5.0, 5),
    ]


def test_trailing_windows_exclude_start_and_include_end(spark):
    settings = Settings(as_of=at("2024-03-31T00:00"))
    snapshots_df = create_df(
        spark,
        combine_vehicle_histories(
            {"V": [snapshot("08:00", soc=50)], "idle": [snapshot("08:00", soc=32)]}
        ),
    )
    start_times = [
        "2024-03-01T00:00",
        "2024-03-24T00:00",
        "2024-03-31T00:00",
        "2024-03-31T00:00:00.000001",
    ]
    trips_df = create_df(
        spark,
        [trip(n, start, km=10**n, kwh=11.0) for n, start in enumerate(start_times)],
        TRIP_SCHEMA,
    )
    assert_rows_equal(
        collect_sorted_rows(
            status.trailing_stats(snapshots_df, trips_df, settings),
            "vehicle_id",
            "window_days",
            "distance_km",
            "kwh_per_100km",
        ),
        [
            ("V", 7, 100, 11.0),
            ("V", 30, 110, 20.0),
            ("idle", 7, 0, None),
            ("idle", 30, 0, None),
        ],
    )
    ranges_df = status.estimated_range(
        status.latest_status(snapshots_df), trips_df, settings
    )
    assert_rows_equal(
        collect_sorted_rows(ranges_df, "vehicle_id", "uses_default", "range_km"),
        [("V", False, 192.5), ("idle", True, 154.0)],
    )


def test_trip_history_paginates_newest_first(spark):
    trips_df = create_df(
        spark, [trip(trip_id, f"0{trip_id}:00") for trip_id in range(1, 6)], TRIP_SCHEMA
    )
    columns = ["trip_id", "row_on_page", "page_count", "destination"]
    actual = collect_sorted_rows(
        logs.trip_history_page(trips_df, 1, page_size=2), *columns
    )
    assert actual == [(4, 2, 3, "Unknown"), (5, 1, 3, "Unknown")]
    assert collect_sorted_rows(
        logs.trip_history_page(trips_df, 3, page_size=2), *columns
    ) == [(1, 1, 3, "Unknown")]
    with pytest.raises(ValueError, match="page_size"):
        logs.trip_history_pages(trips_df, page_size=0)


def test_latest_events_break_ties_by_vehicle_id(spark):
    trips_df = create_df(
        spark,
        combine_vehicle_histories(
            {"b": [trip(1, "09:00")], "B": [trip(1, "09:00")], "A": [trip(1, "08:00")]}
        ),
        TRIP_SCHEMA,
    )
    assert collect_sorted_rows(
        logs.get_latest_events(trips_df, limit=2), "recency_rank", "vehicle_id"
    ) == [(1, "B"), (2, "b")]


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        (TripFilter(), [1, 2, 3]),
        (TripFilter(from_date=date(2024, 3, 2)), [3]),
        (TripFilter(to_date=date(2024, 3, 1)), [1, 2]),
        (TripFilter(from_time=time(6), before_time=time(18)), [1]),
        (TripFilter(from_time=time(18), before_time=time(6)), [2, 3]),
        (TripFilter(min_minutes=20, max_minutes=20), [2]),
        (TripFilter(start_countries=["XA", "XB"]), [1]),
        (TripFilter(end_cities=["B"]), [2]),
        (TripFilter(end_cities=[]), []),
    ],
)
def test_each_trip_filter_is_optional(spark, bounds, expected):
    rows = [
        trip(1, "06:00", total_duration_minutes=10, start_country="XA"),
        trip(2, "18:00", total_duration_minutes=20, start_country="xa", end_city="B"),
        trip(3, "2024-03-02T00:00", total_duration_minutes=30),
    ]
    assert collect_sorted_rows(
        create_df(spark, rows, TRIP_SCHEMA).filter(bounds.condition()), "trip_id"
    ) == [(n,) for n in expected]


def test_calendar_intensity_is_normalized_by_daily_max_across_months(spark):
    trip_rows = [
        trip(1, "2024-01-10T08:00", km=100),
        trip(2, "2024-03-03T08:00", km=5),
        trip(3, "2024-03-04T08:00", km=50),
    ]
    calendar_df = activity.activity_calendar(
        create_df(spark, trip_rows, TRIP_SCHEMA),
        create_df(spark, [session("2024-03-03T09:00", kwh=-1.0)], SESSION_SCHEMA),
    )
    cells = {
        (day, metric): values
        for _, day, metric, *values in collect_sorted_rows(calendar_df)
    }
    assert len(cells) == 2 * (31 + 31)
    assert cells[date(2024, 3, 1), "km"] == [0, 4, 0, None]
    assert cells[date(2024, 3, 3), "km"] == [0, 6, 5, 0.2]
    assert cells[date(2024, 3, 4), "km"] == [1, 0, 50, 0.5]
    assert cells[date(2024, 3, 3), "kwh"] == [0, 6, -1, None]


def test_daily_series_have_no_gaps(spark):
    trips_df = create_df(
        spark, [trip(1, "08:00"), trip(2, "2024-03-09T08:00", km=30)], TRIP_SCHEMA
    )
    fleet_daily_df = activity.fleet_daily_activity(
        trips_df, create_df(spark, [], SESSION_SCHEMA)
    )
    assert [
        km
        for _, km in collect_sorted_rows(fleet_daily_df, "activity_date", "distance_km")
    ] == [10, *[0] * 7, 30]
    rolling_rows = collect_sorted_rows(
        activity.rolling_daily_stats(trips_df),
        "activity_date",
        "km_7d",
        "km_30d",
        "efficiency_7d",
    )
    assert_rows_equal(
        [row[1:] for row in rolling_rows[-3:]],
        [(10, 10, 20.0), (0, 10, None), (30, 40, 20 / 3)],
    )


def test_charging_is_fast_only_above_the_threshold(spark):
    sessions_df = create_df(
        spark,
        [
            session("08:00", max_charging_power=kw, charging_type="dc")
            for kw in (None, 22, 22.1)
        ],
        SESSION_SCHEMA,
    )
    actual = collect_sorted_rows(
        classify_charging(sessions_df), "max_charging_power", "speed_class"
    )
    assert actual == [(None, None), (22, "slow"), (22.1, "fast")]


def test_every_session_is_priced_once(spark):
    home_charger = {
        "vehicle_id": "V",
        "latitude": 48.0,
        "longitude": 2.0,
        "radius_m": 112.0,
    }
    chargers = [
        home_charger,
        home_charger,
        {**home_charger, "radius_m": 111.5},
        {**home_charger, "vehicle_id": "v", "radius_m": 1e6},
        {**home_charger, "radius_m": None},
    ]
    sessions = [
        session("08:00", kwh=10.0, latitude=48.001, longitude=2.0),
        session("09:00", kwh=None, latitude=48.0, longitude=2.0),
        session("10:00", kwh=20.0, latitude=48.00101, longitude=2.0),
        session("11:00", kwh=-1.0, latitude=48.0),
    ]
    costs_df = costs.charging_cost(
        create_df(spark, sessions, SESSION_SCHEMA),
        create_df(spark, chargers, HOME_CHARGER_SCHEMA),
        create_df(
            spark,
            [{"location_kind": "home", "price_per_kwh": 0.25}],
            ELECTRICITY_RATE_SCHEMA,
        ),
    )
    actual = collect_sorted_rows(
        costs_df, "location_kind", "session_count", "kwh_added", "cost"
    )
    assert actual == [("home", 2, 10, 2.5), ("road", 2, 19, None)]


def test_adjacent_sessions_do_not_count_as_concurrent(spark):
    sessions = [
        session("07:30", "09:00", 30.0),
        session("08:00", "08:20", None),
        session("08:20", "08:40", -5.0),
    ]
    load_df = fleet_charging_load(create_df(spark, sessions, SESSION_SCHEMA))
    assert_rows_equal(
        collect_sorted_rows(load_df),
        [(at("07:00"), 1, 1, 10.0), (at("08:00"), 3, 2, 20.0)],
    )


def test_phantom_drain_requires_six_idle_hours_and_constant_mileage(spark):
    def build_idle_period(end, *mileages):
        return [
            snapshot("00:00", soc=50, mileage=mileages[0]),
            snapshot(end, soc=49, mileage=mileages[1]),
        ]

    histories = {
        "rested": build_idle_period("06:00", 7, None),
        "too short": build_idle_period("05:59:59", 7, 7),
        "moved": build_idle_period("09:00", 7, 8),
        "no odometer": build_idle_period("09:00", None, None),
        "interrupted": [*build_idle_period("09:00", 7, 7), snapshot("04:00", None)],
    }
    drain_df = battery.phantom_drain(
        create_df(spark, combine_vehicle_histories(histories))
    )
    assert_rows_equal(
        collect_sorted_rows(drain_df, "vehicle_id", "soc_lost_per_day", "kwh_lost"),
        [("rested", 4.0, 0.77)],
    )


def test_capacity_integrates_power_within_one_session_only(spark):
    start = at("23:30")
    previous_session_rows = [
        charging("23:20", 10, charging_power=500),
        snapshot("23:25"),
    ]
    constant_power_rows = [
        charging(
            start + timedelta(minutes=20 * step), 10 + 10 * step, charging_power=21
        )
        for step in range(4)
    ]
    invalid_rows = [charging("23:35", 127, charging_power=900), charging("23:40", 15)]
    estimates_df = battery.estimate_capacities(
        create_df(spark, previous_session_rows + constant_power_rows + invalid_rows)
    )
    assert_rows_equal(
        collect_sorted_rows(
            estimates_df, "session_id", "delivered_kwh", "capacity_kwh"
        ),
        [(2, 21.0, 70.0)],
    )


def test_settings_reject_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        Settings(as_of=datetime(2024, 3, 1))
