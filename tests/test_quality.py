"""Tests for sensor reading repair and the home charger audit, using synthetic data errors."""

import pytest

from tests.builders import (
    IGNITION_ON,
    combine_vehicle_histories,
    charging,
    create_df,
    snapshot,
)
from tests.comparison import collect_sorted_rows
from voltrail import charging_sessions, trips
from voltrail.operators.homes import audit_home_chargers
from voltrail.operators.quality import repair_readings
from voltrail.sources.schemas import HOME_CHARGER_SCHEMA


def test_repair_corrects_trips_with_invalid_mileage_or_state(spark):
    def build_hourly_snapshots(*readings):
        return [
            snapshot(f"{hour:02}:00", state, mileage=km)
            for hour, (state, km) in enumerate(readings)
        ]

    histories = {
        "reads zero": build_hourly_snapshots(
            (IGNITION_ON, 500), (IGNITION_ON, 0), (IGNITION_ON, 510)
        ),
        "spikes": build_hourly_snapshots(
            (IGNITION_ON, 500), (IGNITION_ON, 9_000), (IGNITION_ON, 510)
        ),
        "misspelt": build_hourly_snapshots(
            (IGNITION_ON, 500), (" IGNITION_ON", 505), (IGNITION_ON, 510)
        ),
        "overwritten": build_hourly_snapshots(
            (IGNITION_ON, 500), ("North", 505), (IGNITION_ON, 510)
        ),
        "joined": build_hourly_snapshots(
            (IGNITION_ON, 500),
            (IGNITION_ON, 510),
            ("parked", 510),
            (None, 510),
            (IGNITION_ON, 510),
            (IGNITION_ON, 520),
        ),
        "new odometer": build_hourly_snapshots(
            ("parked", 9_000), (IGNITION_ON, 5), (IGNITION_ON, 15)
        ),
    }
    trips_df = trips(
        repair_readings(create_df(spark, combine_vehicle_histories(histories)))
    )
    assert collect_sorted_rows(trips_df, "vehicle_id", "distance_km") == sorted(
        (vehicle_id, 10) for vehicle_id in [*histories, "joined"]
    )


@pytest.mark.parametrize("parked_mileage", [530, None])
def test_overwritten_parked_state_does_not_merge_trips(spark, parked_mileage):
    morning_rows = [
        snapshot("08:00", IGNITION_ON, mileage=500),
        snapshot("08:30", IGNITION_ON, mileage=528),
    ]
    parked_rows = [
        snapshot(f"{hour:02}:00", "North", "A", mileage=parked_mileage)
        for hour in range(9, 18)
    ]
    evening_rows = [
        snapshot("18:00", IGNITION_ON, mileage=532),
        snapshot("18:30", IGNITION_ON, mileage=560),
    ]
    trips_df = trips(
        repair_readings(create_df(spark, morning_rows + parked_rows + evening_rows))
    )
    assert collect_sorted_rows(trips_df, "trip_id", "driving_duration_minutes") == [
        (1, 30),
        (2, 30),
    ]


def test_repair_infers_driving_from_position_change_when_odometer_lags(spark):
    rows = [
        snapshot("08:00", IGNITION_ON, "A"),
        snapshot("08:30", "North", "B"),
        snapshot("09:00", IGNITION_ON, "C"),
    ]
    rows = [{**row, "mileage": km} for row, km in zip(rows, (500, 500, 560))]
    assert collect_sorted_rows(
        trips(repair_readings(create_df(spark, rows))), "driving_duration_minutes"
    ) == [(60,)]


def test_home_charger_audit_classifies_each_error_type(spark):
    home_charger = {"latitude": 48.0, "longitude": 2.0, "radius_m": 50.0}
    chargers_by_verdict = {
        "in_use": [home_charger, home_charger, {**home_charger, "radius_m": None}],
        "wrong_case": [home_charger],
        "unknown_vehicle": [home_charger],
        "incomplete": [{**home_charger, "latitude": None}],
        "swapped_coordinates": [{**home_charger, "latitude": 2.0, "longitude": 48.0}],
        "unused": [{**home_charger, "latitude": 49.0}],
    }
    vehicle_ids = [
        "in_use",
        "WRONG_CASE",
        "incomplete",
        "swapped_coordinates",
        "unused",
        "no charger",
    ]
    status_df = create_df(
        spark,
        combine_vehicle_histories(
            {
                vehicle_id: [charging("08:00", place="A"), charging("09:00")]
                for vehicle_id in vehicle_ids
            }
        ),
    )
    chargers_df = create_df(
        spark, combine_vehicle_histories(chargers_by_verdict), HOME_CHARGER_SCHEMA
    )

    audit_rows = collect_sorted_rows(
        audit_home_chargers(chargers_df, charging_sessions(status_df), status_df)
    )

    assert {row[0]: row[-1] for row in audit_rows} == {
        verdict: verdict for verdict in chargers_by_verdict
    }
    assert audit_rows[0] == ("in_use", 2, 1, 1, "in_use")
