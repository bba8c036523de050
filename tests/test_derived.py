"""Tests that incremental updates of derived tables match batch results and touch only affected partitions."""

import random
from datetime import timedelta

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
from tests.comparison import assert_tables_equal, collect_sorted_rows
from voltrail import charging_sessions, trips
from voltrail.jobs.derived import (
    DerivedTables,
    get_checkpoint_dates,
    sessions_derivation,
    trips_derivation,
)
from voltrail.settings import DEFAULTS
from voltrail.sources.versioned import VersionedTable


@pytest.fixture
def add(spark):
    """Provide a function that applies new snapshots to derived tables and returns the rewritten partitions."""
    stored_rows = []

    def get_partition_date(row):
        return row["ingestion_timestamp"].date().isoformat()

    def update_tables(tables, new_rows):
        stored_rows.extend(new_rows)
        days = set(map(get_partition_date, new_rows))
        return tables.update(
            create_df(
                spark, [row for row in stored_rows if get_partition_date(row) in days]
            ),
            days,
        )

    return update_tables


def build_drive_and_charge(day):
    """Build snapshots for a trip followed by a charging session on the given day."""
    charging_rows = [
        charging(f"{day}T09:00"),
        charging(f"{day}T10:00"),
        snapshot(f"{day}T11:00"),
    ]
    return [*drive(f"{day}T08:00", f"{day}T08:30"), *charging_rows]


def generate_sparse_history(rng):
    """Generate snapshots with sparse GPS fixes, null states and multi-day charging so that trips span checkpoints."""
    timestamp = at("2024-01-20T00:00")
    mileage = 0
    charging_status = None
    rows = []
    while timestamp < at("2024-03-20T00:00"):
        timestamp += timedelta(minutes=rng.choice([10, 10, 30, 60, 200, 1_500, 12_000]))
        mileage += rng.choice([0, 5])
        charging_status = (
            rng.choice(["charging", None]) if rng.random() < 0.3 else charging_status
        )
        state = rng.choice(
            [IGNITION_ON, IGNITION_ON, IGNITION_ON, "parked", "parked", None]
        )
        place = rng.choice([*"ABC", *[None] * 20])
        rows.append(
            snapshot(
                timestamp,
                state,
                place,
                mileage=mileage,
                soc=rng.randrange(100),
                is_charging=charging_status,
            )
        )
    return rows


def test_incremental_trips_and_sessions_match_batch_result(spark, tmp_path, add):
    rng = random.Random(1)
    rows = combine_vehicle_histories(
        {str(i): generate_sparse_history(rng) for i in range(150)}
    )
    batch_cutoffs = [at(f"2024-{day}T12:00") for day in ("02-10", "03-03", "03-12")]
    batches = [[], [], [], [], []]
    for row in rows:
        is_late = row["vehicle_id"].endswith("0") and rng.random() < 0.1
        batches[
            sum(row["ingestion_timestamp"] > cutoff for cutoff in batch_cutoffs)
            + is_late
        ].append(row)

    tables = DerivedTables(
        spark, trips_derivation(f"{tmp_path}/trips", f"{tmp_path}/sessions", DEFAULTS)
    )
    for batch in batches:
        add(tables, batch)

    for table, operator in zip(tables.results, (trips, charging_sessions)):
        assert_tables_equal(table.read(), operator(create_df(spark, rows)))


def test_on_time_fleet_poll_does_not_read_closed_partitions(
    spark, tmp_path, add, monkeypatch
):
    days = [
        "2024-01-05",
        "2024-01-06",
        "2024-02-05",
        "2024-03-18",
        "2024-03-19",
        "2024-03-20",
    ]
    fleet = {
        "commuter": [row for day in days for row in build_drive_and_charge(day)],
        "laid up": build_drive_and_charge(days[0]) + build_drive_and_charge(days[1]),
    }
    tables = DerivedTables(spark, trips_derivation(f"{tmp_path}/trips", None, DEFAULTS))
    add(tables, combine_vehicle_histories(fleet))

    partitions_read = set()
    original_read = VersionedTable.read
    with monkeypatch.context() as patch:
        patch.setattr(
            VersionedTable,
            "read",
            lambda table, names: partitions_read.update(names)
            or original_read(table, names),
        )
        add(
            tables,
            combine_vehicle_histories(
                dict.fromkeys(fleet, [snapshot("2024-03-20T12:00", place="B")])
            ),
        )

    assert min(partitions_read) == "2024-03-19"
    trips_to_b_df = tables.results[0].read().filter("end_city = 'B'")
    assert collect_sorted_rows(trips_to_b_df, "vehicle_id", "trip_id") == [
        ("commuter", 6),
        ("laid up", 2),
    ]


def test_late_row_rewrites_only_partitions_with_changed_sessions(spark, tmp_path, add):
    history = [
        row
        for day in range(1, 29)
        for row in build_drive_and_charge(f"2024-03-{day:02}")
    ]
    tables = DerivedTables(spark, sessions_derivation(str(tmp_path), DEFAULTS))
    add(tables, combine_vehicle_histories(dict.fromkeys("abc", history)))
    (sessions,) = tables.results

    assert add(tables, [snapshot("2024-03-07T12:00", vehicle_id="new")]) == [[]]
    assert add(tables, [charging("2024-03-07T10:30", vehicle_id="a")]) == [
        ["2024-03-08"]
    ]

    assert spark.read.parquet(*sessions.superseded_folders()).count() == 3
    assert collect_sorted_rows(sessions.read().groupBy("duration_minutes").count()) == [
        (60, 83),
        (90, 1),
    ]


def test_checkpoint_dates_look_back_one_day_week_and_month():
    days = [
        (at("2024-01-01T00:00") + timedelta(days=offset)).date().isoformat()
        for offset in range(80)
    ]
    assert get_checkpoint_dates(days) == {"2024-03-19", "2024-03-11", "2024-02-01"}
    assert get_checkpoint_dates([*days, "2099-01-01"]) == {
        "2024-03-20",
        "2024-03-18",
        "2024-03-01",
    }
    assert get_checkpoint_dates(days[:1]) == get_checkpoint_dates([]) == set()
