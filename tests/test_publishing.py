"""Tests for the polls-to-trips pipeline, incremental trip updates, and the SQL views."""

import shutil
from datetime import date

import pytest

from tests.builders import (
    IGNITION_ON,
    combine_vehicle_histories,
    at,
    charging,
    deliveries,
    drive,
    create_df,
    poll,
    snapshot,
    vehicle,
)
from tests.comparison import collect_sorted_rows
from voltrail import Settings
from voltrail.jobs import ingest, publish, views
from voltrail.jobs.dashboard import Dashboard, publish_dashboard
from voltrail.sources.landing import read_quarantine
from voltrail.sources.schemas import DELIVERY_SCHEMA
from voltrail.sources.snapshots import append_snapshots, read_snapshots
from voltrail.sources.versioned import VersionedTable, read_latest_version

NEXT_DAY_SETTINGS = Settings(as_of=at("2024-03-02T02:00"))
LOOKUP_SCHEMA = (
    "latitude double, longitude double, altitude double, city string, country string, address_state string, "
    "postcode string, road string"
)


def create_deliveries_df(spark, *records):
    payloads = [
        poll(record, polled_at=at(time).isoformat()) for time, record in records
    ]
    return create_df(spark, deliveries(payloads), DELIVERY_SCHEMA)


def test_pipeline_recovers_from_interruption_and_upserts_late_polls(
    spark, tmp_path, monkeypatch
):
    warehouse = publish.Warehouse.under(str(tmp_path))
    history = [
        charging("07:00"),
        charging("07:30"),
        *[snapshot("08:00", IGNITION_ON, mileage=100)] * 2,
    ]
    history = create_df(spark, history + drive("08:00", "08:10", vehicle_id="other"))
    arrival = vehicle(position={"latitude": 48.0, "longitude": 2.0})
    deliveries_df = create_deliveries_df(
        spark,
        ("08:30", vehicle(state=IGNITION_ON, odometer=130)),
        ("08:35", arrival),
        ("08:40", None),
    )
    lookup_df = create_df(
        spark, [{"latitude": 48.0, "longitude": 2.0, "city": "A"}], LOOKUP_SCHEMA
    )

    def read_published_trips():
        return collect_sorted_rows(
            read_latest_version(spark, warehouse.trips),
            "vehicle_id",
            "trip_id",
            "distance_km",
            "end_city",
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "publish_tables", raise_interrupted)
        publish.polls_to_trips(
            spark, deliveries_df, lookup_df, warehouse, NEXT_DAY_SETTINGS, history
        )
    publish.polls_to_trips(
        spark, deliveries_df, lookup_df, warehouse, NEXT_DAY_SETTINGS, history
    )

    assert read_published_trips() == [("V", 1, 30, "A"), ("other", 1, 10, None)]
    assert read_latest_version(spark, warehouse.charging_sessions).count() == 1
    assert (
        read_snapshots(spark, warehouse.snapshots).count()
        == read_latest_version(spark, warehouse.enriched).count()
        == 8
    )
    assert read_quarantine(spark, warehouse.quarantine).count() == 1

    # Ingest the late-arriving polls first to simulate a partially completed upsert.
    late_polls_df = create_deliveries_df(
        spark,
        ("01:00", vehicle(state=IGNITION_ON, odometer=95)),
        ("01:10", vehicle(state=IGNITION_ON, odometer=100)),
    )
    ingest.merge_polls(late_polls_df, warehouse.snapshots, warehouse.quarantine)
    changes_df = publish.upsert_trips(late_polls_df, warehouse)

    assert collect_sorted_rows(
        changes_df, "change_type", "old_trip_id", "new_trip_id"
    ) == [("insert", None, 1), ("update", 1, 2)]
    assert read_published_trips() == [
        ("V", 1, 5, None),
        ("V", 2, 30, "A"),
        ("other", 1, 10, None),
    ]

    version = VersionedTable(spark, warehouse.trips).version
    assert publish.upsert_trips(late_polls_df, warehouse).isEmpty()
    assert VersionedTable(spark, warehouse.trips).version == version


def test_late_poll_can_delete_the_only_trip(spark, tmp_path):
    warehouse = publish.Warehouse.under(str(tmp_path))
    append_snapshots(create_df(spark, drive("08:00", "08:10")), warehouse.snapshots)
    publish.publish_tables(spark, warehouse)

    changes_df = publish.upsert_trips(
        create_deliveries_df(spark, ("08:05", vehicle())), warehouse
    )

    assert collect_sorted_rows(
        changes_df, "change_type", "old_distance_km", "new_distance_km"
    ) == [("delete", 10, None)]
    assert read_latest_version(spark, warehouse.trips).isEmpty()


def test_upserts_and_backfills_propagate_to_charging_sessions(spark, tmp_path):
    warehouse = publish.Warehouse.under(str(tmp_path))
    coordinates = {"latitude": 48.0, "longitude": 2.0}
    append_snapshots(
        create_df(spark, [charging("07:00", **coordinates), charging("07:30")]),
        warehouse.snapshots,
    )
    publish.publish_tables(spark, warehouse)
    lookup_df = create_df(spark, [{**coordinates, "city": "A"}], LOOKUP_SCHEMA)

    publish.upsert_trips(
        create_deliveries_df(spark, ("08:00", vehicle(charging={"state": "charging"}))),
        warehouse,
    )
    changes_df = publish.propagate_backfill(
        spark, lookup_df, warehouse, NEXT_DAY_SETTINGS
    )

    assert collect_sorted_rows(
        changes_df, "place_type", "item_id", "old_city", "new_city"
    ) == [("session", 1, None, "A")]
    assert collect_sorted_rows(
        read_latest_version(spark, warehouse.charging_sessions),
        "duration_minutes",
        "city",
    ) == [(60, "A")]
    assert publish.propagate_backfill(
        spark, lookup_df, warehouse, NEXT_DAY_SETTINGS
    ).isEmpty()


def test_dashboard_lookups_return_expected_rows_from_single_partition(spark, tmp_path):
    drive_rows = [
        *drive("08:00", "08:10", place="A"),
        *drive("2024-04-02T08:00", "2024-04-02T08:10", km=20, place="B"),
    ]
    status_df = create_df(
        spark,
        combine_vehicle_histories(
            {
                vehicle_id: [*drive_rows, charging("09:00"), charging("10:00")]
                for vehicle_id in "abcdV"
            }
        ),
    )
    publish_dashboard(status_df, str(tmp_path))
    dashboard = Dashboard(spark, str(tmp_path))

    lookup_dfs = (
        dashboard.route("V", 2),
        dashboard.calendar("V", 2024, 3),
        dashboard.timeline("V", date(2024, 3, 1)),
    )
    route_df, calendar_df, timeline_df = lookup_dfs
    assert collect_sorted_rows(route_df, "point_number", "latitude") == [
        (1, 48.3),
        (2, 48.3),
        (3, 48.3),
    ]
    assert calendar_df.count() == 2 * 31
    assert collect_sorted_rows(
        calendar_df.dropna(), "activity_date", "amount", "intensity"
    ) == [(date(2024, 3, 1), 10, 0.5)]
    assert [event.event_type for event in timeline_df.collect()] == [
        "segment",
        "charge",
    ]
    assert [len(df.inputFiles()) for df in lookup_dfs] == [1, 1, 1]

    missing_key_dfs = (
        dashboard.route("v", 1),
        dashboard.calendar("V", 2023, 3),
        dashboard.timeline("V", date(2024, 3, 2)),
    )
    assert all(df.isEmpty() for df in missing_key_dfs)


def test_views_can_be_republished_and_reflect_appended_rows(spark, tmp_path):
    table_path = str(tmp_path / "snapshots")
    counts_sql = (
        "SELECT (SELECT count(*) FROM trips), (SELECT count(*) FROM charging_sessions)"
    )
    append_snapshots(create_df(spark, drive("08:00", "08:10")), table_path)
    views.publish_views(spark, table_path)
    views.publish_views(spark, table_path)
    assert tuple(views.query_views(spark, counts_sql).first()) == (1, 0)

    append_snapshots(
        create_df(spark, [charging("09:00"), charging("10:00")]), table_path
    )
    assert tuple(spark.sql(counts_sql).first()) == (1, 1)

    # Simulate files added by another application.
    append_snapshots(
        create_df(spark, drive("2024-03-05T08:00", "2024-03-05T08:10")),
        str(tmp_path / "elsewhere"),
    )
    shutil.copytree(tmp_path / "elsewhere", table_path, dirs_exist_ok=True)
    assert tuple(views.query_views(spark, counts_sql).first()) == (2, 1)
    assert (
        len(spark.table("trips").columns),
        len(spark.table("charging_sessions").columns),
    ) == (27, 14)
