"""Test that streaming results match the batch operators with late data, duplicates and restarts."""

import os
import random
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import builders
from tests.builders import (
    at,
    build_edge_case_chargers,
    generate_edge_case_fleet,
    charging,
    create_df,
    poll,
    snapshot,
    vehicle,
)
from tests.comparison import assert_tables_equal, collect_sorted_rows
from voltrail import charging_sessions, trips
from voltrail.operators.activity import hourly_activity
from voltrail.operators.homes import home_events
from voltrail.operators.lookups import build_coordinate_lookup
from voltrail.operators.outages import polling_outages
from voltrail.operators.status import latest_status
from voltrail.sources import files, landing, schemas
from voltrail.sources.snapshots import (
    append_snapshots,
    create_table,
    follow_snapshots,
    read_snapshots,
)
from voltrail.sources.versioned import VersionedTable, read_latest_version
from voltrail.sources.workspace import get_shared_dir
from voltrail.streaming import current, sequences
from voltrail.streaming.hourly import keep_hourly_activity
from voltrail.streaming.ingest import stream_merged_polls, stream_polls
from voltrail.streaming.sinks import start_append_stream, await_all


def back_date_new_files(folder, seen_files):
    """Backdate unseen files by 30 days to simulate late delivery, and add them to `seen_files`.

    Nothing is backdated while `seen_files` is empty.
    """
    part_files = {file for file in Path(folder).rglob("part-*") if file.is_file()}
    for file in part_files - seen_files if seen_files else ():
        os.utime(file, (time.time() - 30 * 86_400,) * 2)
    seen_files |= part_files


def chargers(spark):
    return create_df(spark, build_edge_case_chargers(), schemas.HOME_CHARGER_SCHEMA)


def keep_latest_status(spark, source, target, interval):
    return current.stream_latest_status(
        follow_snapshots(spark, source), target, interval
    )


def keep_home_events(spark, source, target, interval):
    return sequences.keep_home_events(spark, source, target, chargers(spark), interval)


def all_home_events(status):
    return home_events(status, chargers(status.sparkSession))


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends snapshots, runs a stream until it catches up, and reads its output table."""

    def run_stream(start_stream, rows):
        append_snapshots(create_df(spark, rows), str(tmp_path / "snapshots"))
        await_all(
            [
                start_stream(
                    spark,
                    str(tmp_path / "snapshots"),
                    str(tmp_path / "result"),
                    interval=None,
                )
            ]
        )
        return read_latest_version(spark, str(tmp_path / "result"))

    return run_stream


@pytest.mark.parametrize(
    ("start", "batch_operator"),
    [
        (keep_latest_status, latest_status),
        (keep_hourly_activity, hourly_activity),
        (keep_home_events, all_home_events),
        (sequences.keep_charging_sessions, charging_sessions),
        (sequences.keep_polling_outages, polling_outages),
        (sequences.keep_trips, trips),
    ],
)
def test_stream_equals_batch(spark, feed, start, batch_operator):
    rows = generate_edge_case_fleet(seed=2)
    rng = random.Random(0)
    batches = [[], [], []]
    for row in rows:
        is_recent = row["ingestion_timestamp"] >= at("2024-03-01T00:00")
        batches[is_recent + (rng.random() < 0.2)].append(row)
    assert all(batches)

    results = [feed(start, batch) for batch in [[], *batches]]

    assert results[0].isEmpty() and results[0].dtypes == results[-1].dtypes
    assert_tables_equal(results[-1], batch_operator(create_df(spark, rows)))


def test_sessions_handle_late_rows_without_rewriting_unaffected_partitions(
    spark, tmp_path, feed
):
    def ingest_and_collect_sessions(*rows):
        return collect_sorted_rows(
            feed(sequences.keep_charging_sessions, rows),
            "session_id",
            "duration_minutes",
        )

    january_rows = [
        charging("2024-01-05T08:00"),
        charging("2024-01-05T08:30"),
        snapshot("2024-01-05T09:00"),
    ]
    short_session = [charging("2024-01-06T08:00"), snapshot("2024-01-06T09:00")]
    actual = ingest_and_collect_sessions(
        *january_rows,
        *short_session,
        charging("2024-02-29T23:00"),
        charging("2024-02-29T23:30"),
    )
    assert actual == [(1, 30), (3, 30)]
    assert ingest_and_collect_sessions(charging("00:30")) == [(1, 30), (3, 90)]
    assert ingest_and_collect_sessions(charging("01:00"), snapshot("02:00")) == [
        (1, 30),
        (3, 120),
    ]
    superseded = VersionedTable(spark, str(tmp_path / "result")).superseded_folders()
    assert not any("part=2024-01" in folder for folder in superseded)

    assert ingest_and_collect_sessions(
        snapshot("2024-01-05T08:10"), snapshot("00:00")
    ) == [(4, 30), (5, 30)]


def test_late_row_before_all_opening_states_renumbers_later_sessions(feed):
    def build_session(month):
        return [
            charging(f"{month}-05T08:00"),
            charging(f"{month}-05T08:30"),
            snapshot(f"{month}-05T09:00"),
        ]

    feed(
        sequences.keep_charging_sessions,
        [row for month in range(2, 8) for row in build_session(f"2023-0{month}")],
    )
    feed(
        sequences.keep_charging_sessions,
        [snapshot("2023-03-05T08:10"), *build_session("2023-09")],
    )
    sessions = feed(sequences.keep_charging_sessions, build_session("2023-08"))
    months = [
        (session_id, start.month)
        for session_id, start in collect_sorted_rows(
            sessions, "session_id", "start_time"
        )
    ]
    assert months == [(1, 2), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9)]


def test_processing_time_stream_starts_on_empty_table_and_stays_active(spark, tmp_path):
    source = str(tmp_path / "snapshots")
    target = str(tmp_path / "result")
    create_table(spark, source)
    query = sequences.keep_charging_sessions(
        spark, source, target, interval="200 milliseconds"
    )
    try:
        for rows, minutes in [
            ([charging("23:00"), charging("23:30")], 30),
            ([charging("2024-03-02T00:30")], 90),
        ]:
            append_snapshots(create_df(spark, rows), source)
            # The first call may return after a micro-batch that listed its files before these rows were appended.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(
                read_latest_version(spark, target), "duration_minutes"
            ) == [(minutes,)]
        assert query.isActive
    finally:
        query.stop()


def test_outages_are_opened_extended_closed_and_deleted(feed):
    def ingest_and_collect_outages(*rows):
        return collect_sorted_rows(feed(sequences.keep_polling_outages, rows))

    other_vehicle_snapshot = partial(snapshot, vehicle_id="other")
    assert (
        ingest_and_collect_outages(snapshot("00:00"), other_vehicle_snapshot("03:00"))
        == []
    )
    assert ingest_and_collect_outages(other_vehicle_snapshot("04:00")) == [
        ("V", at("00:00"), None, 240)
    ]
    assert ingest_and_collect_outages(snapshot("05:00")) == [
        ("V", at("00:00"), at("05:00"), 300)
    ]
    assert ingest_and_collect_outages(snapshot("02:30")) == []


def test_partially_committed_batch_recovers_on_restart(tmp_path, feed, monkeypatch):
    feed(
        sequences.keep_charging_sessions,
        [charging("2024-02-29T23:00"), charging("2024-02-29T23:30")],
    )
    publish_version = files.publish_version

    def fail_on_result_publish(spark, folder, version, content):
        if Path(folder).parent == tmp_path / "result":
            raise InterruptedError
        publish_version(spark, folder, version, content)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish_version", fail_on_result_publish)
        feed(sequences.keep_charging_sessions, [charging("00:30")])

    assert collect_sorted_rows(
        feed(sequences.keep_charging_sessions, []), "session_id", "duration_minutes"
    ) == [(1, 90)]


def test_polls_are_ingested_once_enriched_and_readable_as_stream(spark, tmp_path):
    source, table_path, quarantine_path, activity_path = (
        str(tmp_path / name)
        for name in ("landing", "snapshots", "quarantine", "latest")
    )
    lookup_df = build_coordinate_lookup(
        create_df(spark, [], schemas.ELEVATION_BATCH_SCHEMA),
        create_df(
            spark,
            [builders.geocoder_response(1, {"city": "A"})],
            schemas.GEOCODER_RESPONSE_SCHEMA,
        ),
    )
    # The second payload is deliberately truncated.
    payloads = [
        poll(vehicle(position={"latitude": 48.000001, "longitude": 2.0}), vehicle("W")),
        '{"polled_at',
    ]

    for first_id in (0, 10):
        landing.land_deliveries(
            create_df(
                spark, builders.deliveries(payloads, first_id), schemas.DELIVERY_SCHEMA
            ),
            source,
        )
        await_all(
            stream_polls(
                landing.read_deliveries(spark, source, streaming=True),
                table_path,
                quarantine_path,
                lookup_df,
                None,
            )
        )
    await_all([keep_hourly_activity(spark, table_path, activity_path, None)])

    expected = [("V", "A", None)] * 2 + [("W", None, None)] * 2
    assert (
        collect_sorted_rows(
            read_snapshots(spark, table_path), "vehicle_id", "city", "country"
        )
        == expected
    )
    assert collect_sorted_rows(
        landing.read_quarantine(spark, quarantine_path), "delivery_id"
    ) == [(1,), (11,)]
    assert collect_sorted_rows(
        read_latest_version(spark, activity_path), "hour_start", "snapshots"
    ) == [(at("08:00"), 2)]
    with pytest.raises(ValueError, match="written by a stream"):
        append_snapshots(create_df(spark, [snapshot("09:00")]), table_path)


def test_batch_loaded_table_allows_streaming_merge_but_rejects_append(spark, tmp_path):
    source = tmp_path / "landing"
    table_path = str(tmp_path / "snapshots")
    quarantine_path = str(tmp_path / "quarantine")
    append_snapshots(create_df(spark, [snapshot("08:00", mileage=1)]), table_path)
    source.mkdir()
    deliveries_df = landing.read_deliveries(spark, str(source), "text", streaming=True)
    with pytest.raises(ValueError, match="would hide"):
        stream_polls(deliveries_df, table_path, quarantine_path)

    for name in ("first", "redelivered"):
        # The second line is deliberately not JSON.
        (source / name).write_text(
            poll(vehicle(odometer=2), vehicle("W", odometer=3)) + "\n<html>\n"
        )
        await_all(
            [
                stream_merged_polls(
                    deliveries_df, table_path, quarantine_path, interval=None
                )
            ]
        )

    assert collect_sorted_rows(
        read_snapshots(spark, table_path), "vehicle_id", "mileage"
    ) == [("V", 1), ("W", 3)]
    assert (
        collect_sorted_rows(landing.read_quarantine(spark, quarantine_path), "payload")
        == [("<html>",)] * 2
    )


def test_lookup_table_resolves_conflicts_by_request_time_not_arrival_order(
    spark, tmp_path
):
    elevations_path, addresses_path, table_path = (
        str(tmp_path / name) for name in ("elevations", "addresses", "lookup")
    )
    coordinate = (48.0, 2.0)
    micro_batches = [
        (
            [builders.elevation_batch(2, [coordinate], [20])],
            [builders.geocoder_response(2, {"city": "New"})],
        ),
        (
            [],
            [
                builders.geocoder_response(
                    1, {"city": "Old", "road": "Only"}, time="01:00"
                )
            ],
        ),
        (
            [
                builders.elevation_batch(
                    3, [coordinate, (1.0, 1.0)], [None, 5], time="03:00"
                )
            ],
            [],
        ),
    ]
    for elevation_batches, responses in micro_batches:
        create_df(spark, elevation_batches, schemas.ELEVATION_BATCH_SCHEMA).write.mode(
            "append"
        ).parquet(elevations_path)
        create_df(spark, responses, schemas.GEOCODER_RESPONSE_SCHEMA).write.mode(
            "append"
        ).parquet(addresses_path)
        streams = (
            landing.read_elevation_batches(spark, elevations_path, streaming=True),
            landing.read_geocoder_responses(spark, addresses_path, streaming=True),
        )
        await_all([current.stream_lookup_table(*streams, table_path, interval=None)])

    assert collect_sorted_rows(
        current.read_lookup_table(spark, table_path),
        "latitude",
        "altitude",
        "city",
        "road",
    ) == [
        (1.0, 5.0, "Unknown", "Unknown"),
        (48.0, 20.0, "New", "Only"),
    ]


@pytest.mark.parametrize(
    ("follow", "land", "row", "schema"),
    [
        (follow_snapshots, append_snapshots, snapshot("08:00"), schemas.STATUS_SCHEMA),
        (
            partial(landing.read_deliveries, streaming=True),
            landing.land_deliveries,
            builders.deliveries([poll()])[0],
            schemas.DELIVERY_SCHEMA,
        ),
        (
            partial(landing.read_geocoder_responses, streaming=True),
            lambda df, folder: df.write.mode("append").parquet(folder),
            builders.geocoder_response(1, {}),
            schemas.GEOCODER_RESPONSE_SCHEMA,
        ),
    ],
    ids=["snapshots", "polls", "answers"],
)
def test_month_old_file_is_ingested_exactly_once(
    spark, tmp_path, follow, land, row, schema
):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    seen_files = set()
    for rows in ([row], [row], []):
        land(create_df(spark, rows, schema), source)
        back_date_new_files(source, seen_files)
        await_all([start_append_stream(follow(spark, source), target, interval=None)])
    assert spark.read.parquet(target).count() == 2


def test_small_response_batch_does_not_rewrite_entire_lookup_table(spark, tmp_path):
    elevations_path, addresses_path, table_path = (
        str(tmp_path / name) for name in ("elevations", "addresses", "lookup")
    )
    create_df(spark, [], schemas.ELEVATION_BATCH_SCHEMA).write.parquet(elevations_path)
    elevations_df = landing.read_elevation_batches(
        spark, elevations_path, streaming=True
    )
    staged_before = files.list_names(spark, get_shared_dir(spark))

    for indices in (range(5_000), range(4_950, 5_050), range(5_050, 5_150)):
        responses = [
            builders.geocoder_response(
                indices[0], {"city": str(indices[0])}, (i / 100, 2.0)
            )
            for i in indices
        ]
        create_df(spark, responses, schemas.GEOCODER_RESPONSE_SCHEMA).write.mode(
            "append"
        ).parquet(addresses_path)
        responses_df = landing.read_geocoder_responses(
            spark, addresses_path, streaming=True
        )
        await_all(
            [
                current.stream_lookup_table(
                    elevations_df, responses_df, table_path, interval=None
                )
            ]
        )

    assert (
        spark.read.parquet(
            *VersionedTable(spark, table_path).superseded_folders()
        ).count()
        == 100
    )
    city_counts = current.read_lookup_table(spark, table_path).groupBy("city").count()
    assert collect_sorted_rows(city_counts) == [
        ("0", 4_950),
        ("4950", 100),
        ("5050", 100),
    ]
    assert set(files.list_names(spark, get_shared_dir(spark))) <= set(staged_before)
