"""Test poll parsing and ingestion. All payloads are synthetic, and many are deliberately malformed."""

import json
from datetime import date

import pytest

from tests.builders import at, deliveries, create_df, poll, snapshot, vehicle
from tests.comparison import assert_rows_equal, collect_sorted_rows
from voltrail.jobs.ingest import ingest_polls, merge_history, merge_polls
from voltrail.operators import polls
from voltrail.sources import landing
from voltrail.sources.schemas import DELIVERY_SCHEMA
from voltrail.sources.snapshots import read_snapshots

VALID_PAYLOAD = poll(vehicle())


def landed(spark, *payloads, **options):
    return create_df(spark, deliveries(payloads, **options), DELIVERY_SCHEMA)


def collect_outcomes(spark, payloads):
    records_df = polls.parse_poll_records(landed(spark, *payloads))
    return [
        outcome
        for _, _, outcome in collect_sorted_rows(
            records_df, "delivery_id", "record_index", "outcome"
        )
    ]


def test_complete_record_is_flattened_and_converted(spark):
    record = vehicle(
        " v1 ",
        "ignition_on",
        odometer=12345.7,
        electric_drive={"level": 55},
        charging={"power": 11.5, "type": "ac", "state": "charging"},
        connection_state="online",
        outside_temperature=293.15,
        position={"latitude": 48.5, "longitude": -2.5},
        diagnostics=[{"state": "ignored"}],
    )
    records_df = polls.parse_poll_records(
        landed(spark, poll(record, polled_at="2024-03-01T10:00:00.000007+02:00"))
    )
    expected = (
        at("08:00:00.000007"),
        " v1 ",
        12345,
        55,
        11.5,
        "ac",
        "charging",
        "online",
        20,
        48.5,
        -2.5,
        "ignition_on",
    )
    assert_rows_equal(
        collect_sorted_rows(polls.accepted_snapshots(records_df)), [expected]
    )


def test_invalid_value_nulls_only_its_own_column(spark):
    malformed_records = [
        vehicle(
            odometer=value,
            electric_drive=value,
            outside_temperature=value,
            position={"latitude": value, "longitude": 2},
        )
        for value in (None, "n/a", "", "NaN", True, [1], {"level": {}})
    ]
    snapshots_df = polls.accepted_snapshots(
        polls.parse_poll_records(landed(spark, poll(*malformed_records)))
    )
    actual = collect_sorted_rows(
        snapshots_df,
        "mileage",
        "soc",
        "external_temperature",
        "latitude",
        "longitude",
        "state",
    )
    assert actual == [(None, None, None, None, 2.0, "parked")] * len(malformed_records)


def test_odometer_overflow_yields_null(spark):
    actual = collect_sorted_rows(
        polls.parse_poll_records(landed(spark, poll(vehicle(odometer=1e30)))),
        "outcome",
        "mileage",
    )
    assert actual == [("accepted", None)]


def test_malformed_payloads_are_unparsable(spark):
    payloads = [
        *(None, "", " \n", "null", "7", '"text"', "<html></html>"),
        *(
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD[:20],
            VALID_PAYLOAD + "}",
            VALID_PAYLOAD + "]",
            VALID_PAYLOAD + " x",
            VALID_PAYLOAD + VALID_PAYLOAD,
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
            f"[{VALID_PAYLOAD}]",
        ),
        VALID_PAYLOAD.replace('"', "'"),
        *(
            VALID_PAYLOAD + '],"x":[1',
            VALID_PAYLOAD + '],"complete":true} junk',
            '{}],"documents":[{},' + VALID_PAYLOAD,
            VALID_PAYLOAD + ",{}]} junk",
        ),
        *(
            '{"vehicles": {}}',
            '{"vehicles": "[]"}',
            '{"vehicles": ""}',
            '{"vehicles": 0}',
            '{"vehicles": false}',
        ),
    ]
    assert collect_outcomes(spark, payloads) == ["unparsable"] * len(payloads)


def test_double_encoded_vehicle_is_not_parsed_as_object(spark):
    payload = poll(json.dumps(vehicle()), vehicle('a "quoted" \\ name'))
    assert (
        collect_outcomes(spark, [payload, payload.replace('\\"', "\\u0022")])
        == ["no_vin", "accepted"] * 2
    )


def test_poll_without_vehicles_is_classified_as_empty(spark):
    assert (
        collect_outcomes(
            spark, ["{}", '{"vehicles": null}', f" {poll(polled_at='never')}\n"]
        )
        == ["empty"] * 3
    )


def test_records_get_first_matching_rejection_reason(spark):
    mixed_payload = poll(
        None,
        5,
        "text",
        [vehicle()],
        {},
        vehicle("", None),
        vehicle("V", None),
        vehicle("V", ""),
        vehicle(" ", " "),
    )
    actual = collect_outcomes(spark, [mixed_payload, poll(None, polled_at=None)])
    assert actual == ["no_vin"] * 6 + ["no_state"] * 2 + ["accepted", "no_poll_time"]


def test_poll_timestamps_require_valid_date_and_utc_offset(spark):
    invalid_timestamps = [
        "",
        "soon",
        1709280000,
        "2024-03-01",
        "2024-03-01T08:00:00",
        "2024-02-30T08:00:00Z",
        "2024-03-01T25:00:00Z",
    ]
    invalid_timestamps += [
        " 2024-03-01T08:00:00Z",
        "2024-03-01T08:00:00Z\n",
        "2024-03-01T08:00:00+25:00",
        "2024-03-01T08:00:00 UTC",
    ]
    assert collect_outcomes(
        spark, [poll(vehicle(), polled_at=text) for text in invalid_timestamps]
    ) == ["no_poll_time"] * len(invalid_timestamps)

    valid_timestamps = [
        "2024-03-01T08:00Z",
        "2024-03-01T02:30:00-0530",
        "2024-03-01T09:00:00,0+01",
        "20240301T080000.000000999Z",
    ]
    records_df = polls.parse_poll_records(
        landed(spark, *(poll(vehicle(), polled_at=text) for text in valid_timestamps))
    )
    assert collect_sorted_rows(records_df, "ingestion_timestamp") == [
        (at("08:00"),)
    ] * len(valid_timestamps)


def test_ingestion_report_counts_every_delivery(spark):
    on_time_df = landed(
        spark, poll(vehicle(), vehicle(), None), "{}", "junk", landed_at="08:05:00"
    )
    late_df = landed(spark, VALID_PAYLOAD, first_id=9, landed_at="08:05:00.000001")
    assert collect_sorted_rows(
        polls.ingestion_report(polls.parse_poll_records(on_time_df.union(late_df)))
    ) == [(1, date(2024, 3, 1), 4, 1, 3, 2, 1)]


@pytest.fixture
def tables(tmp_path):
    return str(tmp_path / "snapshots"), str(tmp_path / "quarantine")


def test_ingestion_reads_json_lines_and_quarantines_malformed_payloads_verbatim(
    spark, tmp_path, tables
):
    malformed_payload = ' {"a": "line\nbreak\\ é'
    landing_dir = tmp_path / "landing"
    landing.land_deliveries(
        landed(
            spark,
            VALID_PAYLOAD,
            VALID_PAYLOAD,
            malformed_payload,
            None,
            landed_at="08:00:00.000001",
        ),
        str(landing_dir),
    )
    (landing_dir / "cut.json").write_text('{"delivery_id": 4, "payl')
    deliveries_df = landing.read_deliveries(spark, str(landing_dir))

    assert ingest_polls(deliveries_df, *tables) == (2, 3, 2)
    assert (at("08:00:00.000001"),) in collect_sorted_rows(deliveries_df, "landed_at")
    assert collect_sorted_rows(read_snapshots(spark, tables[0]), "vehicle_id") == [
        ("V",),
        ("V",),
    ]
    actual = collect_sorted_rows(landing.read_quarantine(spark, tables[1]), "payload")
    assert actual == [(None,), (malformed_payload,), ('{"delivery_id": 4, "payl',)]


def test_empty_batch_writes_nothing(spark, tmp_path, tables):
    assert ingest_polls(landed(spark, "{}"), *tables) == (0, 0, 0)
    assert list(tmp_path.iterdir()) == []


def test_merge_is_idempotent_and_prefers_existing_rows_then_first_delivery(
    spark, tables
):
    assert (
        merge_history(
            create_df(spark, [snapshot("08:00", mileage=1, city="A")] * 2), tables[0]
        )
        == 1
    )
    batch_df = landed(
        spark,
        poll(
            vehicle(odometer=2),
            vehicle("v"),
            vehicle("v", odometer=3),
            None,
            polled_at="2024-03-01T09:00:00+01:00",
        ),
        poll(vehicle("v", odometer=4)),
        poll(vehicle(odometer=5), polled_at="2021-01-01T00:00:00Z"),
    )
    assert merge_polls(batch_df, *tables).appended == 2
    assert merge_polls(batch_df, *tables).appended == 0
    assert collect_sorted_rows(
        read_snapshots(spark, tables[0]), "vehicle_id", "mileage", "city"
    ) == [
        ("V", 1, "A"),
        ("V", 5, None),
        ("v", None, None),
    ]
    assert collect_sorted_rows(
        landing.read_quarantine(spark, tables[1]), "delivery_id", "record_index"
    ) == [(0, 3)]
