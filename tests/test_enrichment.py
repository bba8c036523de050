"""Test lookup response parsing and the backfill. All responses are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.builders import (
    IGNITION_ON,
    at,
    elevation_batch,
    create_df,
    geocoder_response,
    snapshot,
)
from tests.comparison import assert_tables_equal, collect_sorted_rows
from voltrail import Settings
from voltrail.functions.geo import rounded_degrees
from voltrail.jobs.backfill import read_reports, run_backfill
from voltrail.operators import enrichment, lookups
from voltrail.sources import files
from voltrail.sources.schemas import (
    ADDRESS_COLUMNS,
    BASE_STATUS_SCHEMA,
    ELEVATION_BATCH_SCHEMA,
    GEOCODER_RESPONSE_SCHEMA,
)
from voltrail.sources.snapshots import (
    append_snapshots,
    create_table,
    evolve_table_schema,
)
from voltrail.sources.versioned import VersionedTable, read_latest_version

TEST_COORDINATES = {"latitude": 48.000001, "longitude": 2.000004}
COMPLETE_ENRICHMENT = {
    "altitude": 1.0,
    "city": "Old",
    "country": "XA",
    "address_state": "Old",
    "postcode": "1",
    "road": "Old",
}
UNRESOLVED_ADDRESS = ("Unknown", "XX", "Unknown", "Unknown", "Unknown")
SETTINGS_AT_TEN = Settings(as_of=at("10:00"))


def build_lookup(spark, batches=(), responses=()):
    return lookups.build_coordinate_lookup(
        create_df(spark, batches, ELEVATION_BATCH_SCHEMA),
        create_df(spark, responses, GEOCODER_RESPONSE_SCHEMA),
    )


def parse_addresses(spark, responses):
    parsed_df = lookups.parse_addresses(
        create_df(spark, responses, GEOCODER_RESPONSE_SCHEMA)
    )
    return [
        row[1:]
        for row in collect_sorted_rows(parsed_df, "response_id", *ADDRESS_COLUMNS)
    ]


@pytest.fixture(scope="module")
def lookup(spark):
    responses = [geocoder_response(1, {"town": "New", "state": "North"})]
    return build_lookup(
        spark, [elevation_batch(1, [(48.0, 2.0)], [50])], responses
    ).checkpoint()


@pytest.fixture
def tables(tmp_path):
    return str(tmp_path / "snapshots"), str(tmp_path / "enriched")


def test_coordinates_use_decimal_half_up_rounding(spark):
    rng = random.Random(0)
    values = [
        -0.000001,
        0.000005,
        -0.000005,
        *(rng.randrange(-180_000_000, 180_000_000) / 1e6 for _ in range(5_000)),
    ]
    rounded_df = spark.createDataFrame(values, "double").select(
        "value", rounded_degrees("value")
    )
    for value, actual in rounded_df.collect():
        assert repr(actual) == repr(
            float(Decimal(repr(value)).quantize(Decimal("0.00001"), ROUND_HALF_UP))
            + 0.0
        )


def test_elevations_round_by_exact_binary_value(spark):
    values = [
        2.675,
        2.665,
        0.125,
        0.005,
        -0.005,
        1e22,
        *(step / 1000 for step in range(-2_005, 4_000_000, 1_730)),
    ]
    batch = elevation_batch(1, [(1.0, 1.0)] * len(values), values)
    elevations_df = lookups.unpack_elevations(
        create_df(spark, [batch], ELEVATION_BATCH_SCHEMA)
    )
    assert collect_sorted_rows(elevations_df, "location_index", "altitude") == [
        *enumerate(round(value, 2) for value in values)
    ]


def test_malformed_json_and_non_object_results_yield_null_elevations(spark):
    valid_body = '{"results": [{"elevation": 5}]}'
    bodies = [
        valid_body + '],"x":[1',
        valid_body + '],"complete":true} junk',
        json.dumps({"results": ['{"elevation": 5}']}),
    ]
    batches = [
        elevation_batch(request_id, [(1.0, 1.0)], body)
        for request_id, body in enumerate(bodies)
    ]
    elevations_df = lookups.unpack_elevations(
        create_df(spark, batches, ELEVATION_BATCH_SCHEMA)
    )
    assert collect_sorted_rows(elevations_df, "altitude") == [(None,)] * len(bodies)


def test_numeric_address_fields_preserve_original_text(spark):
    numbers = ["12345678.0", "12.50", "-0", "1E+3", "007", "1."]
    bodies = [
        '{"rank": [1, 2.0], "address": {"road": "\\"7\\", 8.0}", "postcode": %s }}'
        % text
        for text in numbers
    ]
    addresses = parse_addresses(
        spark, [geocoder_response(*response) for response in enumerate(bodies)]
    )
    assert [address[3:] for address in addresses[:4]] == [
        (text, '"7", 8.0}') for text in numbers[:4]
    ]
    assert addresses[4:] == [UNRESOLVED_ADDRESS] * 2


def test_elevations_pair_with_locations_by_index(spark):
    locations = [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)]
    batches = [
        elevation_batch(1, locations, [10.125, 10.375]),
        elevation_batch(2, [None, (2.0, None)], [1, 2, 3]),
        elevation_batch(
            3,
            locations,
            '{"results": [null, {"elevation": "high"}, {"elevation": -4}]}',
            399,
        ),
        elevation_batch(4, [], [1]),
    ]
    elevations_df = lookups.unpack_elevations(
        create_df(spark, batches, ELEVATION_BATCH_SCHEMA)
    )
    assert collect_sorted_rows(elevations_df, "request_id", "latitude", "altitude") == [
        *((1, 1.0, 10.12), (1, 2.0, 10.38), (1, 3.0, None)),
        *((2, None, 1.0), (2, 2.0, 2.0)),
        *((3, 1.0, None), (3, 2.0, None), (3, 3.0, -4.0)),
    ]


def test_failed_elevation_requests_preserve_locations(spark):
    failures = [
        ([1], 400),
        ([1], None),
        (None, 200),
        ("busy", 200),
        ('{"results": [{"elevation": 1}]', 200),
        ("{}", 200),
    ]
    batches = [
        elevation_batch(request_id, [(1.0, 1.0)], *failure)
        for request_id, failure in enumerate(failures)
    ]
    elevations_df = lookups.unpack_elevations(
        create_df(spark, batches, ELEVATION_BATCH_SCHEMA)
    )
    assert collect_sorted_rows(elevations_df, "latitude", "altitude") == [
        (1.0, None)
    ] * len(failures)


def test_address_parsing_follows_key_precedence_and_replaces_line_breaks(spark):
    bodies = [
        {
            "city": "",
            "town": None,
            "village": "V",
            "county": "C",
            "country_code": "fr",
            "region": "R",
            "postcode": 750,
        },
        {
            "city": " a\r\nb\\ ",
            "province": "P",
            "region": "R",
            "postcode": "007",
            "road": "\r",
            "pedestrian": "Walk",
        },
        {"pedestrian": "Ω 'x'"},
    ]
    assert parse_addresses(
        spark,
        [
            geocoder_response(response_id, body)
            for response_id, body in enumerate(bodies)
        ],
    ) == [
        ("V", "FR", "R", "750", "Unknown"),
        (" a, b\\ ", "XX", "P", "007", "Unknown"),
        ("Unknown", "XX", "Unknown", "Unknown", "Ω 'x'"),
    ]


def test_failed_geocoder_requests_return_defaults(spark):
    bodies = [
        None,
        "",
        "<html>",
        "{}",
        '{"address": "A"}',
        '{"address": [{"city": "A"}]}',
        '{"address": {"city": "A"}',
    ]
    responses = [
        geocoder_response(response_id, body) for response_id, body in enumerate(bodies)
    ]
    responses += [
        geocoder_response(-1, {"city": "A"}, status_code=201),
        geocoder_response(-2, {"city": "A"}, status_code=None),
    ]
    assert parse_addresses(spark, responses) == [UNRESOLVED_ADDRESS] * len(responses)


def test_lookup_uses_latest_valid_value_per_column(spark):
    location = (48.0, 2.0)
    near_origin = (-0.000001, 0.0)
    batches = [
        elevation_batch(9, [location], [1], time="01:00"),
        elevation_batch(1, [location], [2]),
        elevation_batch(2, [location, location, (None, 1.0)], [3, 4, 5]),
        elevation_batch(3, [location, near_origin], None, 500, time="03:00"),
    ]
    responses = [
        geocoder_response(9, {"city": "Oldest", "road": "Only"}, time="01:00"),
        geocoder_response(1, {"city": "Tied"}),
        geocoder_response(2, {"city": "Newest"}),
        geocoder_response(3, {"city": "Unknown"}, time="03:00"),
        geocoder_response(4, None, (0.0, 0.0)),
    ]
    assert collect_sorted_rows(build_lookup(spark, batches, responses)) == [
        (0.0, 0.0, None, *UNRESOLVED_ADDRESS),
        (48.0, 2.0, 4.0, "Newest", "XX", "Unknown", "Unknown", "Only"),
    ]


def test_candidates_are_before_cutoff_with_coordinates_and_incomplete_enrichment(spark):
    rows = [
        snapshot("07:59:59.999999", **TEST_COORDINATES),
        snapshot("08:00", latitude=1.0, longitude=1.0),
        snapshot("07:00", latitude=2.0),
        snapshot(
            "07:01",
            None,
            latitude=3.0,
            longitude=3.0,
            **{**COMPLETE_ENRICHMENT, "road": ""},
        ),
    ]
    assert collect_sorted_rows(
        enrichment.find_backfill_candidates(create_df(spark, rows), SETTINGS_AT_TEN)
    ) == [(48.0, 2.0)]


def test_backfill_updates_only_matched_rows_before_cutoff(spark, tables, lookup):
    unchanged_rows = [
        snapshot("08:00", **TEST_COORDINATES),
        snapshot("05:00", latitude=9.0, longitude=9.0),
        snapshot("04:00"),
    ]
    rows = [
        *[snapshot("07:00", IGNITION_ON, **TEST_COORDINATES)] * 2,
        snapshot("06:00", **TEST_COORDINATES, **COMPLETE_ENRICHMENT),
    ]
    append_snapshots(create_df(spark, rows + unchanged_rows), tables[0])

    report = run_backfill(spark, tables[0], lookup, tables[1], SETTINGS_AT_TEN)

    assert list(report.values()) == [2, 1, 1, 0, 3, 2]
    updated_rows = [
        {**row, "altitude": 50.0, "city": "New", "address_state": "North"}
        for row in rows
    ]
    assert_tables_equal(
        read_latest_version(spark, tables[1]),
        create_df(spark, updated_rows + unchanged_rows),
    )

    assert (
        run_backfill(spark, tables[0], lookup, tables[1], SETTINGS_AT_TEN)[
            "rows_changed"
        ]
        == 0
    )
    assert VersionedTable(spark, tables[1]).version == 1
    assert collect_sorted_rows(read_reports(spark, tables[1])) == [
        (at("10:00"), *report.values())
    ]


def test_backfill_without_candidates_changes_nothing(spark, tables, lookup):
    enriched_df = create_df(
        spark, [snapshot("06:00", **TEST_COORDINATES, **COMPLETE_ENRICHMENT)]
    )
    append_snapshots(enriched_df, tables[0])
    assert set(
        run_backfill(spark, tables[0], lookup, tables[1], SETTINGS_AT_TEN).values()
    ) == {0}
    assert_tables_equal(read_latest_version(spark, tables[1]), enriched_df)


def test_incremental_backfill_loads_new_rows_and_recovers_from_interruption(
    spark, tables, lookup, monkeypatch
):
    source, target = tables
    initial_rows = [
        snapshot("2024-02-01T07:00", **TEST_COORDINATES),
        snapshot("07:00", **TEST_COORDINATES),
        snapshot("09:00", **TEST_COORDINATES),
    ]
    create_table(spark, source, BASE_STATUS_SCHEMA)
    append_snapshots(create_df(spark, initial_rows, BASE_STATUS_SCHEMA), source)
    run_backfill(spark, source, lookup, target, SETTINGS_AT_TEN)
    first_run_rows = collect_sorted_rows(read_latest_version(spark, target))
    evolve_table_schema(spark, source)
    append_snapshots(
        create_df(
            spark,
            [
                snapshot("07:00", **TEST_COORDINATES),
                snapshot("07:30", **TEST_COORDINATES),
            ],
        ),
        source,
    )
    altitude_lookup_df = build_lookup(spark, [elevation_batch(1, [(48.0, 2.0)], [50])])
    next_run_settings = Settings(as_of=SETTINGS_AT_TEN.as_of + timedelta(days=1))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_version", raise_interrupted)
        run_backfill(spark, source, altitude_lookup_df, target, next_run_settings)
    assert collect_sorted_rows(read_latest_version(spark, target)) == first_run_rows

    run_backfill(spark, source, altitude_lookup_df, target, next_run_settings)
    assert collect_sorted_rows(
        read_latest_version(spark, target), "ingestion_timestamp", "altitude", "city"
    ) == [
        (at("2024-02-01T07:00"), 50, "New"),
        *[(at("07:00"), 50, "New")] * 2,
        (at("07:30"), 50, None),
        (at("09:00"), 50, None),
    ]
    assert collect_sorted_rows(
        read_reports(spark, target), "as_of", "rows_changed"
    ) == [(SETTINGS_AT_TEN.as_of, 2), (next_run_settings.as_of, 2)]
    assert not any(
        "2024-02-01" in folder
        for folder in VersionedTable(spark, target).superseded_folders()
    )
