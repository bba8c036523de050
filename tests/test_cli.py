"""End-to-end CLI tests, from raw poll ingestion to query results."""

import json

import pytest

from tests.builders import (
    IGNITION_ON,
    at,
    deliveries,
    drive,
    geocoder_response,
    poll,
    vehicle,
    write_tables,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from voltrail.cli import main
from voltrail.plans.catalog import discover_queries
from voltrail.sources.tables import get_table_path
from voltrail.sources.versioned import read_latest_version


def run(command, *arguments, **options):
    main(
        [
            command,
            *arguments,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_lists_every_query_with_description(capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_applies_setting_overrides(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, vehicle_status=drive("08:00", "08:10", socs=(60, 50))
    )
    run(
        "query",
        "trailing_stats",
        data=data_dir,
        output=tmp_path / "out",
        as_of="2024-03-20",
        set="battery_kwh=58",
    )
    assert_rows_equal(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out")), "window_days", "kwh_consumed"
        ),
        [(7, 0), (30, 5.8)],
    )


def test_ingests_enriches_streams_and_queries_polls(spark, tmp_path, capsys):
    position = {"latitude": 48.0, "longitude": 2.0}
    payloads = [
        poll(
            vehicle(state=IGNITION_ON, odometer=km, position=position),
            polled_at=at(f"08:{km}").isoformat(),
        )
        for km in (10, 30)
    ]
    data_dir = write_tables(
        tmp_path,
        garage_polls=deliveries(payloads),
        geocoder_responses=[geocoder_response(1, {"city": "A"})],
    )
    source_options = {
        "source": get_table_path(data_dir, "garage_polls"),
        "source_format": "parquet",
    }
    lookup_paths = {
        "elevations": get_table_path(data_dir, "elevation_batches"),
        "addresses": get_table_path(data_dir, "geocoder_responses"),
    }
    snapshots_path = tmp_path / "snapshots"

    run(
        "ingest",
        "--merge",
        **source_options,
        snapshots=snapshots_path,
        quarantine=tmp_path / "quarantine",
    )
    assert json.loads(capsys.readouterr().out) == {
        "accepted": 2,
        "rejected": 0,
        "appended": 2,
    }

    run(
        "backfill",
        **lookup_paths,
        snapshots=snapshots_path,
        enriched=tmp_path / "enriched",
        as_of="2024-03-01T11:20+01:00",
    )
    assert json.loads(capsys.readouterr().out)["rows_changed"] == 1

    run(
        "stream-status",
        snapshots=snapshots_path,
        target=tmp_path / "latest",
        interval="once",
    )
    assert collect_sorted_rows(
        read_latest_version(spark, str(tmp_path / "latest")), "mileage"
    ) == [(30,)]

    run("sql", "SELECT distance_km FROM trips", snapshots=snapshots_path)
    assert "20|" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "query trips",
        "query trips --data=x --set=colour=red",
        "query trips --data=x --as-of=soon",
        "query no_such_query --data=x",
        "backfill --snapshots=a --elevations=b --addresses=c --enriched=d",
        "stream-ingest --source=a --snapshots=b --quarantine=c --elevations=d",
    ],
)
def test_invalid_arguments_exit_with_error(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code
