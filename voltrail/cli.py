"""Command-line interface. Each subcommand is a function below, and its parameters define the subcommand's options."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from voltrail.jobs import backfill as backfill_job
from voltrail.jobs import ingest as ingest_job
from voltrail.jobs import publish as publish_job
from voltrail.jobs import compaction, dashboard, views
from voltrail.operators.lookups import build_coordinate_lookup
from voltrail.plans.catalog import discover_queries
from voltrail.session import build_session
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources import landing
from voltrail.sources.schemas import HOME_CHARGER_SCHEMA
from voltrail.sources.snapshots import follow_snapshots, read_snapshots
from voltrail.sources.workspace import stage
from voltrail.streaming import current, hourly, sequences
from voltrail.streaming.ingest import stream_merged_polls, stream_polls
from voltrail.streaming.sinks import DEFAULT_TRIGGER_INTERVAL, await_all

OPTIONS = {
    "name": {"help": "a query from the list"},
    "statement": {
        "help": "Spark SQL over the views vehicle_status, trips and charging_sessions"
    },
    "data": {"help": "folder of the input tables"},
    "output": {
        "help": "new folder to write the result to as Parquet, instead of showing its first rows"
    },
    "source": {"help": "folder in which polls land"},
    "source_format": {
        "choices": ["json", "parquet", "text"],
        "help": "landed deliveries, or bare payloads as text",
    },
    "merge": {
        "action": "store_true",
        "help": "insert only the vehicle and poll times that the table lacks",
    },
    "snapshots": {"help": "the snapshot table"},
    "history": {"help": "older snapshots to merge in first"},
    "quarantine": {"help": "the table of rejected records"},
    "elevations": {"help": "the log of elevation answers"},
    "addresses": {"help": "the log of geocoder answers"},
    "enriched": {"help": "the enriched snapshot table"},
    "chargers": {"help": "the table of home chargers"},
    "warehouse": {
        "help": "folder of the snapshot, quarantine, enriched, trips and charging sessions tables"
    },
    "target": {"help": "where to keep the result"},
    "buckets": {
        "type": int,
        "help": "parts that the vehicles are spread over, fixed when the table is created",
    },
    "file_rows": {"type": int, "help": "the most rows that one file gets"},
    "interval": {
        "type": lambda text: None if text == "once" else text,
        "help": "time between batches, or 'once' to take what has landed and stop",
    },
}
POSITIONAL_ARGS = ("name", "statement")


def query(
    spark: SparkSession,
    settings: Settings,
    name: str,
    data: str,
    output: str | None = None,
) -> None:
    """Run one of the built-in queries."""
    query_fn = discover_queries().get(name)
    if query_fn is None:
        raise SystemExit(
            f"there is no query called {name}; the list command shows them all"
        )
    takes_settings = "settings" in inspect.signature(query_fn).parameters
    _write_or_show(
        query_fn(spark, data, settings) if takes_settings else query_fn(spark, data),
        output,
    )


def sql(
    spark: SparkSession,
    settings: Settings,
    statement: str,
    snapshots: str,
    output: str | None = None,
) -> None:
    """Run SQL over the trips and charging sessions of a snapshot table."""
    views.publish_views(spark, snapshots, settings)
    _write_or_show(views.query_views(spark, statement), output)


def ingest(
    spark: SparkSession,
    source: str,
    snapshots: str,
    quarantine: str,
    source_format: str = "json",
    merge: bool = False,
) -> None:
    """Load landed polls into the snapshot table."""
    ingest_fn = ingest_job.merge_polls if merge else ingest_job.ingest_polls
    result = ingest_fn(
        landing.read_deliveries(spark, source, source_format), snapshots, quarantine
    )
    print(json.dumps(result._asdict()))


def compact(
    spark: SparkSession,
    settings: Settings,
    snapshots: str,
    file_rows: int = compaction.DEFAULT_FILE_ROWS,
    output: str | None = None,
) -> None:
    """Compact and deduplicate the snapshot table's finalized daily partitions, and report on each."""
    _write_or_show(
        compaction.compact_snapshots(spark, snapshots, settings, file_rows), output
    )


def backfill(
    spark: SparkSession,
    settings: Settings,
    snapshots: str,
    elevations: str,
    addresses: str,
    enriched: str,
) -> None:
    """Enrich finalized snapshots with altitude and address."""
    lookup_df = _lookup(spark, elevations, addresses)
    print(
        json.dumps(
            backfill_job.run_backfill(spark, snapshots, lookup_df, enriched, settings)
        )
    )


def polls_to_trips(
    spark: SparkSession,
    settings: Settings,
    source: str,
    elevations: str,
    addresses: str,
    warehouse: str,
    source_format: str = "json",
    history: str | None = None,
) -> None:
    """Merge landed polls, run the backfill, and publish trips and charging sessions."""
    publish_job.polls_to_trips(
        spark,
        landing.read_deliveries(spark, source, source_format),
        _lookup(spark, elevations, addresses),
        publish_job.Warehouse.under(warehouse),
        settings,
        read_snapshots(spark, history) if history else None,
    )


def upsert_trips(
    spark: SparkSession,
    settings: Settings,
    source: str,
    warehouse: str,
    source_format: str = "json",
    output: str | None = None,
) -> None:
    """Merge landed polls, update the published trips and sessions, and report how the trips changed."""
    deliveries_df = landing.read_deliveries(spark, source, source_format)
    _write_or_show(
        publish_job.upsert_trips(
            deliveries_df, publish_job.Warehouse.under(warehouse), settings
        ),
        output,
    )


def propagate_backfill(
    spark: SparkSession,
    settings: Settings,
    elevations: str,
    addresses: str,
    warehouse: str,
    output: str | None = None,
) -> None:
    """Run the backfill, update the published trips and sessions, and report the places that changed."""
    lookup_df = _lookup(spark, elevations, addresses)
    tables = publish_job.Warehouse.under(warehouse)
    _write_or_show(
        publish_job.propagate_backfill(spark, lookup_df, tables, settings), output
    )


def publish_dashboard(
    spark: SparkSession,
    settings: Settings,
    snapshots: str,
    target: str,
    buckets: int = dashboard.DEFAULT_ROUTE_BUCKETS,
) -> None:
    """Publish trips, sessions, routes, calendars and timelines, optimized for lookups."""
    dashboard.publish_dashboard(
        read_snapshots(spark, snapshots), target, settings, buckets
    )


def stream_ingest(
    spark: SparkSession,
    source: str,
    snapshots: str,
    quarantine: str,
    source_format: str = "json",
    elevations: str | None = None,
    addresses: str | None = None,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Ingest polls as they land, enriching them with altitude and address if the response logs are given."""
    if bool(elevations) != bool(addresses):
        raise SystemExit("give both --elevations and --addresses, or neither")
    lookup_df = _lookup(spark, elevations, addresses) if elevations else None
    deliveries_df = landing.read_deliveries(
        spark, source, source_format, streaming=True
    )
    await_all(stream_polls(deliveries_df, snapshots, quarantine, lookup_df, interval))


def stream_merge(
    spark: SparkSession,
    source: str,
    snapshots: str,
    quarantine: str,
    source_format: str = "json",
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Merge polls into the snapshot table as they land, deduplicating by vehicle and poll time."""
    deliveries_df = landing.read_deliveries(
        spark, source, source_format, streaming=True
    )
    await_all([stream_merged_polls(deliveries_df, snapshots, quarantine, interval)])


def stream_lookup(
    spark: SparkSession,
    elevations: str,
    addresses: str,
    target: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Update the lookup table as elevation and geocoder responses land."""
    batches_df = landing.read_elevation_batches(spark, elevations, streaming=True)
    responses_df = landing.read_geocoder_responses(spark, addresses, streaming=True)
    await_all([current.stream_lookup_table(batches_df, responses_df, target, interval)])


def stream_status(
    spark: SparkSession,
    snapshots: str,
    target: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    buckets: int = current.DEFAULT_BUCKETS,
) -> None:
    """Update each vehicle's latest status as snapshots arrive."""
    await_all(
        [
            current.stream_latest_status(
                follow_snapshots(spark, snapshots), target, interval, buckets
            )
        ]
    )


def stream_hourly(
    spark: SparkSession,
    snapshots: str,
    target: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Update the fleet's hourly activity as snapshots arrive."""
    await_all([hourly.keep_hourly_activity(spark, snapshots, target, interval)])


def stream_trips(
    spark: SparkSession,
    settings: Settings,
    snapshots: str,
    target: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Update trips as snapshots arrive."""
    await_all([sequences.keep_trips(spark, snapshots, target, settings, interval)])


def stream_sessions(
    spark: SparkSession,
    settings: Settings,
    snapshots: str,
    target: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Update charging sessions as snapshots arrive."""
    await_all(
        [sequences.keep_charging_sessions(spark, snapshots, target, settings, interval)]
    )


def stream_outages(
    spark: SparkSession,
    settings: Settings,
    snapshots: str,
    target: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Update polling outages as snapshots arrive."""
    await_all(
        [sequences.keep_polling_outages(spark, snapshots, target, settings, interval)]
    )


def stream_home_events(
    spark: SparkSession,
    snapshots: str,
    chargers: str,
    target: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Update home arrival and departure events as snapshots arrive."""
    home_chargers_df = spark.read.schema(HOME_CHARGER_SCHEMA).parquet(chargers)
    await_all(
        [
            sequences.keep_home_events(
                spark, snapshots, target, home_chargers_df, interval
            )
        ]
    )


COMMANDS = [
    query,
    sql,
    ingest,
    compact,
    backfill,
    polls_to_trips,
    upsert_trips,
    propagate_backfill,
    publish_dashboard,
    stream_ingest,
    stream_merge,
    stream_lookup,
    stream_status,
    stream_hourly,
    stream_trips,
    stream_sessions,
    stream_outages,
    stream_home_events,
]

# These commands modify stored rows based on their age, so they require an explicit --as-of time.
COMMANDS_REQUIRING_AS_OF = (compact, backfill, polls_to_trips, propagate_backfill)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("voltrail").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return
    if "as_of" in options:
        options["settings"] = Settings(
            as_of=options.pop("as_of") or DEFAULTS.as_of, **dict(options.pop("set"))
        )
    command(SparkSession.getActiveSession() or build_session(), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="voltrail", description="Electric-vehicle telemetry analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name == "settings":
                subparser.add_argument(
                    "--as-of",
                    type=_instant,
                    required=command in COMMANDS_REQUIRING_AS_OF,
                    help="ISO time of now",
                )
                subparser.add_argument(
                    "--set",
                    type=_setting,
                    action="append",
                    default=[],
                    help="a setting, such as battery_kwh=58",
                )
            elif name in POSITIONAL_ARGS:
                subparser.add_argument(name, **OPTIONS[name])
            elif name != "spark":
                default_kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **default_kwargs, **OPTIONS[name]
                )
    return parser


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    field_types = {
        field.name: field.type
        for field in fields(Settings)
        if field.type in (int, float)
    }
    if name not in field_types:
        raise argparse.ArgumentTypeError(
            f"{name} is not one of {', '.join(field_types)}"
        )
    return name, field_types[name](value)


def _lookup(spark: SparkSession, elevations: str, addresses: str) -> DataFrame:
    batches_df = landing.read_elevation_batches(spark, elevations)
    return stage(
        build_coordinate_lookup(
            batches_df, landing.read_geocoder_responses(spark, addresses)
        )
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()
