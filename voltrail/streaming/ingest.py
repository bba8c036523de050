"""Streaming ingestion of polls from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltrail.jobs.ingest import merge_polls
from voltrail.operators import polls
from voltrail.operators.enrichment import apply_lookup
from voltrail.sources import files
from voltrail.sources.schemas import STATUS_DATE_COLUMN
from voltrail.sources.snapshots import add_missing_columns, with_status_date
from voltrail.sources.workspace import stage
from voltrail.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    start_append_stream,
    start_foreach_batch,
)


def stream_polls(
    deliveries: DataFrame,
    snapshot_table: str,
    quarantine_table: str,
    lookup: DataFrame | None = None,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Start streams that append valid records to the snapshot table and rejected records to the quarantine.

    Each output has its own query and checkpoint, so both are written exactly once across restarts. If `lookup` is
    given, snapshots are enriched with its altitudes and addresses as of stream start, ahead of the nightly backfill.
    The two tables must never have any other writer.
    """
    for table in (snapshot_table, quarantine_table):
        files.check_appendable(deliveries.sparkSession, table, by_file_sink=True)
    records = polls.parse_poll_records(deliveries)
    snapshots = add_missing_columns(polls.accepted_snapshots(records))
    if lookup is not None:
        snapshots = apply_lookup(snapshots, stage(lookup))
    return [
        start_append_stream(
            with_status_date(snapshots),
            snapshot_table,
            interval,
            partition_by=[STATUS_DATE_COLUMN],
        ),
        start_append_stream(
            polls.rejected_records(records), quarantine_table, interval
        ),
    ]


def stream_merged_polls(
    deliveries: DataFrame,
    snapshot_table: str,
    quarantine_table: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a stream that inserts snapshots whose (vehicle, poll time) key is not yet in the table.

    This reads existing keys for each micro-batch, but deduplicates redelivered polls and can continue from a bulk load.
    """

    def process_batch(batch: DataFrame) -> None:
        merge_polls(batch, snapshot_table, quarantine_table)

    return start_foreach_batch(deliveries, snapshot_table, interval, process_batch)
