"""Ingest polls from the landing zone into the snapshot table."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.distributed import scaled_shuffle_partitions, get_rows_per_task
from voltrail.distributed.day_files import distinct_in_files
from voltrail.distributed.slices import assign_slices, drop_duplicate_snapshots
from voltrail.operators import polls
from voltrail.sources import files
from voltrail.sources.landing import quarantine
from voltrail.sources.schemas import STATUS_DATE_COLUMN
from voltrail.sources.snapshots import (
    append_snapshots,
    insert_missing,
    add_missing_columns,
    evolve_table_schema,
)
from voltrail.sources.workspace import stage

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Counts of accepted and rejected poll records, and of rows appended to the table."""

    accepted: int
    rejected: int
    appended: int


def ingest_polls(
    deliveries: DataFrame, snapshot_table: str, quarantine_table: str
) -> LoadResult:
    """Append accepted records and quarantine the rest. The snapshot table is untouched if none are accepted.

    Not idempotent: redelivered polls are appended again. Use `merge_polls` if a batch may be loaded twice.
    """
    records = stage_records(deliveries)
    return _load(
        records,
        polls.accepted_snapshots(records),
        append_snapshots,
        snapshot_table,
        quarantine_table,
    )


def merge_polls(
    deliveries: DataFrame, snapshot_table: str, quarantine_table: str
) -> LoadResult:
    """Insert snapshots whose (vehicle, poll time) key is not in the table, however late they arrive. Idempotent."""
    records = stage_records(deliveries)
    return _load(
        records,
        polls.deduplicate_poll_snapshots(records),
        insert_missing,
        snapshot_table,
        quarantine_table,
    )


def merge_history(history: DataFrame, snapshot_table: str) -> int:
    """Deduplicate and insert historical snapshots from another source, and return the number inserted. Idempotent."""
    spark = history.sparkSession
    if not files.exists(spark, snapshot_table):
        deduplicate = partial(
            distinct_in_files,
            partition=STATUS_DATE_COLUMN,
            file_rows=get_rows_per_task(spark),
        )
        return append_snapshots(
            add_missing_columns(history), snapshot_table, deduplicate
        )
    evolve_table_schema(spark, snapshot_table)
    return insert_missing(
        add_missing_columns(drop_duplicate_snapshots(assign_slices(history))),
        snapshot_table,
    )


def stage_records(deliveries: DataFrame) -> DataFrame:
    """Parse the deliveries once and stage the records for reuse by all of a job's outputs."""
    return stage(polls.parse_poll_records(deliveries))


def _load(
    records: DataFrame,
    snapshots: DataFrame,
    write: Callable[[DataFrame, str], int],
    snapshot_table: str,
    quarantine_table: str,
) -> LoadResult:
    accepted, rejected = records.agg(
        F.count_if(polls.is_accepted()), F.count_if(polls.is_rejected())
    ).first()
    appended = 0
    if rejected:
        quarantine(polls.rejected_records(records), quarantine_table)
    if accepted:
        evolve_table_schema(records.sparkSession, snapshot_table)
        with scaled_shuffle_partitions(records.sparkSession, accepted):
            appended = write(add_missing_columns(snapshots), snapshot_table)
    logger.info(
        "%s: %d records accepted, %d rejected, %d rows appended",
        snapshot_table,
        accepted,
        rejected,
        appended,
    )
    return LoadResult(accepted, rejected, appended)
