"""Nightly backfill job that enriches snapshots with altitude and address.

The job maintains an enriched copy of the append-only snapshot table, so it never rewrites data that ingestion is
appending to. Each run rewrites only the date partitions with new rows or changed values.
"""

import logging
from datetime import UTC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.distributed import scaled_shuffle_partitions
from voltrail.operators import enrichment
from voltrail.settings import Settings
from voltrail.sources.schemas import (
    COORDINATE_COLUMNS,
    ENRICHMENT_COLUMNS,
    SNAPSHOT_KEY,
    STATUS_COLUMNS,
    STATUS_DATE_COLUMN,
    TIMESTAMP_COLUMN,
)
from voltrail.sources.snapshots import (
    open_compacted_table,
    filter_by_dates,
    read_snapshots,
)
from voltrail.sources.versioned import VersionedTable, partition_by_day
from voltrail.sources.workspace import materialize, stage

logger = logging.getLogger(__name__)

# Property keys of the enriched table: processed snapshot counts per day, and the report of every run.
ROWS_PER_DAY_KEY = "rows_per_day"
REPORTS = "reports"

REPORT_SCHEMA = (
    "as_of string, coordinates_found bigint, altitudes_resolved bigint, addresses_resolved bigint, "
    "fully_resolved bigint, rows_changed bigint, coordinates_left bigint"
)


class EnrichedSnapshots:
    """A view of all stored snapshots, including any values backfilled so far."""

    def __init__(
        self, spark: SparkSession, snapshot_table: str, enriched_table: str
    ) -> None:
        self.table = VersionedTable(
            spark, enriched_table, partition_by_day(TIMESTAMP_COLUMN)
        )
        self._stored = read_snapshots(spark, snapshot_table)
        # Row counts alone would miss late-arriving rows that offset the duplicates removed by compaction.
        compacted = open_compacted_table(spark, snapshot_table)
        counts = _count_rows_per_day(self._stored)
        self.rows_per_day = {
            day: [count, compacted.folder_of(day)] for day, count in counts.items()
        }
        processed = self.table.properties.get(ROWS_PER_DAY_KEY, {})
        self.grown_days = {
            day
            for day, fingerprint in self.rows_per_day.items()
            if processed.get(day) != fingerprint
        }

    def editions(self) -> dict[str, list]:
        """Return a fingerprint for each day that changes whenever its rows change."""
        return {
            day: [*fingerprint, self.table.folder_of(day)]
            for day, fingerprint in self.rows_per_day.items()
        }

    def read(self, days: set[str] | None = None) -> DataFrame:
        """Read the snapshots for the given ISO dates, or for all dates by default."""
        enriched_days = set(self.table.partitions)
        days = self.grown_days | enriched_days if days is None else days
        changed_days = days & self.grown_days
        df = filter_by_dates(self._stored, changed_days).select(STATUS_COLUMNS)
        if changed_days & enriched_days:
            df = _preserve_existing_enrichment(df, self.table.read(changed_days))
        return (
            df.unionByName(self.table.read(days - changed_days))
            if days - changed_days
            else df
        )


def run_backfill(
    spark: SparkSession,
    snapshot_table: str,
    lookup: DataFrame,
    enriched_table: str,
    settings: Settings,
) -> dict[str, int]:
    """Update the enriched table as of `settings.as_of` and return the run's counts.

    Only snapshots older than the backfill delay are eligible. If any eligible snapshot at a coordinate is incomplete,
    all eligible snapshots there take the lookup's values. The rows and the report are committed atomically, so an
    interrupted run is invisible to readers and can be retried. Rerunning a completed run is a no-op that keeps the
    original report. `lookup` is read twice and should be a materialized table.
    """
    snapshots = EnrichedSnapshots(spark, snapshot_table, enriched_table)
    with scaled_shuffle_partitions(
        spark, sum(count for count, _ in snapshots.rows_per_day.values())
    ):
        return _enrich(snapshots, lookup, settings)


def _enrich(
    snapshots: EnrichedSnapshots, lookup: DataFrame, settings: Settings
) -> dict[str, int]:
    preview = materialize(
        enrichment.preview_backfill(snapshots.read(), lookup, settings)
    )
    report = enrichment.backfill_report(preview).first().asDict()
    changes = preview.filter(F.col("rows_changed") > 0)
    days_to_write = snapshots.grown_days | _count_rows_per_day(changes).keys()

    reports = snapshots.table.properties.get(REPORTS, {})
    run_id = settings.as_of.astimezone(UTC).isoformat()
    if days_to_write or run_id not in reports:
        updates = stage(lookup.join(changes, COORDINATE_COLUMNS, "left_semi"))
        snapshots.table.replace(
            enrichment.apply_lookup(
                snapshots.read(days_to_write),
                updates,
                only_if=enrichment.is_old_enough_for_backfill(settings),
            ),
            days_to_write,
            {
                ROWS_PER_DAY_KEY: snapshots.rows_per_day,
                REPORTS: {run_id: report, **reports},
            },
        )
    logger.info(
        "backfill as of %s wrote %d days: %s", run_id, len(days_to_write), report
    )
    return report


def read_reports(spark: SparkSession, enriched_table: str) -> DataFrame:
    """Return one row per completed run, with its `as_of` timestamp and counts."""
    reports = VersionedTable(spark, enriched_table).properties.get(REPORTS, {})
    df = spark.createDataFrame(
        [{"as_of": run_id, **counts} for run_id, counts in reports.items()],
        REPORT_SCHEMA,
    )
    return df.withColumn("as_of", F.col("as_of").cast("timestamp"))


def _count_rows_per_day(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(F.col(STATUS_DATE_COLUMN).cast("string")).count().collect())


def _preserve_existing_enrichment(
    snapshots: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Merge enrichment values from previous runs into the snapshots, joining on the snapshot key."""
    existing = enriched.select(
        *SNAPSHOT_KEY, F.struct(*ENRICHMENT_COLUMNS).alias("earlier")
    ).distinct()
    return (
        snapshots.join(stage(existing), SNAPSHOT_KEY, "left")
        .withColumns(
            {name: F.coalesce(f"earlier.{name}", name) for name in ENRICHMENT_COLUMNS}
        )
        .select(snapshots.columns)
    )
