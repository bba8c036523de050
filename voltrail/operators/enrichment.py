"""Enrich snapshots with altitude and address from the lookup table."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.clock import utc_date
from voltrail.functions.geo import has_position, rounded_degrees
from voltrail.functions.numbers import total
from voltrail.operators.lookups import resolved
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import (
    ADDRESS_COLUMNS,
    COORDINATE_COLUMNS,
    ENRICHMENT_COLUMNS,
    SNAPSHOT_KEY,
    STATUS_DATE_COLUMN,
    TIMESTAMP_COLUMN,
)
from voltrail.sources.workspace import stage


def is_old_enough_for_backfill(settings: Settings) -> Column:
    """Return whether a snapshot is older than the backfill cutoff."""
    return F.col(TIMESTAMP_COLUMN) < F.lit(settings.settled_before)


def find_incomplete_positions(
    status: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rounded coordinate of each snapshot before the cutoff with a null altitude or address field."""
    return status.filter(
        has_position() & is_old_enough_for_backfill(settings) & _is_incomplete()
    ).select(_rounded_coordinate())


def find_backfill_candidates(
    status: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct coordinates to request from the lookup services."""
    return find_incomplete_positions(status, settings).distinct()


def find_hot_coordinates(
    status: DataFrame, settings: Settings = DEFAULTS, min_share: float = 0.0015
) -> DataFrame:
    """Return the coordinates that account for at least `min_share` of the incomplete snapshots.

    Partial aggregation collapses hot keys before the shuffle, which keeps exact counts cheap.
    Despite its name, `estimated_rows` is exact.
    """
    counts = (
        find_incomplete_positions(status, settings)
        .groupBy(COORDINATE_COLUMNS)
        .agg(F.count("*").alias("estimated_rows"))
    )
    return counts.filter(
        F.col("estimated_rows")
        >= counts.agg(F.sum("estimated_rows")).scalar() * min_share
    )


def apply_lookup(
    snapshots: DataFrame, lookup: DataFrame, only_if: Column | None = None
) -> DataFrame:
    """Overwrite each altitude and address column where the lookup has a resolved value for the row's coordinate.

    Preserves the row count and never overwrites a value with null. `snapshots` may be a streaming DataFrame.
    `lookup` must have one row per coordinate and should be staged, so that Spark can broadcast it if it is small
    and split skewed partitions otherwise.
    """
    is_eligible = has_position() if only_if is None else has_position() & only_if
    # Ineligible rows would all share a null join key, so salt their longitude key to avoid skew.
    join_keys = {
        "lookup_latitude": F.when(is_eligible, rounded_degrees("latitude")),
        "lookup_longitude": F.when(is_eligible, rounded_degrees("longitude")).otherwise(
            F.hash(*SNAPSHOT_KEY)
        ),
    }
    lookup_values = lookup.select(
        *(F.col(name).alias(f"lookup_{name}") for name in COORDINATE_COLUMNS),
        *_new_values(),
    )
    return (
        snapshots.withColumns(join_keys)
        .join(lookup_values, list(join_keys), "left")
        .withColumns({name: _coalesce_new_value(name) for name in ENRICHMENT_COLUMNS})
        .select(snapshots.columns)
    )


def preview_backfill(
    status: DataFrame, lookup: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the changes a backfill would make, per candidate coordinate and day.

    Candidates come from a scan that skips complete rows. When there are few, Spark filters out all other coordinates
    before the shuffle. Snapshots are pre-aggregated by coordinate, day and stored values, so a hot coordinate
    contributes only a few rows to the join.
    """
    snapshot_counts = (
        status.filter(has_position() & is_old_enough_for_backfill(settings))
        .groupBy(
            *_rounded_coordinate(),
            utc_date(TIMESTAMP_COLUMN).alias(STATUS_DATE_COLUMN),
            *ENRICHMENT_COLUMNS,
        )
        .agg(F.count("*").alias("snapshots"))
        .join(
            stage(find_backfill_candidates(status, settings)),
            COORDINATE_COLUMNS,
            "left_semi",
        )
    )
    has_changes = reduce(
        operator.or_,
        (
            ~_coalesce_new_value(name).eqNullSafe(F.col(name))
            for name in ENRICHMENT_COLUMNS
        ),
    )
    stays_incomplete = reduce(
        operator.or_,
        (_coalesce_new_value(name).isNull() for name in ENRICHMENT_COLUMNS),
    )
    return (
        snapshot_counts.join(
            lookup.select(*COORDINATE_COLUMNS, *_new_values()),
            COORDINATE_COLUMNS,
            "left",
        )
        .groupBy(*COORDINATE_COLUMNS, STATUS_DATE_COLUMN)
        .agg(
            F.max(F.isnotnull("new_altitude")).alias("has_altitude"),
            F.max(
                sum(F.isnotnull(f"new_{name}").cast("int") for name in ADDRESS_COLUMNS)
            ).alias("address_parts"),
            total(F.when(has_changes, F.col("snapshots"))).alias("rows_changed"),
            F.max(stays_incomplete).alias("stays_incomplete"),
        )
    )


def backfill_report(preview: DataFrame) -> DataFrame:
    """Summarise `preview_backfill` in one row: coordinates found, resolved and still incomplete, and rows changed."""
    per_coordinate = preview.groupBy(
        *COORDINATE_COLUMNS, "has_altitude", "address_parts"
    ).agg(
        F.sum("rows_changed").alias("rows_changed"),
        F.max("stays_incomplete").alias("stays_incomplete"),
    )
    return per_coordinate.agg(
        F.count("*").alias("coordinates_found"),
        F.count_if("has_altitude").alias("altitudes_resolved"),
        F.count_if(F.col("address_parts") > 0).alias("addresses_resolved"),
        F.count_if(
            F.col("has_altitude") & (F.col("address_parts") == len(ADDRESS_COLUMNS))
        ).alias("fully_resolved"),
        total("rows_changed").alias("rows_changed"),
        F.count_if("stays_incomplete").alias("coordinates_left"),
    )


def _rounded_coordinate() -> list[Column]:
    return [rounded_degrees(name).alias(name) for name in COORDINATE_COLUMNS]


def _is_incomplete() -> Column:
    return reduce(operator.or_, map(F.isnull, ENRICHMENT_COLUMNS))


def _new_values() -> list[Column]:
    return [resolved(name).alias(f"new_{name}") for name in ENRICHMENT_COLUMNS]


def _coalesce_new_value(name: str) -> Column:
    return F.coalesce(f"new_{name}", name)
