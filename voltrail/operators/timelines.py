"""Chronological timelines of drives and charging sessions, with the parked time between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.clock import MINUTE, elapsed, utc_date
from voltrail.functions.labels import place_label
from voltrail.operators.events import event_field, event_order_window, trip_events
from voltrail.operators.segments import SEGMENT, TRIP_KEY
from voltrail.operators.sessions import CHARGE
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import COORDINATE_COLUMNS, VEHICLE_ID_COLUMN


def trip_timeline(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build each trip's timeline of drives and en-route charging sessions. `df` holds either events or trips."""
    return _with_sequence_numbers(trip_events(df), TRIP_KEY, settings)


def day_timeline(
    df: DataFrame, sessions: DataFrame | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each vehicle's daily timeline, dating drives by their trip's start and charges by their own start.

    `df` holds either events or trips. Trips also require `sessions`, since they include only en-route charges.
    """
    if sessions is not None:
        drives = trip_events(df).filter(F.isnotnull("segment")).drop("charge")
        charges = sessions.select(
            VEHICLE_ID_COLUMN,
            F.struct(
                *sessions.drop(VEHICLE_ID_COLUMN, *COORDINATE_COLUMNS).columns
            ).alias("charge"),
        )
        df = drives.unionByName(charges, allowMissingColumns=True)
    dated_events = df.withColumn(
        "activity_date", utc_date(F.coalesce("charge.start_time", "trip_start"))
    )
    return _with_sequence_numbers(
        dated_events, [VEHICLE_ID_COLUMN, "activity_date"], settings
    )


def _with_sequence_numbers(
    events: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Number each timeline's events. Gaps are compared with the threshold unrounded but reported in whole minutes."""
    event_window = event_order_window(*keys)
    is_drive = F.isnotnull("segment")
    next_start = F.lead(event_field("start_time")).over(event_window)
    gap_minutes = elapsed(event_field("end_time"), next_start, MINUTE)

    def build_endpoint_label(side: str) -> Column:
        drive_label = place_label(f"segment.{side}_city", f"segment.{side}_country")
        return (
            F.when(is_drive, drive_label)
            .otherwise(place_label("charge.city", "charge.country"))
            .alias(f"{side}_place")
        )

    return events.select(
        *keys,
        F.row_number().over(event_window).alias("event_number"),
        F.when(is_drive, SEGMENT).otherwise(CHARGE).alias("event_type"),
        F.coalesce("segment.segment_id", "charge.session_id").alias("event_id"),
        *(
            event_field(name).alias(name)
            for name in ("start_time", "end_time", "duration_minutes")
        ),
        "segment.distance_km",
        F.coalesce("segment.kwh_consumed", "charge.kwh_added").alias("kwh"),
        build_endpoint_label("start"),
        build_endpoint_label("end"),
        F.when(gap_minutes > settings.parked_gap_minutes, F.floor(gap_minutes)).alias(
            "parked_minutes_after"
        ),
        next_start.isNull().alias("is_last"),
    )
