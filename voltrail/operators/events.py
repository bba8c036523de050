"""Build a flat table of drive and charge events, and report charging stops on trips.

Trips hold their events in nested arrays, which suits a stored table. Reports with one row per event use this module
instead, to avoid collecting arrays only to explode them again.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltrail.distributed.runs import find_runs
from voltrail.distributed.slices import assign_slices
from voltrail.functions.labels import place_label
from voltrail.functions.numbers import zero_if_null
from voltrail.operators.segments import (
    TRIP_KEY,
    with_segment_details,
    is_segment,
    segment_rule,
)
from voltrail.operators.sessions import session_rule
from voltrail.operators.trips import SEGMENT_FIELDS, charge_struct
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN


def vehicle_events(
    status: DataFrame, settings: Settings = DEFAULTS, with_charges: bool = True
) -> DataFrame:
    """Return one row per drive or charge, with the same `segment` or `charge` struct used in trip arrays.

    Each row also has the trip's `trip_id`, `trip_start`, `trip_end` and `is_consumption_estimated`. These are
    null for charges outside a trip.
    """
    rules = (
        [segment_rule(settings), session_rule(settings)]
        if with_charges
        else [segment_rule(settings)]
    )
    is_estimated = F.col("trip_soc_drop") < settings.min_soc_drop
    trip_columns = {name: F.col(name) for name in ("trip_id", "trip_start", "trip_end")}
    is_on_trip = F.col("start_time") <= F.col("trip_end")
    return with_segment_details(
        find_runs(assign_slices(status), *rules), settings
    ).select(
        VEHICLE_ID_COLUMN,
        *(
            F.when(is_on_trip, value).alias(name)
            for name, value in trip_columns.items()
        ),
        F.when(is_on_trip, is_estimated).alias("is_consumption_estimated"),
        F.when(is_segment(), F.struct(*SEGMENT_FIELDS)).alias("segment"),
        F.when(~is_segment(), charge_struct(settings) if with_charges else None).alias(
            "charge"
        ),
    )


def trip_events(df: DataFrame) -> DataFrame:
    """Return the events that belong to a trip, from either `vehicle_events` output or trips with nested arrays.

    Array elements with a null `start_time` are dropped.
    """
    if "segments" not in df.columns:
        return df.filter(F.isnotnull("trip_id"))
    segment_events = _array_to_events("segments", "segment")
    charge_events = _array_to_events("charge_sessions", "charge")
    return df.select(
        *TRIP_KEY,
        F.col("start_time").alias("trip_start"),
        F.col("end_time").alias("trip_end"),
        "is_consumption_estimated",
        F.inline(
            F.concat(segment_events, charge_events)
            if "charge_sessions" in df.columns
            else segment_events
        ),
    )


def event_order_window(*partition_keys: str) -> WindowSpec:
    """Return a window ordered by event start time, with drives before charges on ties."""
    return Window.partitionBy(*partition_keys).orderBy(
        event_field("start_time"), F.isnull("segment")
    )


def event_field(name: str) -> Column:
    """Return a shared field from whichever of the `segment` and `charge` structs is set."""
    return F.coalesce(F.col("segment")[name], F.col("charge")[name])


def trip_charges(df: DataFrame) -> DataFrame:
    """Return one row per en-route charge, numbered within its trip. `df` may contain events or trips."""
    return (
        trip_events(df)
        .filter(F.isnotnull("charge"))
        .select(
            VEHICLE_ID_COLUMN,
            "charge.session_id",
            "trip_id",
            F.row_number().over(event_order_window(*TRIP_KEY)).alias("charge_number"),
            *(
                f"charge.{name}"
                for name in ("start_time", "end_time", "duration_minutes", "kwh_added")
            ),
            (F.col("charge.end_time") > F.col("trip_end")).alias("outlasts_trip"),
        )
    )


def charging_stops(df: DataFrame) -> DataFrame:
    """Return each en-route charge with its location, power, state of charge and distances to the adjacent stops.

    The trip's start and end count as stops. A drive's full distance is attributed to the leg in which it starts.
    `df` may contain events or trips.
    """
    event_window = event_order_window(*TRIP_KEY)
    distance_sum = F.sum("segment.distance_km")
    trip_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        trip_events(df)
        .withColumns(
            {
                "km_so_far": zero_if_null(distance_sum.over(event_window)),
                "trip_km": distance_sum.over(trip_window),
            }
        )
        .filter(F.isnotnull("charge"))
        .select(
            VEHICLE_ID_COLUMN,
            "charge.session_id",
            "trip_id",
            "charge.start_time",
            "charge.duration_minutes",
            place_label("charge.city", "charge.country").alias("place"),
            *(
                f"charge.{name}"
                for name in (
                    "charging_type",
                    "max_charging_power",
                    "start_soc",
                    "end_soc",
                )
            ),
            "charge.kwh_added",
            (F.col("km_so_far") - F.lag("km_so_far", 1, 0).over(event_window)).alias(
                "km_before"
            ),
            (
                F.coalesce(F.lead("km_so_far").over(event_window), "trip_km")
                - F.col("km_so_far")
            ).alias("km_after"),
        )
    )


def _array_to_events(column: str, kind: str) -> Column:
    def to_event(element: Column) -> Column:
        return F.struct(
            *(
                (element if name == kind else F.lit(None)).alias(name)
                for name in ("segment", "charge")
            )
        )

    valid_elements = F.filter(
        F.coalesce(column, F.array()), lambda element: element["start_time"].isNotNull()
    )
    return F.transform(valid_elements, to_event)
