"""Detect outages, when a vehicle stops reporting. Trips and charges during an outage are not recorded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.distributed import steps
from voltrail.distributed.slices import assign_slices
from voltrail.functions import ColumnOrName
from voltrail.functions.clock import HOUR, elapsed, whole_minutes
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN
from voltrail.sources.workspace import materialize


def polling_outages(status: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each vehicle's outages. `resumed_at` is null for outages still ongoing at the fleet's latest poll."""
    slice_steps = materialize(cut_silences(status, settings))
    ongoing = find_ongoing_outages(get_last_seen(slice_steps), settings)
    return find_closed_outages(slice_steps, settings).unionByName(ongoing)


def cut_silences(status: DataFrame, settings: Settings) -> DataFrame:
    """Detect reporting gaps within each vehicle-day slice (the first phase of `polling_outages`)."""
    return steps.extract_slice_steps(assign_slices(status), [], is_outage(settings))


def find_closed_outages(slice_steps: DataFrame, settings: Settings) -> DataFrame:
    """Link steps across daily slices and return outages that have ended (the second phase of `polling_outages`)."""
    return steps.link_steps_across_slices(slice_steps, is_outage(settings)).select(
        VEHICLE_ID_COLUMN,
        F.col("earlier.time").alias("last_seen"),
        F.col("later.time").alias("resumed_at"),
        whole_minutes("earlier.time", "later.time").alias("silent_minutes"),
    )


def get_last_seen(slice_steps: DataFrame) -> DataFrame:
    """Return each vehicle's latest snapshot timestamp as `last_seen`."""
    return slice_steps.groupBy(VEHICLE_ID_COLUMN).agg(
        F.max("later.time").alias("last_seen")
    )


def find_ongoing_outages(last_seen: DataFrame, settings: Settings) -> DataFrame:
    """Return outages still ongoing at the fleet's latest timestamp, given the output of `get_last_seen`."""
    return (
        last_seen.withColumn(
            "fleet_last_seen", last_seen.agg(F.max("last_seen")).scalar()
        )
        .filter(is_outage(settings, "last_seen", "fleet_last_seen"))
        .select(
            VEHICLE_ID_COLUMN,
            "last_seen",
            F.lit(None).cast("timestamp").alias("resumed_at"),
            whole_minutes("last_seen", "fleet_last_seen").alias("silent_minutes"),
        )
    )


def is_outage(
    settings: Settings,
    start: ColumnOrName = "earlier.time",
    end: ColumnOrName = "later.time",
) -> Column:
    """Return whether the gap between two timestamps (by default, those of a step) exceeds `outage_hours`."""
    return elapsed(start, end, HOUR) > settings.outage_hours
