"""Driving segments: continuous drives with their endpoints, trip ID and energy consumption.

Functions that take `runs` expect driving runs, optionally mixed with charging runs, which are passed through.
They use windows over a vehicle's full history. This is safe because the number of runs grows with how often
the vehicle drives and charges, not with the polling frequency.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltrail.distributed.runs import Measure, RunRule, find_runs, first, last
from voltrail.distributed.slices import (
    COPIES,
    next_known,
    previous_known,
    assign_slices,
)
from voltrail.functions.clock import whole_minutes
from voltrail.functions.numbers import zero_if_null, soc_to_kwh
from voltrail.operators.fixes import PLACE_FIELDS, fix
from voltrail.operators.signals import drives
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN

SEGMENT = "segment"
SEGMENT_KEY = [VEHICLE_ID_COLUMN, "segment_id"]
TRIP_KEY = [VEHICLE_ID_COLUMN, "trip_id"]

DRIVE_COLUMNS = [
    "start_time",
    "end_time",
    "duration_minutes",
    "distance_km",
    "start_soc",
    "end_soc",
    "avg_external_temp",
]
ENDPOINT_COLUMNS = [
    f"{side}_{field}" for side in ("start", "end") for field in PLACE_FIELDS
]
ENERGY_COLUMNS = ["soc_drop", "trip_soc_drop", "trip_km", "trip_kwh", "kwh_consumed"]


def driving_segments(status: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per drive above the minimum distance. Unused columns are pruned and never computed."""
    segments = with_segment_details(
        find_runs(assign_slices(status), segment_rule(settings)), settings
    )
    return segments.select(
        *SEGMENT_KEY, "trip_id", *DRIVE_COLUMNS, *ENDPOINT_COLUMNS, *ENERGY_COLUMNS
    )


def segment_rule(settings: Settings, with_places: bool = True) -> RunRule:
    """Build the run rule for drives, which start when the state changes to ignition on from another known state.

    Driving rows after a null state continue the previous drive, and polling gaps never split a drive.
    """
    temperature = F.col("external_temperature")
    return RunRule(
        kind=SEGMENT,
        inside=drives(),
        measures={
            "start_soc": Measure(first, "soc"),
            "end_soc": Measure(last, "soc"),
            "min_mileage": Measure(F.min, "mileage"),
            "max_mileage": Measure(F.max, "mileage"),
            "temperature_sum": Measure(F.sum, temperature * F.col(COPIES)),
            "temperature_readings": Measure(
                F.sum, F.when(temperature.isNotNull(), F.col(COPIES))
            ),
        },
        keep=F.col("max_mileage") - F.col("min_mileage") > settings.min_segment_km,
        landmark=F.when(F.lit(with_places), fix()),
    )


def is_segment() -> Column:
    """Return whether a run is a driving segment."""
    return F.col("kind") == SEGMENT


def is_trip_start(settings: Settings) -> Column:
    """Return whether a run is the first drive of a trip. Requires columns from `with_segment_details`."""
    follows_long_stop = (
        whole_minutes("previous_drive_end", "drive_start") > settings.trip_gap_minutes
    )
    return is_segment() & (F.isnull("previous_drive_end") | follows_long_stop)


def start_fix() -> Column:
    """Return the last GPS fix before a drive, or null if another drive lies between them.

    Requires columns from `with_segment_details`.
    """
    previous_fix = F.col("landmark_before")
    return F.when(previous_fix["time"] <= F.col("previous_drive_end"), None).otherwise(
        previous_fix
    )


def run_order_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by start time, with drives before charges on ties."""
    return Window.partitionBy(*keys).orderBy("start_time", F.desc("kind"))


def with_segment_details(runs: DataFrame, settings: Settings) -> DataFrame:
    """Add segment metrics, endpoints, trip IDs and energy consumption to the runs."""
    soc_drop = F.col("start_soc") - F.col("end_soc")
    runs_with_metrics = runs.withColumns(
        {
            "segment_id": F.when(is_segment(), F.col("run_id")),
            "drive_start": F.when(is_segment(), F.col("start_time")),
            "drive_end": F.when(is_segment(), F.col("end_time")),
            "duration_minutes": whole_minutes("start_time", "end_time"),
            "distance_km": F.when(
                is_segment(), F.col("max_mileage") - F.col("min_mileage")
            ),
            "soc_drop": F.when(is_segment(), soc_drop),
            "avg_external_temp": F.when(
                is_segment(), F.col("temperature_sum") / F.col("temperature_readings")
            ),
        }
    ).withColumns(
        {
            "previous_drive_end": previous_known(
                "drive_end", run_order_window(VEHICLE_ID_COLUMN)
            ),
            "next_drive_start": next_known(
                "drive_start", run_order_window(VEHICLE_ID_COLUMN)
            ),
        }
    )
    return _with_energy(
        _with_trip_ids(_with_endpoints(runs_with_metrics), settings), settings
    )


def _with_endpoints(runs: DataFrame) -> DataFrame:
    """Add each endpoint's location from the nearest GPS fix, or nulls if another drive lies between them."""
    next_fix = F.col("landmark_after")
    endpoints = {
        "start": start_fix(),
        "end": F.when(next_fix["time"] >= F.col("next_drive_start"), None).otherwise(
            next_fix
        ),
    }
    return runs.withColumns(
        {
            f"{side}_{field}": endpoints[side][field]
            for side in endpoints
            for field in PLACE_FIELDS
        }
    )


def _with_trip_ids(runs: DataFrame, settings: Settings) -> DataFrame:
    """Number each vehicle's trips from 1. A charge gets the ID of the last trip that started at or before it."""
    cumulative_window = run_order_window(VEHICLE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return runs.withColumn(
        "trip_id", F.count_if(is_trip_start(settings)).over(cumulative_window)
    )


def _with_energy(runs: DataFrame, settings: Settings) -> DataFrame:
    """Estimate energy from the drop in state of charge if it is at least `min_soc_drop`, otherwise from distance.

    A trip falls back to the configured consumption rate, and a segment to its trip's rate. Both methods can
    apply within one trip, so segment values may not sum to the trip total.
    """
    trip_window = run_order_window(*TRIP_KEY).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def measured_kwh(soc_drop_column: str) -> Column:
        return F.when(
            F.col(soc_drop_column) >= settings.min_soc_drop,
            soc_to_kwh(soc_drop_column, settings.battery_kwh),
        )

    fallback_kwh = F.col("trip_km") / 100 * settings.fallback_kwh_per_100km
    prorated_kwh = zero_if_null(
        F.try_divide(F.col("distance_km") * F.col("trip_kwh"), "trip_km")
    )
    return (
        runs.withColumns(
            {
                "trip_soc_drop": F.sum("soc_drop").over(trip_window),
                "trip_km": F.sum("distance_km").over(trip_window),
                "trip_start": F.min("drive_start").over(trip_window),
                "trip_end": F.max("drive_end").over(trip_window),
            }
        )
        .withColumn("trip_kwh", measured_kwh("trip_soc_drop").otherwise(fallback_kwh))
        .withColumn("kwh_consumed", measured_kwh("soc_drop").otherwise(prorated_kwh))
    )
