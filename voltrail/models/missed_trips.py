"""Reconstruct the driving and charging that occurred during telemetry outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed.neighbours import timestamped_value, with_neighbours
from voltrail.distributed.slices import assign_slices
from voltrail.distributed.steps import find_steps
from voltrail.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    second_of_day,
    add_seconds,
)
from voltrail.functions.geo import distance_m, has_real_position, position
from voltrail.functions.numbers import (
    clamp,
    is_plausible_soc,
    per_100km,
    per_hour,
    soc_to_kwh,
)
from voltrail.models.consumption import MAX_PLAUSIBLE_KMH
from voltrail.models.profiles import trips_per_active_day
from voltrail.operators.outages import is_outage
from voltrail.operators.polls import POLL_INTERVAL_MINUTES
from voltrail.operators.signals import charges, drives
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN

# Fallback values for vehicles with no trip or charging history.
DEFAULT_USAGE_PROFILE = {
    "usual_kmh": 50.0,
    "usual_trip_km": 30.0,
    "usual_trips_per_day": 2.0,
    "usual_departure_hour": 8,
    "usual_kw": 11.0,
}

# Approximate ratio of road distance to straight-line distance, and the minimum distance that counts as a drive.
DETOUR_FACTOR = 1.3
MIN_DRIVE_KM = 1.0


def reconstruct_missed_trips(
    status: DataFrame,
    trips: DataFrame,
    sessions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Infer up to one drive event and one charge event per outage from the change in the vehicle's readings.

    Distance comes from the odometer, falling back to the change in position if the odometer is missing or implausible.
    Energy charged is the estimated driving consumption minus the drop in state of charge (SoC). Durations, trip
    count and the most likely first departure are estimated from the vehicle's usage profile. `is_partly_recorded`
    flags a drive or charge that spans the outage and is therefore already partly counted in `trips` or `sessions`.
    """
    outages = (
        _find_outages(status, settings)
        .join(_build_usage_profiles(trips, sessions), VEHICLE_ID_COLUMN, "left")
        .fillna(
            {
                **DEFAULT_USAGE_PROFILE,
                "usual_kwh_per_100km": settings.fallback_kwh_per_100km,
            }
        )
        .withColumn(
            "driven_kwh", F.col("driven_km") / 100 * F.col("usual_kwh_per_100km")
        )
    )
    return outages.select(
        VEHICLE_ID_COLUMN,
        F.col("earlier.time").alias("last_seen"),
        F.col("later.time").alias("resumed_at"),
        F.col("earlier.city").alias("from_city"),
        F.col("later.city").alias("to_city"),
        F.inline(
            F.array_compact(
                F.array(_infer_missed_drive(), _infer_missed_charge(settings))
            )
        ),
    )


def _find_outages(status: DataFrame, settings: Settings) -> DataFrame:
    """Find long gaps between snapshots with a valid reading, and add `soc_rise`, `driven_km` and its `evidence`.

    Each sensor's delta is taken between its last value before the outage and its first value after it. The delta is
    prorated by duration across all outages between those readings and any long period of polls missing that sensor.
    """
    readings = {
        "mileage": F.when(F.col("mileage") > 0, F.col("mileage")),
        "soc": F.when(is_plausible_soc("soc"), F.col("soc")),
        "position": F.when(has_real_position(), position()),
    }
    timestamped = {name: timestamped_value(value) for name, value in readings.items()}
    history = assign_slices(status).withColumns(
        {**timestamped, "drives": drives(), "charges": charges()}
    )
    before, after = (
        {f"{side}_{name}": F.col(name) for name in readings}
        for side in ("last", "next")
    )
    neighbours_df = with_neighbours(
        history.dropna(how="all", subset=list(readings)),
        before,
        after,
        keep_repeats=True,
    )
    filled_columns = {
        name: F.coalesce(current, name) for name, current in (before | after).items()
    }
    steps = find_steps(
        neighbours_df.withColumns(filled_columns),
        [*filled_columns, "city", "drives", "charges"],
        is_outage(settings),
    )

    start = {name: F.col("earlier")[f"last_{name}"] for name in readings}
    end = {name: F.col("later")[f"next_{name}"] for name in readings}
    gap_hours = {
        name: elapsed(start[name]["time"], end[name]["time"], HOUR) for name in readings
    }
    duration_hours = elapsed("earlier.time", "later.time", HOUR)

    def proration_factor(name: str) -> Column:
        total_outage_hours = F.sum(duration_hours).over(
            Window.partitionBy(VEHICLE_ID_COLUMN, start[name]["time"])
        )
        return duration_hours / F.greatest(
            total_outage_hours, gap_hours[name] - 2 * settings.outage_hours
        )

    odometer_km = end["mileage"]["value"] - start["mileage"]["value"]
    position_km = (
        distance_m(start["position"]["value"], end["position"]["value"])
        / 1000
        * DETOUR_FACTOR
    )
    is_odometer_plausible = odometer_km.between(
        0, gap_hours["mileage"] * MAX_PLAUSIBLE_KMH
    )
    is_position_plausible = position_km <= gap_hours["position"] * MAX_PLAUSIBLE_KMH
    driven_km = F.when(is_odometer_plausible, odometer_km * proration_factor("mileage"))
    return steps.repartition(VEHICLE_ID_COLUMN).withColumns(
        {
            "driven_km": driven_km.when(
                is_position_plausible, position_km * proration_factor("position")
            ).otherwise(0.0),
            "evidence": F.when(is_odometer_plausible, "odometer").otherwise("position"),
            "soc_rise": (end["soc"]["value"] - start["soc"]["value"])
            * proration_factor("soc"),
            "silent_minutes": elapsed("earlier.time", "later.time", MINUTE),
        }
    )


def _build_usage_profiles(trips: DataFrame, sessions: DataFrame) -> DataFrame:
    kmh = per_hour("distance_km", "driving_duration_minutes")
    is_measured = ~F.col("is_consumption_estimated")
    # The odometer also counts the driving before a segment's first poll and after its last: one interval on average.
    unpolled_km = F.col("segment_count") * kmh * POLL_INTERVAL_MINUTES / 60
    driving_stats = (
        trips.filter(kmh <= MAX_PLAUSIBLE_KMH)
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(
            F.percentile(kmh, 0.5, F.col("distance_km")).alias("usual_kmh"),
            F.median(F.col("distance_km") + unpolled_km).alias("usual_trip_km"),
            trips_per_active_day().alias("usual_trips_per_day"),
            F.mode(
                F.floor(second_of_day("start_time") / HOUR), deterministic=True
            ).alias("usual_departure_hour"),
            F.median(
                F.when(is_measured, per_100km("kwh_consumed", "distance_km"))
            ).alias("usual_kwh_per_100km"),
        )
    )
    valid_sessions = sessions.filter(F.col("kwh_added") > 0)
    charging_stats = valid_sessions.groupBy(VEHICLE_ID_COLUMN).agg(
        F.median(per_hour("kwh_added", "duration_minutes")).alias("usual_kw")
    )
    return driving_stats.join(charging_stats, VEHICLE_ID_COLUMN, "full")


def _infer_missed_drive() -> Column:
    minutes = F.least(F.try_divide("driven_km", "usual_kmh") * 60, "silent_minutes")
    usual_departure_offset = F.pmod(
        F.col("usual_departure_hour") * HOUR - second_of_day("earlier.time"), F.lit(DAY)
    )
    max_offset = elapsed("earlier.time", "later.time", SECOND) - minutes * MINUTE
    departure_offset = F.when(F.col("earlier.drives"), 0).otherwise(
        clamp(usual_departure_offset, 0, max_offset)
    )
    # Use the geometric mean, since extra distance comes partly from more trips and partly from longer ones.
    trips_by_distance = F.try_divide("driven_km", "usual_trip_km")
    trips_by_time = F.col("usual_trips_per_day") * elapsed(
        "earlier.time", "later.time", DAY
    )
    event = _event_struct(
        "drive",
        evidence=F.col("evidence"),
        distance_km=F.col("driven_km"),
        kwh=F.col("driven_kwh"),
        minutes=minutes,
        trip_count=F.greatest(
            F.round(F.sqrt(trips_by_distance * trips_by_time)), F.lit(1)
        ),
        likely_departure=add_seconds("earlier.time", departure_offset),
        spans_outage=F.col("earlier.drives") & F.col("later.drives"),
    )
    return F.when(F.col("driven_km") >= MIN_DRIVE_KM, event)


def _infer_missed_charge(settings: Settings) -> Column:
    kwh = soc_to_kwh("soc_rise", settings.battery_kwh) + F.col("driven_kwh")
    # Driving consumption is only an estimate, so the threshold includes a margin for its error.
    min_kwh = (
        soc_to_kwh(F.lit(settings.min_soc_drop), settings.battery_kwh)
        + F.col("driven_kwh") / 5
    )
    event = _event_struct(
        "charge",
        evidence=F.lit("charge_level"),
        distance_km=F.lit(None),
        kwh=kwh,
        minutes=F.least(F.try_divide(kwh, "usual_kw") * 60, "silent_minutes"),
        trip_count=F.lit(None),
        likely_departure=F.lit(None),
        spans_outage=F.col("earlier.charges") & F.col("later.charges"),
    )
    return F.when(kwh >= min_kwh, event)


def _event_struct(
    event_type: str,
    *,
    evidence: Column,
    distance_km: Column,
    kwh: Column,
    minutes: Column,
    trip_count: Column,
    likely_departure: Column,
    spans_outage: Column,
) -> Column:
    return F.struct(
        F.lit(event_type).alias("event_type"),
        evidence.alias("evidence"),
        distance_km.cast("double").alias("distance_km"),
        kwh.alias("kwh"),
        F.floor(minutes).alias("duration_minutes"),
        trip_count.cast("long").alias("trip_count"),
        likely_departure.cast("timestamp").alias("likely_departure"),
        spans_outage.eqNullSafe(True).alias("is_partly_recorded"),
    )
