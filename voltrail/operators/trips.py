"""Aggregate driving segments separated by short stops into trips, including mid-trip charging sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.distributed.runs import find_runs
from voltrail.distributed.slices import assign_slices, spread_vehicles
from voltrail.functions.clock import whole_minutes
from voltrail.functions.numbers import total
from voltrail.operators.segments import (
    TRIP_KEY,
    with_segment_details,
    is_segment,
    segment_rule,
)
from voltrail.operators.sessions import (
    session_columns,
    session_rule,
    sessions_from_runs,
)
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.workspace import materialize

TRIP_ARRAY_COLUMNS = ["segments", "charge_sessions"]
CHARGING_COLUMNS = [
    "charging_duration_minutes",
    "parked_duration_minutes",
    "charge_sessions",
]

# Trip location columns and the struct fields of the `segments` array, in output schema order.
TRIP_PLACE_COLUMNS = [
    "start_latitude",
    "start_longitude",
    "end_latitude",
    "end_longitude",
    "start_altitude",
    "end_altitude",
    "start_city",
    "start_country",
    "end_city",
    "end_country",
]
SEGMENT_FIELDS = [
    "segment_id",
    "start_time",
    "end_time",
    "duration_minutes",
    "distance_km",
    "start_soc",
    "end_soc",
    "kwh_consumed",
    "start_latitude",
    "start_longitude",
    "start_city",
    "start_country",
    "end_latitude",
    "end_longitude",
    "end_city",
    "end_country",
    "avg_external_temp",
    "start_altitude",
    "end_altitude",
]


def trips(status: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per trip with distance, energy, locations, duration breakdown, segments and charging sessions.

    Segments and sessions are detected in a single pass over the snapshots, and sessions are assigned to trips by
    time order, so the plan has one large shuffle, one small shuffle and no join. A session is attributed in full
    to the trip during which it starts. `charge_sessions` is null for trips with no sessions.
    """
    runs = find_runs(
        assign_slices(status), segment_rule(settings), session_rule(settings)
    )
    return aggregate_trips(with_segment_details(runs, settings), settings)


def trips_without_charging(
    status: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return `trips` without `CHARGING_COLUMNS`, avoiding the cost of charging session detection."""
    runs = find_runs(assign_slices(status), segment_rule(settings))
    return aggregate_trips(
        with_segment_details(runs, settings), settings, with_charges=False
    )


def trips_and_sessions(
    status: DataFrame, settings: Settings = DEFAULTS, with_places: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return trips and charging sessions from a single, eagerly materialized pass over the snapshots.

    If `with_places` is False, the pass is cheaper and trip and segment locations are null.
    """
    history = assign_slices(status)
    runs = materialize(
        find_runs(history, segment_rule(settings, with_places), session_rule(settings))
    )
    detailed_runs = with_segment_details(spread_vehicles(runs, history), settings)
    return aggregate_trips(detailed_runs, settings), sessions_from_runs(runs, settings)


def charge_struct(settings: Settings) -> Column:
    """Build the struct for one element of a trip's `charge_sessions` array."""
    return F.struct(*session_columns(settings)).dropFields("latitude", "longitude")


def aggregate_trips(
    detailed_runs: DataFrame,
    settings: Settings,
    with_charges: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the runs from `with_segment_details` into trips. Columns in `keep` must be constant within a trip."""
    by_trip = detailed_runs.filter(F.col("start_time") <= F.col("trip_end")).groupBy(
        *TRIP_KEY, *keep
    )
    if not with_charges:
        return by_trip.agg(*_driving_aggregates(settings))

    aggregated = by_trip.agg(
        *_driving_aggregates(settings),
        total(F.when(~is_segment(), F.col("duration_minutes"))).alias(
            "charging_duration_minutes"
        ),
        F.sort_array(
            F.collect_list(F.when(~is_segment(), charge_struct(settings)))
        ).alias("charges"),
    )
    active_minutes = F.col("driving_duration_minutes") + F.col(
        "charging_duration_minutes"
    )
    return aggregated.withColumns(
        {
            "parked_duration_minutes": F.greatest(
                F.col("total_duration_minutes") - active_minutes, F.lit(0)
            ),
            "charge_sessions": F.when(F.size("charges") > 0, F.col("charges")),
        }
    ).drop("charges")


def _driving_aggregates(settings: Settings) -> list[Column]:
    """Build the aggregates over a trip's driving segments. Charging rows have a null `drive_start` and are ignored."""
    start = F.min("drive_start")
    end = F.max("drive_end")

    def get_endpoint_value(column_name: str) -> Column:
        agg_func = F.min_by if column_name.startswith("start_") else F.max_by
        return agg_func(column_name, "drive_start").alias(column_name)

    return [
        start.alias("start_time"),
        end.alias("end_time"),
        whole_minutes(start, end).alias("total_duration_minutes"),
        F.sum(F.when(is_segment(), F.col("duration_minutes"))).alias(
            "driving_duration_minutes"
        ),
        F.sum("distance_km").alias("distance_km"),
        get_endpoint_value("start_soc"),
        get_endpoint_value("end_soc"),
        F.any_value("trip_kwh").alias("kwh_consumed"),
        (F.any_value("trip_soc_drop") < settings.min_soc_drop).alias(
            "is_consumption_estimated"
        ),
        F.avg("avg_external_temp").alias("avg_external_temp"),
        *map(get_endpoint_value, TRIP_PLACE_COLUMNS),
        F.count("segment_id").alias("segment_count"),
        F.sort_array(
            F.collect_list(F.when(is_segment(), F.struct(*SEGMENT_FIELDS)))
        ).alias("segments"),
    ]
