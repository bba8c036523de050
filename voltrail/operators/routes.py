"""Build trip routes from the GPS positions recorded during and around each trip."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.distributed import polylines
from voltrail.distributed.neighbours import with_neighbours, with_rows_before
from voltrail.distributed.slices import (
    COPIES,
    SLICE,
    replicate_intervals_per_slice,
    assign_slices,
    explode_copies,
)
from voltrail.functions.clock import MINUTE, add_seconds
from voltrail.functions.geo import distance_m, has_position, has_real_position, position
from voltrail.functions.numbers import total
from voltrail.operators.segments import TRIP_KEY
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import (
    COORDINATE_COLUMNS,
    STATUS_DATE_COLUMN,
    TIMESTAMP_COLUMN,
    VEHICLE_ID_COLUMN,
)
from voltrail.sources.workspace import materialize, stage

POINT_FIELDS = [*COORDINATE_COLUMNS, "altitude"]

# About 200 metres, which is less than the line width on a map of the whole trip.
SIMPLIFY_TOLERANCE_DEGREES = 0.002


def build_route_points(
    status: DataFrame, trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Eagerly compute the sliced positions of every route, as input for the other route functions.

    A route includes positions from shortly before the trip starts to shortly after it ends. If there are none, it
    falls back to a straight line between the endpoints, provided both are known. The range join is keyed on vehicle
    and slice, so each position is compared with at most a dozen trips and high-volume days are spread across tasks.
    """
    endpoint_columns = [
        f"{side}_{field}"
        for side in ("start", "end")
        for field in ("time", *POINT_FIELDS)
    ]
    trips = stage(trips.select(*TRIP_KEY, *endpoint_columns))
    padding_seconds = settings.route_pad_minutes * MINUTE
    padded_bounds = add_seconds("start_time", -padding_seconds).alias(
        "opens"
    ), add_seconds("end_time", padding_seconds).alias("closes")
    history = assign_slices(status)
    route_positions = materialize(
        history.filter(has_position())
        .join(
            replicate_intervals_per_slice(
                history, trips.select(*TRIP_KEY, *padded_bounds)
            ),
            [SLICE, VEHICLE_ID_COLUMN],
        )
        .filter(F.col(TIMESTAMP_COLUMN).between(F.col("opens"), F.col("closes")))
        .select(
            *TRIP_KEY,
            SLICE,
            TIMESTAMP_COLUMN,
            COPIES,
            *POINT_FIELDS,
            F.lit(False).alias("is_fallback"),
        )
    )
    return route_positions.unionByName(
        _build_fallback_routes(
            trips.join(
                route_positions.select(TRIP_KEY).distinct(), TRIP_KEY, "left_anti"
            )
        )
    )


def get_trip_positions(
    status: DataFrame,
    vehicle_id: str,
    start: datetime,
    end: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return time-ordered positions from `read_snapshots` for a trip whose route is not yet published.

    Partition pruning limits the scan to the trip's dates, and the vehicle and time filters are pushed down.
    """
    padding = timedelta(minutes=settings.route_pad_minutes)
    padded_start = start.astimezone(UTC) - padding
    padded_end = end.astimezone(UTC) + padding
    in_time_range = F.col(STATUS_DATE_COLUMN).between(
        padded_start.date(), padded_end.date()
    ) & F.col(TIMESTAMP_COLUMN).between(padded_start, padded_end)
    trip_snapshots = status.filter(
        (F.col(VEHICLE_ID_COLUMN) == vehicle_id) & in_time_range & has_position()
    )
    return trip_snapshots.select(TIMESTAMP_COLUMN, *POINT_FIELDS).orderBy(
        TIMESTAMP_COLUMN
    )


def route_points(route_positions: DataFrame) -> DataFrame:
    """Return one row per point, numbered from 1 along each route. Duplicate snapshots produce duplicate points."""
    return explode_copies(with_rows_before(route_positions, TRIP_KEY)).select(
        *TRIP_KEY,
        (F.col("rows_before") + F.col("copy_index") + 1).alias("point_number"),
        F.when(~F.col("is_fallback"), F.col(TIMESTAMP_COLUMN)).alias("point_time"),
        *POINT_FIELDS,
        "is_fallback",
    )


def route_maps(route_positions: DataFrame) -> DataFrame:
    """Return each route's centre, endpoints and full path. For very dense routes, see `simplify_routes`."""
    sorted_points = F.sort_array(
        F.collect_list(F.struct(TIMESTAMP_COLUMN, COPIES, position().alias("position")))
    )
    path = F.flatten(
        F.transform(
            sorted_points,
            lambda point: F.array_repeat(point["position"], point[COPIES].cast("int")),
        )
    )
    return route_positions.groupBy(TRIP_KEY).agg(
        F.sum(COPIES).alias("point_count"),
        *(
            (F.sum(F.col(name) * F.col(COPIES)) / F.sum(COPIES)).alias(f"center_{name}")
            for name in COORDINATE_COLUMNS
        ),
        *(
            F.min_by(name, TIMESTAMP_COLUMN).alias(f"first_{name}")
            for name in COORDINATE_COLUMNS
        ),
        *(
            F.max_by(name, TIMESTAMP_COLUMN).alias(f"last_{name}")
            for name in COORDINATE_COLUMNS
        ),
        F.max("is_fallback").alias("is_fallback"),
        path.alias("path"),
    )


def route_climb(route_positions: DataFrame) -> DataFrame:
    """Compute each route's length, ascent and descent. Net altitude change alone misses climbs on a round trip."""
    lag_columns = {
        "previous_position": position(),
        "previous_altitude": F.col("altitude"),
    }
    legs = with_neighbours(
        route_positions.filter(has_real_position()),
        before=lag_columns,
        keys=TRIP_KEY,
        keep_repeats=True,
    )
    altitude_delta = F.col("altitude") - F.coalesce("previous_altitude", "altitude")
    return legs.groupBy(TRIP_KEY).agg(
        (total(distance_m(F.col("previous_position"), position())) / 1000).alias(
            "traced_km"
        ),
        F.sum(F.when(altitude_delta < 0, 0.0).otherwise(altitude_delta)).alias(
            "ascent_m"
        ),
        F.sum(F.when(altitude_delta >= 0, 0.0).otherwise(-altitude_delta)).alias(
            "descent_m"
        ),
        F.min("altitude").alias("min_altitude"),
        F.max("altitude").alias("max_altitude"),
    )


def simplify_routes(
    points: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each polyline from `route_points`. Dropped points are within `tolerance` of the simplified route."""
    return polylines.simplify(
        materialize(points.select(*TRIP_KEY, *polylines.POINT_COLUMNS)),
        TRIP_KEY,
        tolerance,
    )


def _build_fallback_routes(trips: DataFrame) -> DataFrame:
    def build_endpoint(side: str) -> Column:
        fields = [F.col(f"{side}_{field}").alias(field) for field in POINT_FIELDS]
        return F.struct(F.col(f"{side}_time").alias(TIMESTAMP_COLUMN), *fields)

    has_endpoints = has_position("start_latitude", "start_longitude") & has_position(
        "end_latitude", "end_longitude"
    )
    return trips.filter(has_endpoints).select(
        *TRIP_KEY,
        F.col("start_time").alias(SLICE),
        F.lit(1).cast("long").alias(COPIES),
        F.lit(True).alias("is_fallback"),
        F.inline(F.array(build_endpoint("start"), build_endpoint("end"))),
    )
