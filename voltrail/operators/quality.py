"""Data quality checks and cleaning for stored snapshots and the trips derived from them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.distributed.neighbours import timestamped_value, with_neighbours
from voltrail.distributed.slices import COPIES, is_repeat, assign_slices
from voltrail.functions.clock import HOUR, elapsed
from voltrail.functions.geo import (
    distance_m,
    has_position,
    has_real_position,
    has_valid_coordinates,
    position,
)
from voltrail.functions.numbers import is_plausible_soc, zero_if_null
from voltrail.operators.signals import DRIVING, OFFLINE, PARKED
from voltrail.sources.schemas import (
    COORDINATE_COLUMNS,
    ENRICHMENT_COLUMNS,
    TIMESTAMP_COLUMN,
    VEHICLE_ID_COLUMN,
)

# Below this average speed between two readings, a vehicle counts as stationary. This filters out sensor drift.
MIN_MOVING_KMH = 3


def audit_status(status: DataFrame) -> DataFrame:
    """Count distinct snapshots, duplicate rows and snapshots failing each quality check, per vehicle."""
    failure_conditions = {
        "null_states": F.isnull("state"),
        "overwritten_states": F.col("state") == F.col("address_state"),
        "null_socs": F.isnull("soc"),
        "invalid_socs": ~F.col("soc").between(0, 100),
        "half_positions": F.isnull("latitude") != F.isnull("longitude"),
        "invalid_positions": has_position()
        & ~(has_real_position() & has_valid_coordinates()),
    }
    history = assign_slices(status).withColumns(failure_conditions)
    flagged = with_neighbours(
        history, {"previous_mileage": F.col("mileage")}, keep_repeats=True
    ).withColumns(
        {
            "is_original": ~is_repeat(),
            "odometer_rollbacks": F.col("mileage") < F.col("previous_mileage"),
        }
    )
    is_original = F.col("is_original")
    return flagged.groupBy(VEHICLE_ID_COLUMN).agg(
        F.count_if(is_original).alias("snapshots"),
        (F.sum(COPIES) - F.count_if(is_original)).alias("repeated_rows"),
        *(
            F.count_if(is_original & F.col(name)).alias(name)
            for name in (*failure_conditions, "odometer_rollbacks")
        ),
    )


def repair_readings(status: DataFrame) -> DataFrame:
    """Deduplicate snapshots and clean readings that distort trips. The output is sliced, ready for any operator.

    Invalid state of charge (SoC) values and positions are set to null, as is mileage that is not positive or falls
    outside the range of two non-decreasing neighbours. States are trimmed and lowercased. A missing or unrecognized
    state is imputed as driving if the odometer or position shows movement both before and after the snapshot, and
    as parked otherwise, so it neither splits a drive nor merges two.
    """
    normalized_state = F.lower(F.trim("state"))
    is_valid_position = has_real_position() & has_valid_coordinates()
    cleaned = assign_slices(status).withColumns(
        {
            "soc": F.when(is_plausible_soc("soc"), F.col("soc")),
            "mileage": F.when(F.col("mileage") > 0, F.col("mileage")),
            "state": F.when(
                normalized_state.isin(DRIVING, PARKED, OFFLINE), normalized_state
            ),
            "is_charging": F.lower(F.trim("is_charging")),
            COPIES: F.lit(1).cast("long"),
            **{
                name: F.when(is_valid_position, F.col(name))
                for name in (*COORDINATE_COLUMNS, *ENRICHMENT_COLUMNS)
            },
        }
    )
    mileage = F.col("mileage")
    previous_mileage = F.col("previous_odometer.value")
    next_mileage = F.col("next_odometer.value")
    sensors = {
        "odometer": timestamped_value(mileage),
        "place": timestamped_value(F.when(has_position(), position())),
    }
    lag_columns, lead_columns = (
        {f"{side}_{name}": value for name, value in sensors.items()}
        for side in ("previous", "next")
    )

    def is_moving(
        sensor: str, km_between: Callable[[Column, Column], Column]
    ) -> Column:
        previous = F.col(f"previous_{sensor}")
        current = sensors[sensor]
        following = F.col(f"next_{sensor}")
        moving_before, moving_after = (
            km_between(start["value"], end["value"])
            >= MIN_MOVING_KMH * elapsed(start["time"], end["time"], HOUR)
            for start, end in (
                (previous, F.coalesce(current, following)),
                (F.coalesce(current, previous), following),
            )
        )
        return moving_before & moving_after

    has_movement = is_moving("odometer", lambda a, b: b - a) | is_moving(
        "place", lambda a, b: distance_m(a, b) / 1000
    )
    repairs = {
        "mileage": F.when(
            (previous_mileage <= next_mileage)
            & ~mileage.between(previous_mileage, next_mileage),
            None,
        ).otherwise(mileage),
        "state": F.coalesce("state", F.when(has_movement, DRIVING).otherwise(PARKED)),
        "is_charging": F.coalesce("is_charging", "previous_is_charging"),
    }
    cleaned_with_neighbours = with_neighbours(
        cleaned,
        {**lag_columns, "previous_is_charging": F.col("is_charging")},
        lead_columns,
    )
    return cleaned_with_neighbours.withColumns(repairs).select(cleaned.columns)


def reconcile_odometer(status: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare each vehicle's odometer distance with its total trip distance.

    Positive `unexplained_km` is distance missed by polling. A negative value means faulty readings inflated the trips.
    """
    reading_time = F.when(F.isnotnull("mileage"), F.col(TIMESTAMP_COLUMN))
    odometers = status.groupBy(VEHICLE_ID_COLUMN).agg(
        F.min_by("mileage", reading_time).alias("first_mileage"),
        F.max_by("mileage", reading_time).alias("last_mileage"),
    )
    trip_totals = trips.groupBy(VEHICLE_ID_COLUMN).agg(
        F.sum("distance_km").alias("driven_km")
    )
    odometer_km = F.col("last_mileage") - F.col("first_mileage")
    trip_km = zero_if_null("driven_km")
    return odometers.join(trip_totals, VEHICLE_ID_COLUMN, "left").select(
        *odometers.columns,
        odometer_km.alias("odometer_km"),
        trip_km.alias("trip_km"),
        (odometer_km - trip_km).alias("unexplained_km"),
        F.when(odometer_km > 0, trip_km / odometer_km).alias("coverage"),
    )
