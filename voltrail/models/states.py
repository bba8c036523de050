"""Infer whether a vehicle was driving when its state is missing or was overwritten."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.distributed.neighbours import with_neighbours
from voltrail.distributed.slices import assign_slices
from voltrail.functions.clock import MINUTE, elapsed
from voltrail.functions.geo import distance_m, has_position, position
from voltrail.functions.numbers import clamp
from voltrail.models.classification import level, split_by_label, with_predicted_label
from voltrail.operators.polls import POLL_INTERVAL_MINUTES
from voltrail.operators.signals import DRIVING, ONLINE, PARKED, charges
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import COORDINATE_COLUMNS, SNAPSHOT_KEY, TIMESTAMP_COLUMN

STATES = (PARKED, DRIVING)

# Upper bound on GPS jitter for a stationary vehicle.
POSITION_NOISE_M = 100


def restore_vehicle_state(
    status: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict 'ignition_on' or 'parked' for every distinct snapshot from the deltas to its neighbouring readings.

    The features never include the `state` of this or any other snapshot.
    """
    reading = F.struct(TIMESTAMP_COLUMN, "soc", *COORDINATE_COLUMNS)
    neighbours_df = with_neighbours(
        assign_slices(status),
        before={"previous": reading, "previous_mileage": F.col("mileage")},
        after={"next": reading, "next_mileage": F.col("mileage")},
    )
    features = F.array(
        level(charges()),
        level(F.col("is_online") == ONLINE),
        level(has_position()),
        *_neighbour_delta_features("previous"),
        *_neighbour_delta_features("next"),
    )
    split = split_by_label("state", STATES, TIMESTAMP_COLUMN, settings)
    features_df = neighbours_df.select(
        *SNAPSHOT_KEY, split, "state", features.alias("levels")
    )
    return with_predicted_label(
        features_df, "state", STATES, "predicted_state", max_depth=6
    )


def _neighbour_delta_features(side: str) -> list[Column]:
    neighbour = F.col(side)
    return [
        level(clamp(F.abs(F.col(f"{side}_mileage") - F.col("mileage")), 0, 2)),
        level(F.signum(neighbour["soc"] - F.col("soc"))),
        level(distance_m(position(), neighbour) > POSITION_NOISE_M),
        level(
            F.abs(elapsed(TIMESTAMP_COLUMN, neighbour[TIMESTAMP_COLUMN], MINUTE))
            > 3 * POLL_INTERVAL_MINUTES
        ),
    ]
