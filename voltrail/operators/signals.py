"""Vehicle state predicates for snapshots. String comparisons are exact: 'Charging' does not match 'charging'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recognized values of `state`, `is_charging`, `is_online` and `charging_type`.
DRIVING = "ignition_on"
PARKED = "parked"
CHARGING = "charging"
ONLINE = "online"
OFFLINE = "offline"
CURRENT_TYPES = ("ac", "dc")


def drives() -> Column:
    """Return whether the vehicle is driving, or null if its state is null."""
    return F.col("state") == DRIVING


def charges() -> Column:
    """Return whether the vehicle is charging; never null."""
    return F.col("is_charging").eqNullSafe(CHARGING)


def is_resting() -> Column:
    """Return whether the vehicle is parked and not charging; never null."""
    return F.col("state").eqNullSafe(PARKED) & ~charges()
