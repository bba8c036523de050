"""Group GPS positions into charging sites and frequent destinations, and match them to nearby addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed.clusters import cluster_by_radius, cluster_by_density
from voltrail.distributed.nearest import find_nearest_place
from voltrail.functions.clock import whole_minutes
from voltrail.functions.geo import has_real_position
from voltrail.functions.numbers import zero_if_null
from voltrail.operators.lookups import resolved
from voltrail.operators.segments import TRIP_KEY
from voltrail.operators.sessions import SESSION_KEY
from voltrail.sources.schemas import COORDINATE_COLUMNS, VEHICLE_ID_COLUMN
from voltrail.sources.workspace import materialize


def charging_sites(sessions: DataFrame, link_radius_m: float = 50.0) -> DataFrame:
    """Assign each session with a position to a site, using single-linkage clustering across all vehicles.

    A site is identified by the key of its earliest session.
    """
    located_sessions = materialize(
        sessions.filter(has_real_position()).select(
            *SESSION_KEY, "start_time", *COORDINATE_COLUMNS
        )
    )
    clustered_sessions = materialize(cluster_by_radius(located_sessions, link_radius_m))
    earliest_session = F.min(F.struct("start_time", *SESSION_KEY))
    sites = clustered_sessions.groupBy("cluster").agg(
        *(earliest_session[name].alias(f"site_{name}") for name in SESSION_KEY),
        F.count("*").alias("site_sessions"),
        F.count_distinct(VEHICLE_ID_COLUMN).alias("site_vehicles"),
        *(F.avg(name).alias(f"site_{name}") for name in COORDINATE_COLUMNS),
    )
    # Materialize both sides so adaptive query execution can split partitions skewed by busy sites.
    return (
        clustered_sessions.select(*SESSION_KEY, "cluster")
        .join(materialize(sites), "cluster")
        .drop("cluster")
    )


def find_frequent_places(
    trips: DataFrame, radius_m: float = 150.0, min_visits: int = 3
) -> DataFrame:
    """Cluster each vehicle's trip destinations and flag the one with the longest total stay as its likely home."""
    next_start = F.lead("start_time").over(
        Window.partitionBy(VEHICLE_ID_COLUMN).orderBy("trip_id")
    )
    arrivals = trips.select(
        *TRIP_KEY,
        *(F.col(f"end_{name}").alias(name) for name in COORDINATE_COLUMNS),
        zero_if_null(whole_minutes("end_time", next_start)).alias("stay_minutes"),
    ).filter(has_real_position())
    stay_rank_window = Window.partitionBy(VEHICLE_ID_COLUMN).orderBy(
        F.desc("stay_minutes"), "place_id"
    )
    return (
        cluster_by_density(
            materialize(arrivals),
            radius_m,
            min_visits,
            keys=[VEHICLE_ID_COLUMN],
            row_id="trip_id",
        )
        .groupBy(VEHICLE_ID_COLUMN, F.col("cluster").alias("place_id"))
        .agg(
            F.count("*").alias("visits"),
            *(F.avg(name).alias(name) for name in COORDINATE_COLUMNS),
            F.sum("stay_minutes").alias("stay_minutes"),
        )
        .withColumn("is_likely_home", F.row_number().over(stay_rank_window) == 1)
    )


def find_nearest_known_address(
    candidates: DataFrame, lookup: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Match each candidate without a city to the nearest coordinate with one, or nulls if none is within `radius_m`."""
    known_addresses = materialize(
        lookup.filter(resolved("city").isNotNull()).select(
            *COORDINATE_COLUMNS, "city", "country", "altitude"
        )
    )
    unresolved = materialize(
        candidates.join(known_addresses, COORDINATE_COLUMNS, "left_anti")
    )
    place = F.col("place")
    return unresolved.join(
        find_nearest_place(unresolved, known_addresses, radius_m),
        COORDINATE_COLUMNS,
        "left",
    ).select(
        *COORDINATE_COLUMNS,
        *(place[name].alias(f"source_{name}") for name in COORDINATE_COLUMNS),
        "distance_m",
        *(place[name].alias(name) for name in ("city", "country", "altitude")),
    )
