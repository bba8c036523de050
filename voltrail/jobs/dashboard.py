"""Serving tables for dashboard lookups by trip, month or day, without scanning the snapshots."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.distributed.slices import assign_slices, estimate_snapshot_count
from voltrail.functions.clock import utc_date
from voltrail.functions.numbers import total
from voltrail.operators.activity import DATE, activity_calendar
from voltrail.operators.routes import route_points, build_route_points
from voltrail.operators.segments import TRIP_KEY
from voltrail.operators.timelines import day_timeline
from voltrail.operators.trips import trips_and_sessions
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN
from voltrail.sources.versioned import (
    PartitionSpec,
    VersionedTable,
    partition_by_hash,
    partition_by_month,
    partition_by_value,
)
from voltrail.sources.workspace import stages_released

DEFAULT_ROUTE_BUCKETS = 16


def publish_dashboard(
    snapshots: DataFrame,
    base_path: str,
    settings: Settings = DEFAULTS,
    route_buckets: int = DEFAULT_ROUTE_BUCKETS,
) -> None:
    """Rebuild the five dashboard tables under `base_path` from the snapshots. Safe to rerun after an interruption.

    Each table is partitioned by its lookup key and sorted by vehicle so that lookups can skip row groups.
    """
    spark = snapshots.sparkSession

    def publish(
        name: str, df: DataFrame, spec: PartitionSpec, *sort_columns: str
    ) -> DataFrame:
        table = VersionedTable(
            spark,
            f"{base_path}/{name}",
            spec._replace(order=(VEHICLE_ID_COLUMN, *sort_columns)),
        )
        table.replace(df, properties={"route_buckets": route_buckets})
        return table.read()

    with stages_released(spark):
        history = assign_slices(snapshots)
        trips, sessions = trips_and_sessions(history, settings)
        trips = publish("trips", trips, partition_by_month("start_time"))
        sessions = publish(
            "charging_sessions", sessions, partition_by_month("start_time")
        )
        routes = route_points(build_route_points(history, trips, settings))
        publish(
            "routes",
            routes,
            partition_by_hash(route_buckets, VEHICLE_ID_COLUMN),
            "trip_id",
        )
        calendars = activity_calendar(trips, sessions, estimate_snapshot_count(history))
        publish("calendars", calendars, partition_by_value(f"trunc({DATE}, 'month')"))
        publish(
            "timelines",
            day_timeline(trips, sessions, settings),
            partition_by_value(DATE),
        )


class Dashboard:
    """Reader for the `publish_dashboard` tables. Each lookup scans one partition; an unknown key returns no rows."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark, self._folder = spark, base_path

    def table(self, name: str) -> VersionedTable:
        """Open the latest version of 'trips', 'charging_sessions', 'routes', 'calendars' or 'timelines'."""
        return VersionedTable(self._spark, f"{self._folder}/{name}")

    def route(self, vehicle_id: str, trip_id: int) -> DataFrame:
        """Return the route points of one trip, in order."""
        spec = partition_by_hash(
            self.table("routes").properties["route_buckets"], VEHICLE_ID_COLUMN
        )
        (bucket,) = (
            self._spark.range(1)
            .withColumn(VEHICLE_ID_COLUMN, F.lit(vehicle_id))
            .select(spec.partition)
            .first()
        )
        return (
            self._lookup("routes", bucket, vehicle_id)
            .filter(F.col("trip_id") == trip_id)
            .orderBy("point_number")
        )

    def calendar(self, vehicle_id: str, year: int, month: int) -> DataFrame:
        """Return one month of a vehicle's calendar. Each day's shading is relative to the vehicle's full history."""
        return self._lookup(
            "calendars", date(year, month, 1).isoformat(), vehicle_id
        ).orderBy("metric", DATE)

    def timeline(self, vehicle_id: str, day: date) -> DataFrame:
        """Return a vehicle's driving and charging events for one day, in order."""
        return self._lookup("timelines", day.isoformat(), vehicle_id).orderBy(
            "event_number"
        )

    def daily_contents(self) -> DataFrame:
        """Aggregate the five tables by vehicle and calendar day for reconciliation."""
        trips, sessions, routes, calendars, timelines = (
            self.table(name).read()
            for name in (
                "trips",
                "charging_sessions",
                "routes",
                "calendars",
                "timelines",
            )
        )
        point_counts = routes.groupBy(TRIP_KEY).agg(F.count("*").alias("points"))
        start_date = utc_date("start_time").alias(DATE)
        dfs = [
            calendars.select(VEHICLE_ID_COLUMN, DATE, "metric", "amount"),
            trips.join(point_counts, TRIP_KEY, "left").select(
                VEHICLE_ID_COLUMN, start_date, "trip_id", "points"
            ),
            sessions.select(VEHICLE_ID_COLUMN, start_date, "session_id"),
            timelines.select(VEHICLE_ID_COLUMN, DATE, "event_number"),
        ]
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        return combined.groupBy(VEHICLE_ID_COLUMN, DATE).agg(
            total(F.when(F.col("metric") == "km", F.col("amount")))
            .cast("long")
            .alias("distance_km"),
            total(F.when(F.col("metric") == "kwh", F.col("amount"))).alias("kwh_added"),
            F.count("trip_id").alias("trip_count"),
            F.count("session_id").alias("session_count"),
            F.count("event_number").alias("timeline_events"),
            total("points").alias("route_points"),
            (F.count("trip_id") - F.count("points")).alias("trips_without_route"),
        )

    def _lookup(self, name: str, partition: str, vehicle_id: str) -> DataFrame:
        return (
            self.table(name)
            .read([partition])
            .filter(F.col(VEHICLE_ID_COLUMN) == vehicle_id)
        )
