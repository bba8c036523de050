"""Dashboard list and detail views for trips and charging sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions.clock import format_time_of_day, date_text
from voltrail.functions.labels import place_label, short_place_label
from voltrail.functions.numbers import (
    round_one_decimal,
    zero_if_null,
    per_100km,
    per_hour,
)
from voltrail.operators.events import trip_events
from voltrail.operators.segments import SEGMENT_KEY, TRIP_KEY
from voltrail.operators.sessions import SESSION_KEY
from voltrail.sources.schemas import VEHICLE_ID_COLUMN

RECENT_LIMIT = 100
PAGE_SIZE = 20


def get_latest_events(events: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Return the fleet's latest trips or sessions, ranked from 1. The limit is applied before ranking."""
    newest_first = [F.desc("start_time"), F.asc(VEHICLE_ID_COLUMN)]
    rank = F.row_number().over(Window.orderBy(*newest_first))
    return (
        events.orderBy(*newest_first)
        .limit(limit)
        .select(rank.alias("recency_rank"), "*")
    )


def trip_log(trips: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Format each vehicle's latest trips for display. `is_estimated` flags energy values that were not measured."""
    return (
        _with_recency_rank(trips)
        .filter(F.col("recency") <= limit)
        .select(
            *TRIP_KEY,
            date_text("start_time").alias("trip_date"),
            format_time_of_day("start_time").alias("departure"),
            format_time_of_day("end_time").alias("arrival"),
            short_place_label("start_city", "start_country").alias("origin"),
            short_place_label("end_city", "end_country").alias("destination"),
            "distance_km",
            F.col("total_duration_minutes").alias("duration_minutes"),
            round_one_decimal("kwh_consumed").alias("energy_kwh"),
            round_one_decimal(per_100km("kwh_consumed", "distance_km")).alias(
                "efficiency"
            ),
            F.col("is_consumption_estimated").eqNullSafe(True).alias("is_estimated"),
        )
    )


def trip_history_pages(trips: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each vehicle's full trip history, newest first."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    trip_count = F.count("*").over(Window.partitionBy(VEHICLE_ID_COLUMN))
    return _with_recency_rank(trips).select(
        *TRIP_KEY,
        F.ceil(F.col("recency") / page_size).cast("int").alias("page_number"),
        ((F.col("recency") - 1) % page_size + 1).alias("row_on_page"),
        F.ceil(trip_count / page_size).cast("int").alias("page_count"),
        "start_time",
        short_place_label("end_city", "end_country").alias("destination"),
        "total_duration_minutes",
        "distance_km",
        "kwh_consumed",
        per_100km("kwh_consumed", "distance_km").alias("kwh_per_100km"),
    )


def trip_history_page(
    trips: DataFrame, page_number: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of each vehicle's trip history."""
    return trip_history_pages(trips, page_size).filter(
        F.col("page_number") == page_number
    )


def trip_details(trips: DataFrame) -> DataFrame:
    """Return a summary of each trip: its date, distance and duration breakdown."""
    return trips.select(
        *TRIP_KEY,
        date_text("start_time", "MMM dd, yyyy").alias("date_text"),
        "start_time",
        "end_time",
        "distance_km",
        *(
            F.col(f"{state}_duration_minutes").alias(f"{state}_minutes")
            for state in ("driving", "charging", "parked")
        ),
    )


def trip_detail(trips: DataFrame, vehicle_id: str, trip_id: int) -> DataFrame:
    """Return the summary of a single trip. The vehicle filter is pushed down to the snapshot scan."""
    return trip_details(
        trips.filter(
            (F.col(VEHICLE_ID_COLUMN) == vehicle_id) & (F.col("trip_id") == trip_id)
        )
    )


def segment_details(df: DataFrame) -> DataFrame:
    """Return per-segment display metrics from events or trips. Null altitude, temperature and speed default to 0."""
    segments = trip_events(df).filter(F.isnotnull("segment"))
    return segments.select(*TRIP_KEY, "is_consumption_estimated", "segment.*").select(
        *SEGMENT_KEY,
        "trip_id",
        place_label("start_city", "start_country").alias("origin"),
        place_label("end_city", "end_country").alias("destination"),
        "distance_km",
        "duration_minutes",
        "kwh_consumed",
        "start_soc",
        "end_soc",
        zero_if_null(per_100km("kwh_consumed", "distance_km")).alias("kwh_per_100km"),
        zero_if_null(per_hour("distance_km", "duration_minutes")).alias(
            "avg_speed_kmh"
        ),
        (zero_if_null("end_altitude") - zero_if_null("start_altitude")).alias(
            "elevation_change_m"
        ),
        zero_if_null("avg_external_temp").alias("avg_temp"),
        F.col("is_consumption_estimated").eqNullSafe(True).alias("is_estimated"),
    )


def charging_log(sessions: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Format each vehicle's latest charging sessions for display."""
    return (
        _with_recency_rank(sessions)
        .filter(F.col("recency") <= limit)
        .select(
            *SESSION_KEY,
            F.concat_ws(
                " ", date_text("start_time"), format_time_of_day("start_time")
            ).alias("start_text"),
            place_label("city", "country").alias("place"),
            "duration_minutes",
            "start_soc",
            "end_soc",
            round_one_decimal("kwh_added").alias("kwh_added"),
            round_one_decimal("max_charging_power").alias("max_charging_power"),
            "charging_type",
        )
    )


def _with_recency_rank(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "recency",
        F.row_number().over(
            Window.partitionBy(VEHICLE_ID_COLUMN).orderBy(F.desc("start_time"))
        ),
    )
