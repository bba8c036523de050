"""Hourly, daily and monthly activity aggregates. Each trip or session is attributed in full to its UTC start date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed import spread
from voltrail.distributed.slices import SUMMARY_FRACTION
from voltrail.functions.clock import HOUR, period_start, utc_date
from voltrail.functions.numbers import (
    clamp,
    round_float_noise,
    zero_if_null,
    per_100km,
    total,
)
from voltrail.operators.signals import OFFLINE, charges, drives
from voltrail.sources.schemas import SNAPSHOT_KEY, TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN

DATE = "activity_date"

# Calendar metrics mapped to their daily columns, and the minimum heatmap intensity for an active day.
CALENDAR_METRICS = {"km": "distance_km", "kwh": "kwh_added"}
MIN_INTENSITY = 0.2


def daily_distance(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and distance by vehicle and start date."""
    return trips.groupBy(VEHICLE_ID_COLUMN, _start_date()).agg(
        F.count("*").alias("trip_count"), F.sum("distance_km").alias("distance_km")
    )


def daily_charging(sessions: DataFrame) -> DataFrame:
    """Aggregate session count and energy added by vehicle and start date."""
    return sessions.groupBy(VEHICLE_ID_COLUMN, _start_date()).agg(
        F.count("*").alias("session_count"), total("kwh_added").alias("kwh_added")
    )


def fleet_daily_activity(
    trips: DataFrame, sessions: DataFrame, snapshot_count: int = 0
) -> DataFrame:
    """Compute fleet-wide driving and charging totals for every day from the first active day to the last.

    `snapshot_count` is the row count of the source history and is only used to choose the number of partitions.
    """
    metric_columns = ["trip_count", "distance_km", "session_count", "kwh_added"]
    active_days = (
        _daily_activity(trips, sessions, snapshot_count)
        .groupBy(DATE)
        .agg(
            F.count("*").alias("active_vehicles"),
            *(F.sum(name).alias(name) for name in metric_columns),
        )
    )
    return _fill_missing_days(active_days, keys=[])


def rolling_daily_stats(
    trips: DataFrame, windows: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute each vehicle's rolling distance and efficiency for every day from its first trip to its last."""
    daily_totals = trips.groupBy(VEHICLE_ID_COLUMN, _start_date()).agg(
        F.sum("distance_km").alias("km"), F.sum("kwh_consumed").alias("kwh")
    )
    all_days = _fill_missing_days(daily_totals, keys=[VEHICLE_ID_COLUMN]).withColumn(
        "day_number", F.unix_date(DATE)
    )

    def rolling_sum(name: str, n_days: int) -> Column:
        return F.sum(name).over(
            Window.partitionBy(VEHICLE_ID_COLUMN)
            .orderBy("day_number")
            .rangeBetween(1 - n_days, 0)
        )

    def rolling_efficiency(n_days: int) -> Column:
        return per_100km(rolling_sum("kwh", n_days), rolling_sum("km", n_days))

    return all_days.select(
        VEHICLE_ID_COLUMN,
        DATE,
        *(rolling_sum("km", n_days).alias(f"km_{n_days}d") for n_days in windows),
        *(
            rolling_efficiency(n_days).alias(f"efficiency_{n_days}d")
            for n_days in windows
        ),
    )


def activity_calendar(
    trips: DataFrame, sessions: DataFrame, snapshot_count: int = 0
) -> DataFrame:
    """Build a Monday-first calendar heatmap with one row per vehicle, metric and day of each active month.

    `intensity` is the day's value relative to the vehicle's all-time daily maximum, or null if there was no activity.
    `snapshot_count` is the row count of the source history and is only used to choose the number of partitions.
    """
    day = F.col(DATE)
    month = F.col("month_start")
    amount = F.col("amount")
    metrics = [
        F.struct(
            F.lit(metric).alias("metric"), F.col(name).cast("double").alias("amount")
        )
        for metric, name in CALENDAR_METRICS.items()
    ]
    active_months = (
        _daily_activity(trips, sessions, snapshot_count)
        .transform(spread, snapshot_count * SUMMARY_FRACTION, VEHICLE_ID_COLUMN)
        .select(VEHICLE_ID_COLUMN, DATE, F.inline(F.array(*metrics)))
        .groupBy(
            VEHICLE_ID_COLUMN, "metric", F.trunc(DATE, "month").alias("month_start")
        )
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day, amount))).alias("amounts"),
            F.max(amount).alias("peak"),
        )
        .withColumn(
            "peak", F.max("peak").over(Window.partitionBy(VEHICLE_ID_COLUMN, "metric"))
        )
    )
    return (
        active_months.withColumn(DATE, F.explode(F.sequence(month, F.last_day(month))))
        .withColumn("amount", zero_if_null(F.try_element_at("amounts", day)))
        .select(
            VEHICLE_ID_COLUMN,
            DATE,
            "metric",
            F.floor((F.dayofmonth(day) - 1 + F.weekday(month)) / 7)
            .cast("int")
            .alias("week_index"),
            F.weekday(day).alias("weekday_index"),
            amount,
            F.when(
                round_float_noise(amount) > 0,
                clamp(F.try_divide(amount, "peak"), MIN_INTENSITY, 1.0),
            ).alias("intensity"),
        )
    )


def hourly_activity(status: DataFrame) -> DataFrame:
    """Count distinct snapshots and reporting, driving, charging and offline vehicles per clock hour."""
    conditions = {
        "driving": drives(),
        "charging": charges(),
        "offline": F.col("is_online") == OFFLINE,
    }
    per_vehicle = (
        status.select(
            *SNAPSHOT_KEY,
            *(condition.alias(name) for name, condition in conditions.items()),
        )
        .distinct()
        .groupBy(
            period_start(TIMESTAMP_COLUMN, HOUR).alias("hour_start"), VEHICLE_ID_COLUMN
        )
        .agg(
            F.count("*").alias("snapshots"),
            *(F.max(name).alias(name) for name in conditions),
        )
    )
    return per_vehicle.groupBy("hour_start").agg(
        F.sum("snapshots").alias("snapshots"),
        F.count("*").alias("vehicles"),
        *(F.count_if(name).alias(f"{name}_vehicles") for name in conditions),
    )


def _start_date() -> Column:
    return utc_date("start_time").alias(DATE)


def _daily_activity(
    trips: DataFrame, sessions: DataFrame, snapshot_count: int
) -> DataFrame:
    estimated_rows = snapshot_count * SUMMARY_FRACTION
    join_keys = [VEHICLE_ID_COLUMN, DATE]
    driving = daily_distance(trips)
    charging = daily_charging(spread(sessions, estimated_rows, VEHICLE_ID_COLUMN))
    return (
        spread(driving, estimated_rows, *join_keys)
        .join(spread(charging, estimated_rows, *join_keys), join_keys, "full")
        .fillna(0)
    )


def _fill_missing_days(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Zero-fill the gaps in a daily series. Each window partition has one row per day, regardless of fleet size."""
    next_date = F.lead(DATE).over(Window.partitionBy(*keys).orderBy(DATE))
    metric_columns = [name for name in daily_df.columns if name not in (*keys, DATE)]
    return (
        daily_df.withColumn("covers_until", F.coalesce(F.date_sub(next_date, 1), DATE))
        .select(
            *keys,
            *metric_columns,
            F.posexplode(F.sequence(DATE, "covers_until")).alias("days_idle", DATE),
        )
        .withColumns(
            {
                name: F.when(F.col("days_idle") == 0, F.col(name)).otherwise(0)
                for name in metric_columns
            }
        )
        .select(*keys, DATE, *metric_columns)
    )
