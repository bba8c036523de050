"""Latest status and recent usage statistics for each vehicle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.clock import DAY, format_time_of_day, date_text, elapsed
from voltrail.functions.geo import has_position
from voltrail.functions.labels import format_decimal, title_case, format_with_unit
from voltrail.functions.numbers import zero_if_null, per_100km, soc_to_kwh
from voltrail.operators.signals import PARKED
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import (
    COORDINATE_COLUMNS,
    TIMESTAMP_COLUMN,
    VEHICLE_ID_COLUMN,
)
from voltrail.sources.workspace import materialize

LATEST_COLUMNS = [
    TIMESTAMP_COLUMN,
    "soc",
    "mileage",
    "external_temperature",
    *COORDINATE_COLUMNS,
    "is_charging",
    "is_online",
    "state",
]

WEEK_DAYS = 7
MONTH_DAYS = 30


def latest_status(status: DataFrame) -> DataFrame:
    """Return each vehicle's latest snapshot, preserving nulls. The result can be merged with further snapshots."""
    latest_snapshot = F.max_by(F.struct(*LATEST_COLUMNS), TIMESTAMP_COLUMN).alias(
        "newest"
    )
    return (
        _latest_snapshot_candidates(status.select(VEHICLE_ID_COLUMN, *LATEST_COLUMNS))
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(latest_snapshot)
        .select(VEHICLE_ID_COLUMN, "newest.*")
    )


def mark_fleet_latest(latest: DataFrame) -> DataFrame:
    """Add `is_fleet_latest`, true only for the most recent row. Ties are broken by the lowest vehicle ID."""
    latest = materialize(latest)
    latest_vehicle_id = (
        latest.orderBy(F.desc(TIMESTAMP_COLUMN), VEHICLE_ID_COLUMN)
        .limit(1)
        .select(VEHICLE_ID_COLUMN)
        .scalar()
    )
    return latest.withColumn(
        "is_fleet_latest", F.col(VEHICLE_ID_COLUMN) == latest_vehicle_id
    )


def status_report(latest: DataFrame) -> DataFrame:
    """Format each vehicle's latest readings as display text for its status card."""
    temperature = F.translate(F.format_number("external_temperature", 1), ",", "")
    return latest.select(
        VEHICLE_ID_COLUMN,
        format_with_unit(format_decimal("soc"), "%").alias("soc_text"),
        format_with_unit(F.format_number("mileage", 0), " km").alias("odometer_text"),
        F.coalesce(title_case(F.translate("state", "_", " ")), F.lit("None")).alias(
            "state_text"
        ),
        format_with_unit(temperature, " °C").alias("temperature_text"),
        F.concat_ws(
            " ",
            date_text(TIMESTAMP_COLUMN),
            format_time_of_day(TIMESTAMP_COLUMN, with_seconds=True),
            F.lit("UTC"),
        ).alias("updated_text"),
        *(
            F.when(has_position(), F.col(name)).alias(name)
            for name in COORDINATE_COLUMNS
        ),
    )


def trailing_stats(
    status: DataFrame,
    trips: DataFrame,
    settings: Settings = DEFAULTS,
    windows: Sequence[int] = (WEEK_DAYS, MONTH_DAYS),
) -> DataFrame:
    """Aggregate each vehicle's trips that start within each trailing window of days ending at `as_of`."""
    window_stats = [
        F.struct(
            F.lit(days).alias("window_days"),
            zero_if_null(f"trips_{days}d").alias("trip_count"),
            zero_if_null(f"km_{days}d").alias("distance_km"),
            zero_if_null(f"minutes_{days}d").alias("driving_minutes"),
            zero_if_null(f"kwh_{days}d").alias("kwh_consumed"),
            _recent_consumption(days).alias("kwh_per_100km"),
        )
        for days in windows
    ]
    vehicles = status.select(VEHICLE_ID_COLUMN).distinct()
    totals = vehicles.join(
        _recent_totals(trips, settings, windows), VEHICLE_ID_COLUMN, "left"
    )
    return totals.select(VEHICLE_ID_COLUMN, F.inline(F.array(*window_stats)))


def estimated_range(
    latest: DataFrame, trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each vehicle's range from its latest state of charge and its consumption over the last 30 days."""
    remaining_kwh = soc_to_kwh("soc", settings.battery_kwh)
    return latest.join(
        _recent_totals(trips, settings, [MONTH_DAYS]), VEHICLE_ID_COLUMN, "left"
    ).select(
        VEHICLE_ID_COLUMN,
        "soc",
        remaining_kwh.alias("remaining_kwh"),
        _expected_consumption(settings).alias("kwh_per_100km"),
        _recent_consumption(MONTH_DAYS).isNull().alias("uses_default"),
        _range_km(settings).alias("range_km"),
    )


def landing_page(
    status: DataFrame, trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vehicle's latest non-null readings, of any age, with its range, parking location and recent totals."""
    parking = F.struct(TIMESTAMP_COLUMN, *COORDINATE_COLUMNS, "city")
    candidates = _latest_snapshot_candidates(
        status.select(VEHICLE_ID_COLUMN, *LATEST_COLUMNS, "city"),
        F.isnull("soc"),
        has_position(),
    )
    last_known = candidates.groupBy(VEHICLE_ID_COLUMN).agg(
        F.max(TIMESTAMP_COLUMN).alias("last_seen"),
        *(
            _latest_value(F.col(name), F.isnotnull(name)).alias(name)
            for name in ("soc", "is_online", "is_charging")
        ),
        _latest_value(parking, (F.col("state") == PARKED) & has_position()).alias(
            "parking"
        ),
    )
    return last_known.join(
        _recent_totals(trips, settings, [WEEK_DAYS, MONTH_DAYS]),
        VEHICLE_ID_COLUMN,
        "left",
    ).select(
        VEHICLE_ID_COLUMN,
        "last_seen",
        "soc",
        _range_km(settings).alias("range_km"),
        "is_online",
        "is_charging",
        F.col("parking")[TIMESTAMP_COLUMN].alias("parked_time"),
        *(
            F.col("parking")[name].alias(f"parked_{name}")
            for name in (*COORDINATE_COLUMNS, "city")
        ),
        *(
            zero_if_null(name).alias(name)
            for name in ("km_7d", "kwh_7d", "km_30d", "kwh_30d")
        ),
    )


def _latest_snapshot_candidates(status: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return each vehicle's latest snapshot per combination of string columns and `extra_keys` (low cardinality).

    Aggregating a string column forces a sort-based aggregate. Grouping by the strings allows a hash aggregate.
    """
    string_columns = [name for name, dtype in status.dtypes if dtype == "string"]
    latest_values = [
        F.max_by(name, TIMESTAMP_COLUMN).alias(name)
        for name in status.columns
        if name not in string_columns
    ]
    return (
        status.groupBy(*string_columns, *extra_keys)
        .agg(*latest_values)
        .select(status.columns)
    )


def _latest_value(value: Column, condition: Column) -> Column:
    return F.max_by(value, F.when(condition, F.col(TIMESTAMP_COLUMN)))


def _recent_totals(
    trips: DataFrame, settings: Settings, windows: Sequence[int]
) -> DataFrame:
    """Compute per-vehicle totals such as `km_7d` for each window, null where the window has no trips."""
    age_days = elapsed("start_time", F.lit(settings.as_of), DAY)
    metrics = {
        "trips": F.lit(1),
        "km": F.col("distance_km"),
        "minutes": F.col("driving_duration_minutes"),
        "kwh": F.col("kwh_consumed"),
    }
    sums = [
        F.sum(F.when(age_days < days, metric)).alias(f"{name}_{days}d")
        for days in windows
        for name, metric in metrics.items()
    ]
    return trips.filter(age_days >= 0).groupBy(VEHICLE_ID_COLUMN).agg(*sums)


def _recent_consumption(days: int) -> Column:
    return per_100km(f"kwh_{days}d", f"km_{days}d")


def _expected_consumption(settings: Settings) -> Column:
    return F.coalesce(
        _recent_consumption(MONTH_DAYS), F.lit(settings.fallback_kwh_per_100km)
    )


def _range_km(settings: Settings) -> Column:
    return (
        F.try_divide(
            soc_to_kwh("soc", settings.battery_kwh), _expected_consumption(settings)
        )
        * 100
    )
