"""Energy efficiency analysis by temperature, speed and elevation change."""

import operator
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, time
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed.medians import with_median_input
from voltrail.functions.clock import HOUR, MINUTE, second_of_day, utc_date
from voltrail.functions.labels import UNKNOWN_COUNTRY
from voltrail.functions.numbers import band_start, per_100km, per_hour
from voltrail.operators.segments import TRIP_KEY
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN
from voltrail.sources.workspace import materialize

# Maps each factor to its feature column and band width.
FACTORS = {
    "temperature": ("avg_external_temp", 5),
    "speed": ("avg_speed", 10),
    "elevation": ("elevation_change", 100),
}


@dataclass(frozen=True)
class TripFilter:
    """Optional filter criteria for completed trips. Dates and times apply to the trip start, in UTC.

    All bounds are inclusive except `before_time`. If `before_time` is earlier than `from_time`, the range
    wraps around midnight. A trip with an unknown location is excluded by any filter on that location.
    """

    from_date: date | None = None
    to_date: date | None = None
    from_time: time | None = None
    before_time: time | None = None
    min_minutes: int | None = None
    max_minutes: int | None = None
    start_countries: Collection[str] | None = None
    end_countries: Collection[str] | None = None
    start_cities: Collection[str] | None = None
    end_cities: Collection[str] | None = None

    def condition(self) -> Column:
        """Return a predicate matching trips that satisfy all configured criteria."""
        start_date = utc_date("start_time")
        duration_minutes = F.col("total_duration_minutes")
        range_filters = [
            (start_date, operator.ge, self.from_date),
            (start_date, operator.le, self.to_date),
            (duration_minutes, operator.ge, self.min_minutes),
            (duration_minutes, operator.le, self.max_minutes),
        ]
        location_filters = {
            "start_country": self.start_countries,
            "end_country": self.end_countries,
            "start_city": self.start_cities,
            "end_city": self.end_cities,
        }
        predicates = [
            compare(value, bound)
            for value, compare, bound in range_filters
            if bound is not None
        ]
        predicates += [
            F.col(name).isin(list(allowed))
            for name, allowed in location_filters.items()
            if allowed is not None
        ]
        return reduce(operator.and_, predicates, self._starts_in_hours())

    def _starts_in_hours(self) -> Column:
        def to_seconds(time_of_day: time) -> int:
            return (
                time_of_day.hour * HOUR
                + time_of_day.minute * MINUTE
                + time_of_day.second
            )

        start = second_of_day("start_time")
        meets_lower_bound = (
            F.lit(True)
            if self.from_time is None
            else start >= to_seconds(self.from_time)
        )
        meets_upper_bound = (
            F.lit(True)
            if self.before_time is None
            else start < to_seconds(self.before_time)
        )
        spans_midnight = (
            None not in (self.from_time, self.before_time)
            and self.before_time < self.from_time
        )
        return (
            meets_lower_bound | meets_upper_bound
            if spans_midnight
            else meets_lower_bound & meets_upper_bound
        )


def efficiency_features(
    trips: DataFrame, settings: Settings = DEFAULTS, keep: Collection[str] = ()
) -> DataFrame:
    """Return kWh per 100 km, temperature, speed and net elevation change for trips of at least `min_trip_km`.

    Columns listed in `keep` are passed through.
    """
    return trips.filter(F.col("distance_km") >= settings.min_trip_km).select(
        *TRIP_KEY,
        "start_time",
        "distance_km",
        "avg_external_temp",
        per_100km("kwh_consumed", "distance_km").alias("efficiency"),
        per_hour("distance_km", "driving_duration_minutes").alias("avg_speed"),
        (F.col("end_altitude") - F.col("start_altitude")).alias("elevation_change"),
        *keep,
    )


def filter_trips(
    trips: DataFrame, trip_filter: TripFilter, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the efficiency features and the start and end cities of trips matching the filter."""
    return efficiency_features(
        trips.filter(trip_filter.condition()), settings, keep=["start_city", "end_city"]
    )


def efficiency_by_conditions(features: DataFrame) -> DataFrame:
    """Compute the distance-weighted mean and exact median efficiency per temperature, speed and elevation band."""
    bands = [
        F.struct(
            F.lit(factor).alias("factor"), band_start(name, width).alias("band_start")
        )
        for factor, (name, width) in FACTORS.items()
    ]
    banded = features.select(
        *TRIP_KEY, "distance_km", "efficiency", F.inline(F.array(*bands))
    )
    group_keys = ["factor", "band_start"]
    return (
        with_median_input(
            materialize(banded.filter(F.isnotnull("band_start"))),
            group_keys,
            "efficiency",
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct(VEHICLE_ID_COLUMN).alias("vehicle_count"),
            F.sum("distance_km").alias("distance_km"),
            F.try_divide(
                F.sum(F.col("efficiency") * F.col("distance_km")), F.sum("distance_km")
            ).alias("weighted_efficiency"),
            F.median("median_input").alias("median_efficiency"),
        )
    )


def sample_by_temperature_band(
    features: DataFrame, rows_per_band: int = 50, seed: int = 0
) -> DataFrame:
    """Return a sample stratified by temperature band, with weights that scale it to each band's full size.

    Trips are sampled uniformly by a hash of their key, so the result does not depend on row order or partitioning.
    Each task shuffles only its top `rows_per_band` rows for each band.
    """
    name, width = FACTORS["temperature"]
    banded = materialize(
        features.filter(F.isnotnull(name)).withColumn(
            "band_start", band_start(name, width)
        )
    )
    weights = banded.groupBy("band_start").agg(
        F.greatest(F.count("*") / rows_per_band, F.lit(1.0)).alias("weight")
    )
    sample_window = Window.partitionBy("band_start").orderBy(
        F.xxhash64(F.lit(seed), *TRIP_KEY), *TRIP_KEY
    )
    sampled = banded.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= rows_per_band
    )
    return sampled.join(weights, "band_start").select(*banded.columns, "weight")


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trip volume, median duration and efficiency for each origin-destination city pair.

    Durations are whole minutes, so the histogram used for the exact median stays small even for high-volume pairs.
    """
    return (
        trips.dropna(subset=["start_city", "end_city"])
        .fillna(UNKNOWN_COUNTRY, ["start_country", "end_country"])
        .groupBy("start_city", "start_country", "end_city", "end_country")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct(VEHICLE_ID_COLUMN).alias("vehicle_count"),
            F.sum("distance_km").alias("distance_km"),
            F.median("total_duration_minutes").alias("median_minutes"),
            per_100km(F.sum("kwh_consumed"), F.sum("distance_km")).alias(
                "kwh_per_100km"
            ),
            F.count_if(F.col("charging_duration_minutes") > 0).alias(
                "trips_with_charge"
            ),
        )
    )
