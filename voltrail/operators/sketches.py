"""Fleet-wide counts and quantiles from mergeable sketches, so that only fixed-size summaries are shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltrail.functions.clock import utc_date, utc_month
from voltrail.functions.geo import has_position, rounded_degrees
from voltrail.functions.labels import UNKNOWN_COUNTRY
from voltrail.operators.signals import charges
from voltrail.sources.schemas import (
    COORDINATE_COLUMNS,
    STATUS_DATE_COLUMN,
    TIMESTAMP_COLUMN,
    VEHICLE_ID_COLUMN,
)

# 2^14 registers give distinct counts a standard error of 0.8%. Quantiles have a rank error of at most 0.1%.
HLL_LOG2_REGISTERS = 14
QUANTILE_ACCURACY = 1_000


def lookup_demand(status: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct coordinate counts, for sizing lookup quotas and tables."""
    daily_sketches = (
        status.filter(has_position())
        .groupBy(utc_date(TIMESTAMP_COLUMN).alias(STATUS_DATE_COLUMN))
        .agg(
            F.count("*").alias("located_rows"),
            _distinct_sketch(*map(rounded_degrees, COORDINATE_COLUMNS)),
        )
    )
    # An unpartitioned window is safe here: it holds one sketch per day, regardless of fleet size.
    cumulative_window = Window.orderBy(STATUS_DATE_COLUMN).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        STATUS_DATE_COLUMN,
        "located_rows",
        F.hll_sketch_estimate("sketch").alias("daily_coordinates"),
        _approx_distinct_over(cumulative_window).alias("cumulative_coordinates"),
    )


def active_vehicles(
    status: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct vehicle counts per country and date over each trailing window, given in days."""
    daily_sketches = (
        status.fillna({"country": UNKNOWN_COUNTRY})
        .groupBy("country", utc_date(TIMESTAMP_COLUMN).alias(STATUS_DATE_COLUMN))
        .agg(_distinct_sketch(F.col(VEHICLE_ID_COLUMN)))
        .withColumn("day_number", F.unix_date(STATUS_DATE_COLUMN))
    )
    country_window = Window.partitionBy("country").orderBy("day_number")
    counts = [
        _approx_distinct_over(country_window.rangeBetween(1 - days, 0)).alias(
            f"vehicles_{days}d"
        )
        for days in windows
    ]
    return daily_sketches.select("country", STATUS_DATE_COLUMN, *counts)


def efficiency_quantiles(features: DataFrame) -> DataFrame:
    """Compute monthly fleet-wide quantiles of trip efficiency, as a benchmark for individual vehicles."""
    values = features.select(
        utc_month("start_time").alias("month_start"), F.col("efficiency").alias("value")
    )
    return _quantiles(
        values, "trip_count", {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def sensor_quantiles(status: DataFrame) -> DataFrame:
    """Compute daily quantiles of each sensor's raw readings, for drift detection."""
    sensors = {
        "soc": F.col("soc"),
        "external_temperature": F.col("external_temperature"),
        "charging_power": F.when(charges(), F.col("charging_power")),
    }
    readings = status.select(
        utc_date(TIMESTAMP_COLUMN).alias(STATUS_DATE_COLUMN),
        *(value.alias(name) for name, value in sensors.items()),
    )
    values = readings.unpivot(
        STATUS_DATE_COLUMN, list(sensors), "sensor", "value"
    ).filter(F.isnotnull("value"))
    return _quantiles(values, "readings", {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def _distinct_sketch(*key_columns: Column) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*key_columns), HLL_LOG2_REGISTERS).alias(
        "sketch"
    )


def _approx_distinct_over(window: WindowSpec) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))


def _quantiles(
    values: DataFrame, count_name: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact row count and the named approximate quantiles of `value`, grouped by all other columns."""
    keys = [name for name in values.columns if name != "value"]
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return values.groupBy(keys).agg(F.count("*").alias(count_name), *quantile_columns)
