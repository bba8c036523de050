"""Fleet charging curves by state of charge (SoC) and hourly charging load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed.medians import with_median_input
from voltrail.functions.clock import HOUR, SECOND, elapsed, period_number, add_seconds
from voltrail.operators.signals import CURRENT_TYPES, charges
from voltrail.sources.schemas import SNAPSHOT_KEY, VEHICLE_ID_COLUMN
from voltrail.sources.workspace import materialize

SOC_BAND_WIDTH = 5


def charging_curve(status: DataFrame) -> DataFrame:
    """Aggregate AC and DC charging power by SoC band, weighting vehicles equally regardless of polling frequency."""
    soc_band = F.least(
        F.floor(F.col("soc") / SOC_BAND_WIDTH) * SOC_BAND_WIDTH,
        F.lit(100 - SOC_BAND_WIDTH),
    )
    is_valid = F.isnotnull("charging_power") & F.col("soc").between(0, 100)
    keys = ["charging_type", "soc_band"]
    per_vehicle = (
        status.filter(
            charges() & F.col("charging_type").isin(*CURRENT_TYPES) & is_valid
        )
        .select(
            *SNAPSHOT_KEY,
            "charging_type",
            soc_band.cast("int").alias("soc_band"),
            "charging_power"
        )
        .distinct()
        .groupBy(*keys, VEHICLE_ID_COLUMN)
        .agg(
            F.count("*").alias("readings"),
            F.avg("charging_power").alias("mean_power"),
            F.max("charging_power").alias("max_power"),
        )
    )
    return (
        with_median_input(materialize(per_vehicle), keys, "mean_power")
        .groupBy(keys)
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("vehicle_count"),
            F.avg("mean_power").alias("mean_power"),
            F.median("median_input").alias("median_power"),
            F.max("max_power").alias("max_power"),
        )
    )


def fleet_charging_load(sessions: DataFrame) -> DataFrame:
    """Compute the active session count, peak concurrency and energy drawn per clock hour.

    Uses a sweep line: each session emits a +1 and a -1 event per hour it overlaps, and the peak is the maximum running
    sum. Events are pre-aggregated to a net change and peak per second so that a busy hour does not overload one task.
    """
    hour = F.col("hour_start")
    overlap_start = F.greatest("start_time", hour)
    overlap_end = F.least("end_time", add_seconds(hour, HOUR))
    overlap_fraction = F.try_divide(
        elapsed(overlap_start, overlap_end, SECOND),
        elapsed("start_time", "end_time", SECOND),
    )

    def build_event(timestamp: Column, delta: int, kwh: Column) -> Column:
        return F.struct(
            timestamp.alias("instant"), F.lit(delta).alias("change"), kwh.alias("kwh")
        )

    events = F.array(
        build_event(
            overlap_start, 1, F.greatest("kwh_added", F.lit(0.0)) * overlap_fraction
        ),
        build_event(overlap_end, -1, F.lit(0.0)),
    )
    hours = F.sequence(
        period_number("start_time", HOUR), period_number("end_time", HOUR)
    )
    per_instant = (
        sessions.withColumn("hour", F.explode(hours))
        .withColumn("hour_start", F.timestamp_seconds(F.col("hour") * HOUR))
        .filter(overlap_start < overlap_end)
        .select("hour_start", F.inline(events))
        .groupBy("hour_start", F.unix_seconds("instant").alias("second"), "instant")
        .agg(
            F.count_if(F.col("change") > 0).alias("session_count"),
            F.sum("change").alias("change"),
            F.sum("change").alias("peak_concurrent"),
            F.sum("kwh").alias("kwh"),
        )
    )
    per_second = _merge_consecutive_periods(
        per_instant, ["hour_start", "second"], order="instant"
    )
    return _merge_consecutive_periods(per_second, ["hour_start"], order="second").drop(
        "change"
    )


def _merge_consecutive_periods(
    periods: DataFrame, keys: list[str], order: str
) -> DataFrame:
    """Roll up consecutive periods by `keys`. Each period has a net `change` and a peak relative to its own start."""
    prior_running_sum = F.sum("change").over(
        Window.partitionBy(*keys).orderBy(order)
    ) - F.col("change")
    return (
        periods.withColumn(
            "peak_concurrent", prior_running_sum + F.col("peak_concurrent")
        )
        .groupBy(keys)
        .agg(
            F.sum("session_count").alias("session_count"),
            F.sum("change").alias("change"),
            F.max("peak_concurrent").alias("peak_concurrent"),
            F.sum("kwh").alias("kwh"),
        )
    )
