"""Battery losses, energy balance and capacity estimates derived from state of charge (SoC)."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.distributed.neighbours import with_neighbours
from voltrail.distributed.runs import (
    Measure,
    RunRule,
    find_runs,
    first,
    first_known,
    last,
    last_known,
)
from voltrail.distributed.slices import assign_slices
from voltrail.functions.clock import HOUR, MINUTE, elapsed, utc_month
from voltrail.functions.numbers import is_plausible_soc, soc_to_kwh
from voltrail.operators.sessions import session_rule
from voltrail.operators.signals import charges, drives, is_resting
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN

REST = "rest"
RECALIBRATION = "recalibration"


def rest_rule(settings: Settings) -> RunRule:
    """Build the rule for long parked, non-charging periods, excluding any where the odometer shows a missed drive."""
    meets_min_duration = (
        elapsed("start_time", "end_time", HOUR) >= settings.min_rest_hours
    )
    return RunRule(
        kind=REST,
        inside=is_resting(),
        measures={
            "start_soc": Measure(first, "soc"),
            "end_soc": Measure(last, "soc"),
            "min_mileage": Measure(F.min, "mileage"),
            "max_mileage": Measure(F.max, "mileage"),
        },
        keep=meets_min_duration & (F.col("min_mileage") == F.col("max_mileage")),
    )


def phantom_drain(status: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the charge lost during each long rest period."""
    return phantom_drain_from_runs(
        find_runs(assign_slices(status), rest_rule(settings)), settings
    )


def phantom_drain_from_runs(runs: DataFrame, settings: Settings) -> DataFrame:
    """Compute `phantom_drain` from the rest periods in precomputed `runs`."""
    hours = elapsed("start_time", "end_time", HOUR)
    soc_lost = F.col("start_soc") - F.col("end_soc")
    return runs.filter(F.col("kind") == REST).select(
        VEHICLE_ID_COLUMN,
        "start_time",
        "end_time",
        hours.alias("parked_hours"),
        "start_soc",
        "end_soc",
        soc_lost.alias("soc_lost"),
        F.try_divide(soc_lost * 24, hours).alias("soc_lost_per_day"),
        soc_to_kwh(soc_lost, settings.battery_kwh).alias("kwh_lost"),
    )


def recalibration_rule() -> RunRule:
    """Build the rule for charging runs of any length that start below the SoC of the preceding resting snapshot.

    Every non-charging snapshot is a landmark, so `landmark_before` is the snapshot immediately before the run.
    """
    resting_soc = F.when(is_resting(), F.col("soc"))
    return RunRule(
        kind=RECALIBRATION,
        inside=charges(),
        measures={"start_soc": Measure(first, "soc")},
        keep=F.col("start_soc") < F.col("landmark_before.soc"),
        landmark=F.when(
            ~charges(),
            F.struct(F.col(TIMESTAMP_COLUMN).alias("time"), resting_soc.alias("soc")),
        ),
    )


def recalibration_loss(status: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find SoC drops between a resting snapshot and a charging snapshot that immediately follows it."""
    return recalibration_loss_from_runs(
        find_runs(assign_slices(status), recalibration_rule()), settings
    )


def recalibration_loss_from_runs(runs: DataFrame, settings: Settings) -> DataFrame:
    """Compute `recalibration_loss` from the recalibrations in precomputed `runs`."""
    parked_snapshot = F.col("landmark_before")
    soc_lost = parked_snapshot["soc"] - F.col("start_soc")
    return runs.filter(F.col("kind") == RECALIBRATION).select(
        VEHICLE_ID_COLUMN,
        F.col("start_time").alias("charge_time"),
        parked_snapshot["time"].alias("parked_time"),
        parked_snapshot["soc"].alias("soc_before"),
        F.col("start_soc").alias("soc_after"),
        soc_lost.alias("soc_lost"),
        soc_to_kwh(soc_lost, settings.battery_kwh).alias("kwh_lost"),
    )


def battery_balance(status: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum SoC gains and losses, in kWh, by vehicle, month and activity."""
    reading = F.struct(
        TIMESTAMP_COLUMN, "soc", charges().alias("charges"), drives().alias("drives")
    )
    history = assign_slices(status).filter(F.col("soc").between(0, 100))
    steps = with_neighbours(history, {"previous": reading}, keep_repeats=True)
    previous = F.col("previous")
    activity = (
        F.when(charges() | previous["charges"], "charging")
        .when(drives() | previous["drives"], "driving")
        .otherwise("standing")
    )
    soc_delta = F.col("soc") - previous["soc"]
    return (
        steps.filter(
            F.coalesce(previous[TIMESTAMP_COLUMN], TIMESTAMP_COLUMN)
            < F.col(TIMESTAMP_COLUMN)
        )
        .groupBy(
            VEHICLE_ID_COLUMN,
            utc_month(TIMESTAMP_COLUMN).alias("month_start"),
            activity.alias("activity"),
        )
        .agg(
            F.count("*").alias("step_count"),
            soc_to_kwh(
                F.sum(F.greatest(soc_delta, F.lit(0.0))), settings.battery_kwh
            ).alias("kwh_gained"),
            soc_to_kwh(
                F.sum(F.greatest(-soc_delta, F.lit(0.0))), settings.battery_kwh
            ).alias("kwh_lost"),
        )
    )


def estimate_capacities(
    status: DataFrame,
    settings: Settings = DEFAULTS,
    min_soc_gain: float = 20,
    max_gap_minutes: float = 20,
) -> DataFrame:
    """Estimate battery capacity from the energy delivered per SoC point in each large, densely sampled session.

    Energy is computed by integrating the reported power with the trapezoidal rule.
    """
    is_valid_sample = (
        charges() & F.isnotnull("charging_power") & is_plausible_soc("soc")
    )
    # Non-charging snapshots emit a sample with a null time, so no interval extends back into an earlier session.
    sample = F.struct(
        F.when(is_valid_sample, F.col(TIMESTAMP_COLUMN)).alias("time"),
        F.col("charging_power").alias("power"),
    )
    history = with_neighbours(
        assign_slices(status),
        {"previous": F.when(is_valid_sample | ~charges(), sample)},
        keep_repeats=True,
    )

    gap_minutes = F.when(
        is_valid_sample, elapsed("previous.time", TIMESTAMP_COLUMN, MINUTE)
    )
    mean_power = (F.col("previous.power") + F.col("charging_power")) / 2
    measures = {
        "first_soc": Measure(first_known, F.when(is_valid_sample, F.col("soc"))),
        "last_soc": Measure(last_known, F.when(is_valid_sample, F.col("soc"))),
        "mileage": Measure(F.max, F.when(is_valid_sample, F.col("mileage"))),
        "delivered_kwh": Measure(F.sum, mean_power * gap_minutes / 60),
        "longest_gap_minutes": Measure(F.max, gap_minutes),
    }
    soc_gain = F.col("last_soc") - F.col("first_soc")
    capacity = F.try_divide("delivered_kwh", soc_gain) * 100
    return (
        find_runs(history, replace(session_rule(settings), measures=measures))
        .filter(
            (soc_gain >= min_soc_gain)
            & (F.col("longest_gap_minutes") <= max_gap_minutes)
        )
        .select(
            VEHICLE_ID_COLUMN,
            F.col("run_id").alias("session_id"),
            "start_time",
            "mileage",
            soc_gain.alias("soc_gain"),
            "delivered_kwh",
            capacity.alias("capacity_kwh"),
            (capacity / settings.battery_kwh * 100).alias("health_percent"),
        )
    )
