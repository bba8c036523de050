"""Charging sessions: runs of consecutive snapshots in which a vehicle is charging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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
from voltrail.functions.clock import whole_minutes
from voltrail.functions.numbers import soc_to_kwh
from voltrail.operators.signals import charges
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN

CHARGE = "charge"
SESSION_KEY = [VEHICLE_ID_COLUMN, "session_id"]


def session_rule(settings: Settings) -> RunRule:
    """Build the run rule for charging sessions. Any non-charging snapshot ends a session; a polling gap does not."""
    return RunRule(
        kind=CHARGE,
        inside=charges(),
        measures={
            "start_soc": Measure(first, "soc"),
            "end_soc": Measure(last, "soc"),
            "max_charging_power": Measure(F.max, "charging_power"),
            "charging_type": Measure(last_known, "charging_type"),
            "latitude": Measure(first, "latitude"),
            "longitude": Measure(first, "longitude"),
            "city": Measure(first_known, "city"),
            "country": Measure(first_known, "country"),
        },
        keep=whole_minutes("start_time", "end_time") > settings.min_charge_minutes,
    )


def session_columns(settings: Settings) -> list[Column | str]:
    """Return the projection from a run to a session, excluding the vehicle ID."""
    return [
        F.col("run_id").alias("session_id"),
        "start_time",
        "end_time",
        whole_minutes("start_time", "end_time").alias("duration_minutes"),
        "start_soc",
        "end_soc",
        soc_to_kwh(F.col("end_soc") - F.col("start_soc"), settings.battery_kwh).alias(
            "kwh_added"
        ),
        "max_charging_power",
        "charging_type",
        "latitude",
        "longitude",
        "city",
        "country",
    ]


def charging_sessions(status: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per charging session, with its energy, peak power, type and location.

    Sessions are numbered per vehicle before short ones are filtered out, so IDs can have gaps. Energy is derived
    from the reported state of charge and can be negative or null.
    """
    return sessions_from_runs(
        find_runs(assign_slices(status), session_rule(settings)), settings
    )


def sessions_from_runs(runs: DataFrame, settings: Settings) -> DataFrame:
    """Build the `charging_sessions` output from precomputed runs."""
    return runs.filter(F.col("kind") == CHARGE).select(
        VEHICLE_ID_COLUMN, *session_columns(settings)
    )


def is_fast(settings: Settings) -> Column:
    """Return whether a session is a fast charge, or null if its power is unknown."""
    return F.col("max_charging_power") > settings.fast_charge_kw


def classify_charging(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Classify each session as 'fast' or 'slow' by peak power, regardless of the reported charging type."""
    speed_class = F.when(is_fast(settings), "fast").when(~is_fast(settings), "slow")
    return sessions.select(
        *SESSION_KEY,
        "start_time",
        "duration_minutes",
        "kwh_added",
        "max_charging_power",
        "charging_type",
        speed_class.alias("speed_class"),
    )
