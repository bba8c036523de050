"""Whether a car is at one of its owner's home chargers, and when it comes and goes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.distributed import steps
from voltrail.distributed.slices import (
    SLICE,
    replicate_per_slice,
    assign_slices,
    spread_slices,
)
from voltrail.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    has_position,
    has_real_position,
    position,
)
from voltrail.functions.numbers import clamp
from voltrail.sources.schemas import COORDINATE_COLUMNS, VEHICLE_ID_COLUMN
from voltrail.sources.workspace import stage

BAND_HEIGHT_M = 2_000


def build_home_zones(chargers: DataFrame) -> DataFrame:
    """The complete home chargers as a staged table, listed per vehicle and band of latitude that they reach.

    A position then meets a single row, however many chargers its owner has entered.
    """
    reach = F.col("radius_m") + 1
    return stage(
        chargers.dropna()
        .filter(F.col("radius_m") >= 0)
        .withColumn(
            "band", F.explode(F.sequence(_latitude_band(-reach), _latitude_band(reach)))
        )
        .groupBy(VEHICLE_ID_COLUMN, "band")
        .agg(F.collect_set(F.struct(*COORDINATE_COLUMNS, "radius_m")).alias("chargers"))
    )


def with_at_home(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `at_home` to rows with a vehicle and a position. It is false where the position is missing."""
    banded = rows.withColumn("band", _latitude_band(F.lit(0)))
    return banded.join(zones, [VEHICLE_ID_COLUMN, "band"], "left").select(
        *rows.columns, _is_at_home().alias("at_home")
    )


def audit_home_chargers(
    chargers: DataFrame, sessions: DataFrame, status: DataFrame
) -> DataFrame:
    """Per vehicle id that owners entered, whether its chargers ever match a charge, and the likely mistake if not.

    The `verdict` is the first that applies of 'in_use', 'wrong_case', 'unknown_vehicle', 'incomplete',
    'swapped_coordinates' and 'unused'. With any but the first, all the car's charging is priced at the road rate.
    """
    swapped = chargers.withColumns(
        {"latitude": F.col("longitude"), "longitude": F.col("latitude")}
    )
    as_entered = with_at_home(sessions, build_home_zones(chargers)).withColumnRenamed(
        "at_home", "matches"
    )
    charges = (
        with_at_home(as_entered, build_home_zones(swapped))
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(
            F.count("*").alias("session_count"),
            F.count_if("matches").alias("home_sessions"),
            F.max("at_home").alias("matches_if_swapped"),
        )
    )
    entered = (
        chargers.distinct()
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(
            F.count("*").alias("chargers"),
            F.count_if(has_position() & F.isnotnull("radius_m")).alias("complete"),
        )
    )
    vehicles = status.select(VEHICLE_ID_COLUMN).distinct()
    fleet = vehicles.groupBy(F.upper(VEHICLE_ID_COLUMN).alias("vin")).agg(
        F.collect_set(VEHICLE_ID_COLUMN).alias("ids")
    )
    verdict = (
        F.when(F.col("home_sessions") > 0, "in_use")
        .when(~F.array_contains("ids", F.col(VEHICLE_ID_COLUMN)), "wrong_case")
        .when(F.isnull("ids"), "unknown_vehicle")
        .when(F.col("complete") == 0, "incomplete")
        .when(F.col("matches_if_swapped"), "swapped_coordinates")
        .otherwise("unused")
    )
    return (
        entered.join(charges, VEHICLE_ID_COLUMN, "left")
        .join(fleet, F.upper(VEHICLE_ID_COLUMN) == F.col("vin"), "left")
        .fillna(0)
        .select(
            VEHICLE_ID_COLUMN,
            "chargers",
            "session_count",
            "home_sessions",
            verdict.alias("verdict"),
        )
    )


def home_events(status: DataFrame, chargers: DataFrame) -> DataFrame:
    """Each vehicle's arrivals at home and departures from it, which alternate."""
    return merge_daily_crossings(cut_crossings(status, build_home_zones(chargers)))


def cut_crossings(status: DataFrame, zones: DataFrame) -> DataFrame:
    """The half of `home_events` that looks at one day of one vehicle at a time.

    The zones are brought to each slice, so the snapshots are shuffled once, and never by a busy depot.
    """
    history = assign_slices(status).filter(has_real_position())
    nearby = replicate_per_slice(history, zones).withColumnsRenamed(
        {SLICE: "zone_slice", VEHICLE_ID_COLUMN: "owner"}
    )
    matches = [
        F.col(SLICE) == F.col("zone_slice"),
        F.col(VEHICLE_ID_COLUMN) == F.col("owner"),
    ]
    # As a difference, the band is tested within the join but does not become a key of its shuffle.
    located = spread_slices(history).join(
        nearby, [*matches, _latitude_band(F.lit(0)) - F.col("band") == 0], "left"
    )
    return steps.extract_slice_steps(
        located.withColumn("at_home", _is_at_home()),
        ["soc", "at_home"],
        _crosses_home_boundary(),
    )


def merge_daily_crossings(cut: DataFrame) -> DataFrame:
    """The half of `home_events` that joins the days up."""
    return steps.link_steps_across_slices(cut, _crosses_home_boundary()).select(
        VEHICLE_ID_COLUMN,
        F.col("later.time").alias("event_time"),
        F.when(F.col("later.at_home"), "arrive").otherwise("leave").alias("event_type"),
        "later.soc",
    )


def _is_at_home() -> Column:
    in_any_circle = F.exists(
        "chargers",
        lambda charger: distance_m(position(), charger) <= charger["radius_m"],
    )
    return F.coalesce(in_any_circle, F.lit(False))


def _crosses_home_boundary() -> Column:
    return F.col("earlier.at_home") != F.col("later.at_home")


def _latitude_band(offset_m: Column) -> Column:
    """The band of a height above the equator's plane. Two positions differ in height by at most their distance."""
    height = EARTH_RADIUS_M * F.sin(F.radians("latitude")) + offset_m
    return F.floor(clamp(height, -EARTH_RADIUS_M, EARTH_RADIUS_M) / BAND_HEIGHT_M)
