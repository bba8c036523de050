"""Charging costs and monthly statements per vehicle."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.clock import utc_month
from voltrail.functions.numbers import per_100km, total
from voltrail.operators.homes import build_home_zones, with_at_home
from voltrail.sources.schemas import VEHICLE_ID_COLUMN

HOME = "home"
ROAD = "road"


def charging_cost(
    sessions: DataFrame, chargers: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate energy and cost by vehicle, month and location kind (home or road). Cost is null if no rate matches."""
    location_kind = F.when(F.col("at_home"), HOME).otherwise(ROAD)
    # Safe to broadcast: each location kind has at most one rate, so there are at most two rows.
    prices = F.broadcast(rates.filter(F.col("location_kind").isin(HOME, ROAD)))
    monthly_totals = (
        with_at_home(sessions, build_home_zones(chargers))
        .groupBy(
            VEHICLE_ID_COLUMN,
            _month_start("start_time"),
            location_kind.alias("location_kind"),
        )
        .agg(F.count("*").alias("session_count"), total("kwh_added").alias("kwh_added"))
    )
    cost = F.col("kwh_added") * F.col("price_per_kwh")
    return monthly_totals.join(prices, "location_kind", "left").select(
        *monthly_totals.columns, cost.alias("cost")
    )


def monthly_statement(
    trips: DataFrame, costs: DataFrame, rests: DataFrame, recalibrations: DataFrame
) -> DataFrame:
    """Summarise driving, charging, cost and idle losses by vehicle and month. Cost is null if any session has no rate."""
    entries = [
        trips.select(
            VEHICLE_ID_COLUMN,
            _month_start("start_time"),
            "trip_id",
            "distance_km",
            "kwh_consumed",
        ),
        costs,
        rests.select(
            VEHICLE_ID_COLUMN,
            _month_start("start_time"),
            F.col("kwh_lost").alias("drain_kwh"),
        ),
        recalibrations.select(
            VEHICLE_ID_COLUMN,
            _month_start("charge_time"),
            F.col("kwh_lost").alias("recalibration_kwh"),
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entries
    )
    cost = F.when(F.count("cost") == F.count("location_kind"), total("cost"))
    return combined_df.groupBy(VEHICLE_ID_COLUMN, "month_start").agg(
        F.count("trip_id").alias("trip_count"),
        *(
            total(name).alias(name)
            for name in ("distance_km", "kwh_consumed", "session_count", "kwh_added")
        ),
        total(F.when(F.col("location_kind") == HOME, F.col("kwh_added"))).alias(
            "home_kwh"
        ),
        cost.alias("cost"),
        per_100km(cost, F.sum("distance_km")).alias("cost_per_100km"),
        *(total(name).alias(name) for name in ("drain_kwh", "recalibration_kwh")),
    )


def _month_start(timestamp_column: str) -> Column:
    return utc_month(timestamp_column).alias("month_start")
