"""Battery capacity degradation models and end-of-life forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed import scaled_shuffle_partitions
from voltrail.distributed.slices import SUMMARY_FRACTION, estimate_snapshot_count
from voltrail.functions.clock import DAY, HOUR, elapsed, period_number, utc_date
from voltrail.functions.numbers import per_hour
from voltrail.models.consumption import MAX_PLAUSIBLE_KMH
from voltrail.models.linear import LinearModel, fit_least_squares, fit_ridge
from voltrail.operators.sessions import is_fast
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN
from voltrail.sources.workspace import materialize, stage

# Temperature range in which batteries degrade the least.
MILD_CELSIUS = (5, 25)

# Stress factors that may increase capacity loss per kilometre. Their coefficients have a zero-mean prior of this scale.
STRESS_FEATURES = ["fast_share", "harsh_weather_share"]
STRESS_PRIOR_SCALE_KWH_PER_KM = 0.5 / 10_000

# Weight of the fleet prior, expressed as an equivalent number of a battery's own measurements.
PRIOR_SESSIONS = 2
MAX_FORECAST_DAYS = 100 * 365


def aggregate_capacity_estimates(estimates: DataFrame) -> DataFrame:
    """Return each vehicle's median capacity estimate and the highest mileage at which an estimate was made."""
    return (
        estimates.filter(F.isnotnull("mileage"))
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(
            F.count("*").alias("sessions_used"),
            F.max("mileage").alias("mileage"),
            F.median("capacity_kwh").alias("capacity_kwh"),
        )
    )


def degradation_model(estimates: DataFrame, horizon_km: int = 50_000) -> DataFrame:
    """Regress capacity on mileage fleet-wide, and return each vehicle's fitted value and forecast `horizon_km` ahead."""
    vehicles = materialize(aggregate_capacity_estimates(estimates))
    model = _model_if_unique(fit_least_squares(vehicles, ["mileage"], "capacity_kwh"))
    slope = F.lit(model and model.slopes["mileage"]).cast("double")
    return vehicles.withColumns(
        {
            "kwh_per_10000km": slope * 10_000,
            "expected_kwh": _expected_capacity(model),
            "predicted_kwh": F.col("capacity_kwh") + slope * horizon_km,
        }
    )


def forecast_battery_life(
    status: DataFrame,
    estimates: DataFrame,
    trips: DataFrame,
    sessions: DataFrame,
    settings: Settings = DEFAULTS,
    end_of_life_fraction: float = 0.7,
) -> DataFrame:
    """Forecast when each battery will fall below `end_of_life_fraction` of nominal capacity, assuming unchanged usage.

    A fleet-wide regression estimates capacity loss per kilometre and the extra loss from fast charging and harsh
    weather. Each vehicle's measured capacity is shrunk towards the fleet prediction for its mileage, more strongly when
    it has few measurements. It is then projected to the current `mileage` and extrapolated at the vehicle's daily
    distance. `outlook` is 'forecast' when this yields a date, and otherwise 'no_data', 'worn_out', 'no_decline' (the
    fleet shows no degradation), 'not_driven' or 'beyond_horizon' (over a century away; `remaining_days` but no date).

    If `status` comes from `assign_slices`, the shuffle partitions for the daily readings and joins scale with its size.
    """
    exposures = {
        f"{stress}_km": F.col(stress) * F.col("mileage") for stress in STRESS_FEATURES
    }
    # Stage each per-vehicle aggregate so that no task holds the sort buffers of several aggregations at once.
    with scaled_shuffle_partitions(
        status.sparkSession, estimate_snapshot_count(status) * SUMMARY_FRACTION
    ):
        vehicles = materialize(
            stage(_summarise_mileage(status))
            .join(
                stage(aggregate_capacity_estimates(estimates)),
                VEHICLE_ID_COLUMN,
                "left",
            )
            .join(
                _compute_stress_features(trips, sessions, settings),
                VEHICLE_ID_COLUMN,
                "left",
            )
            .withColumn(
                "km_per_day", F.coalesce("odometer_km_per_day", "trip_km_per_day")
            )
            .fillna(0, ["sessions_used", "km_per_day", *STRESS_FEATURES])
            .withColumn("mileage", F.coalesce("mileage", "last_mileage"))
            .withColumns(exposures)
        )
    train_df = vehicles.filter(F.col("sessions_used") > 0)
    prior_scales = dict.fromkeys(exposures, STRESS_PRIOR_SCALE_KWH_PER_KM)
    model = _model_if_unique(
        fit_ridge(train_df, ["mileage", *exposures], "capacity_kwh", prior_scales)
    )
    return _forecast_capacity(vehicles, model, settings, end_of_life_fraction)


def _summarise_mileage(status: DataFrame) -> DataFrame:
    """Return each vehicle's latest mileage and average daily distance.

    Uses daily median readings to suppress outliers, and excludes implausible odometer changes between days.
    """
    mileage = F.when(F.col("mileage") > 0, F.col("mileage"))
    vehicle_window = Window.partitionBy(VEHICLE_ID_COLUMN).orderBy("seconds")
    km = F.col("step_km")
    seconds = F.col("step_seconds")
    is_plausible = km.between(0, seconds / HOUR * MAX_PLAUSIBLE_KMH)
    km_per_day = (
        F.try_divide(
            F.sum(F.when(is_plausible, km)), F.sum(F.when(is_plausible, seconds))
        )
        * DAY
    )
    return (
        status.groupBy(VEHICLE_ID_COLUMN, period_number(TIMESTAMP_COLUMN, DAY))
        .agg(
            F.median(mileage).alias("km"),
            F.avg(F.when(mileage.isNotNull(), F.unix_seconds(TIMESTAMP_COLUMN))).alias(
                "seconds"
            ),
        )
        .withColumns(
            {
                f"step_{name}": F.col(name) - F.lag(name).over(vehicle_window)
                for name in ("km", "seconds")
            }
        )
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(
            F.max_by("km", "seconds").cast("long").alias("last_mileage"),
            km_per_day.alias("odometer_km_per_day"),
        )
    )


def _forecast_capacity(
    vehicles: DataFrame,
    model: LinearModel | None,
    settings: Settings,
    end_of_life_fraction: float,
) -> DataFrame:
    vehicle_weight = F.col("sessions_used") / (F.col("sessions_used") + PRIOR_SESSIONS)
    blended_capacity = vehicle_weight * F.col("capacity_kwh") + (
        1 - vehicle_weight
    ) * _expected_capacity(model)
    loss_per_km = _loss_per_km(model)
    mileage = F.greatest("mileage", "last_mileage")
    loss_since_measurement = F.greatest(
        loss_per_km * (mileage - F.col("mileage")), F.lit(0.0)
    )
    capacity = (
        F.coalesce(blended_capacity, "capacity_kwh", _expected_capacity(model))
        - loss_since_measurement
    )
    reserve_kwh = capacity - end_of_life_fraction * settings.battery_kwh
    remaining_km = F.when(reserve_kwh <= 0, 0.0).when(
        loss_per_km > 0, F.try_divide(reserve_kwh, loss_per_km)
    )
    remaining_days = F.try_divide(remaining_km, "km_per_day")
    outlook = (
        F.when(capacity.isNull(), "no_data")
        .when(reserve_kwh <= 0, "worn_out")
        .when(remaining_km.isNull(), "no_decline")
        .when(remaining_days.isNull(), "not_driven")
        .when(remaining_days > MAX_FORECAST_DAYS, "beyond_horizon")
        .otherwise("forecast")
    )
    end_of_life = F.date_add(
        utc_date(F.lit(settings.as_of)), F.ceil(remaining_days).cast("int")
    )
    return vehicles.select(
        VEHICLE_ID_COLUMN,
        "sessions_used",
        mileage.alias("mileage"),
        capacity.alias("capacity_kwh"),
        "km_per_day",
        *STRESS_FEATURES,
        (loss_per_km * 10_000).alias("kwh_lost_per_10000km"),
        remaining_km.alias("remaining_km"),
        remaining_days.alias("remaining_days"),
        F.when(outlook == "forecast", end_of_life).alias("end_of_life_date"),
        outlook.alias("outlook"),
    )


def _compute_stress_features(
    trips: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each vehicle's harsh-weather share of distance, fast-charging share of energy, and daily trip distance.

    Trips undercount driving, so their distance is only a fallback for vehicles with a single day of odometer readings.
    """

    def weighted_share(condition: Column, weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col(weight_col))), F.sum(weight_col)
        )

    days = F.greatest(
        F.ceil(elapsed(F.min("start_time"), F.max("end_time"), DAY)), F.lit(1)
    )
    driving_stats = (
        trips.filter(
            per_hour("distance_km", "driving_duration_minutes") <= MAX_PLAUSIBLE_KMH
        )
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(
            (F.sum("distance_km") / days).alias("trip_km_per_day"),
            weighted_share(
                ~F.col("avg_external_temp").between(*MILD_CELSIUS), "distance_km"
            ).alias("harsh_weather_share"),
        )
    )
    charged = sessions.filter(F.col("kwh_added") > 0)
    charging_stats = charged.groupBy(VEHICLE_ID_COLUMN).agg(
        weighted_share(is_fast(settings), "kwh_added").alias("fast_share")
    )
    return stage(driving_stats).join(charging_stats, VEHICLE_ID_COLUMN, "full")


def _loss_per_km(model: LinearModel | None) -> Column:
    if model is None:
        return F.lit(None).cast("double")
    stress_terms = (
        model.slopes.get(f"{stress}_km", 0.0) * F.col(stress)
        for stress in STRESS_FEATURES
    )
    return -sum(stress_terms, F.lit(model.slopes["mileage"]))


def _expected_capacity(model: LinearModel | None) -> Column:
    return model.prediction() if model else F.lit(None).cast("double")


def _model_if_unique(model: LinearModel | None) -> LinearModel | None:
    return model if model and model.is_unique else None
