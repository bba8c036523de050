"""Trip energy consumption models."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions.numbers import (
    clamp,
    round_float_noise,
    zero_if_null,
    per_100km,
    per_hour,
)
from voltrail.models.holdout import data_split, is_training
from voltrail.models.linear import LinearModel, fit_huber, fit_least_squares, huber_loss
from voltrail.operators.efficiency import efficiency_features
from voltrail.operators.segments import TRIP_KEY
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN
from voltrail.sources.workspace import materialize

# Maps each output coefficient column to its feature. Climb is in metres per km.
EFFECT_FEATURES = {
    "per_degree": "avg_external_temp",
    "per_kmh": "avg_speed",
    "per_climb": "climb",
}

MAX_PLAUSIBLE_KMH = 200
MIN_TRIPS_TO_FIT = 10
HUBER_THRESHOLD_KWH_PER_100KM = 2.0
MIN_STDDEV = 1e-9

WINTER_CELSIUS = 0
SUMMER_CELSIUS = 20

# Training samples are weighted by distance up to this cap, since short trips are measured less precisely.
FULL_WEIGHT_KM = 100.0
# Measured distance at which a vehicle's own history has the same weight as the fleet prior.
VEHICLE_PRIOR_KM = 50.0


class _RegressionFit(NamedTuple):
    model: LinearModel | None
    rmse: float | None = None
    r_squared: float | None = None


def efficiency_regression(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Regress measured trip efficiency on temperature, speed and climb by least squares, returning one summary row.

    All columns except `trips_used` are null if there are too few trips or the features are collinear.
    """
    usable_trips = _select_usable_trips(trips, settings)
    fit = _fit_effects(usable_trips)
    return usable_trips.agg(
        F.count("*").alias("trips_used"),
        *_coefficient_columns(fit.model),
        _double_literal(fit.rmse).alias("rmse"),
        _double_literal(fit.r_squared).alias("r_squared"),
    )


def find_efficiency_outliers(
    trips: DataFrame, settings: Settings = DEFAULTS, max_score: float = 3.0
) -> DataFrame:
    """Return the trips whose absolute regression residual exceeds `max_score` times the RMSE."""
    usable_trips = _select_usable_trips(trips, settings)
    fit = _fit_effects(usable_trips)
    expected = (
        fit.model.prediction()
        if fit.model and fit.rmse >= MIN_STDDEV
        else _double_literal(None)
    )
    residual = F.col("efficiency") - expected
    scored = usable_trips.select(
        *TRIP_KEY,
        "start_time",
        "efficiency",
        expected.alias("expected_efficiency"),
        residual.alias("residual"),
        F.try_divide(residual, _double_literal(fit.rmse)).alias("score"),
    )
    return scored.filter(F.abs("score") > max_score)


def robust_efficiency_fit(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the efficiency regression with Huber loss to limit the influence of outliers, returning one summary row."""
    usable_trips = _select_usable_trips(trips, settings)
    model = fit_huber(
        usable_trips,
        list(EFFECT_FEATURES.values()),
        "efficiency",
        HUBER_THRESHOLD_KWH_PER_100KM,
    )
    model = model if model and model.rows >= MIN_TRIPS_TO_FIT else None
    residual = F.col("efficiency") - (
        model.prediction() if model else _double_literal(None)
    )
    return usable_trips.agg(
        F.count("*").alias("trips_used"),
        *_coefficient_columns(model),
        F.avg(huber_loss(residual, HUBER_THRESHOLD_KWH_PER_100KM)).alias("mean_loss"),
    )


def temperature_sensitivity(
    trips: DataFrame,
    settings: Settings = DEFAULTS,
    min_trips: int = 8,
    min_span_degrees: float = 5,
) -> DataFrame:
    """Regress efficiency on temperature for each vehicle, and estimate its winter and summer range."""

    def estimate_range_km(celsius: int) -> Column:
        efficiency = F.col("intercept") + F.col("per_degree") * celsius
        return F.when(efficiency > 0, settings.battery_kwh * 100 / efficiency)

    temperature = F.col("avg_external_temp")
    return (
        _select_measured_trips(trips, settings)
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(
            F.count("*").alias("trips_used"),
            F.regr_intercept("efficiency", temperature).alias("intercept"),
            F.regr_slope("efficiency", temperature).alias("per_degree"),
            round_float_noise(F.max(temperature) - F.min(temperature)).alias("span"),
        )
        .filter(
            (F.col("trips_used") >= min_trips) & (F.col("span") >= min_span_degrees)
        )
        .withColumns(
            {
                "winter_range_km": estimate_range_km(WINTER_CELSIUS),
                "summer_range_km": estimate_range_km(SUMMER_CELSIUS),
            }
        )
        .drop("span")
    )


def predict_trip_energy(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Predict each trip's energy consumption from its driving conditions and vehicle, training on measured trips.

    A robust fleet-wide efficiency model is corrected by each vehicle's mean residual, with less shrinkage for vehicles
    that have driven farther. A trip's state of charge is never used as a feature.
    """
    features = _energy_features()
    is_measured = F.col("is_consumption_estimated").eqNullSafe(False)
    features_df = materialize(
        trips.select(
            *TRIP_KEY,
            F.when(is_measured, data_split("start_time", settings))
            .otherwise("unmeasured")
            .alias("data_split"),
            "distance_km",
            "kwh_consumed",
            per_100km("kwh_consumed", "distance_km").alias("efficiency"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    weight = F.least("distance_km", F.lit(FULL_WEIGHT_KM))
    train_df = features_df.filter(is_training() & F.isnotnull("efficiency"))
    model = fit_huber(
        train_df,
        list(features),
        "efficiency",
        HUBER_THRESHOLD_KWH_PER_100KM,
        weight,
        tolerance=1e-2,
    )

    fleet_efficiency = model.prediction() if model else _double_literal(None)
    error_bound = 3 * HUBER_THRESHOLD_KWH_PER_100KM
    error = clamp(F.col("efficiency") - fleet_efficiency, -error_bound, error_bound)
    train_weight = F.when(is_training(), weight).otherwise(0.0)
    vehicle_window = Window.partitionBy(VEHICLE_ID_COLUMN)
    correction = F.sum(train_weight * error).over(vehicle_window) / (
        F.sum(train_weight).over(vehicle_window) + VEHICLE_PRIOR_KM
    )
    predicted = clamp(
        (fleet_efficiency + correction) * F.col("distance_km") / 100, 0.0, math.inf
    )
    return features_df.select(
        *TRIP_KEY,
        "data_split",
        "distance_km",
        "kwh_consumed",
        predicted.alias("predicted_kwh"),
    )


def _energy_features() -> dict[str, Column]:
    """Build heating, cooling, drag and climb features, clamping to realistic ranges and imputing nulls with typical values."""
    celsius = F.coalesce(clamp("avg_external_temp", -40.0, 50.0), F.lit(10.0))
    kmh = F.coalesce(
        clamp(per_hour("distance_km", "driving_duration_minutes"), 0.0, 150.0),
        F.lit(50.0),
    )
    climb = F.try_divide(F.col("end_altitude") - F.col("start_altitude"), "distance_km")
    return {
        "degrees_of_heating": F.greatest(SUMMER_CELSIUS - celsius, F.lit(0.0)),
        "degrees_of_frost": F.greatest(WINTER_CELSIUS - celsius, F.lit(0.0)),
        "degrees_of_cooling": F.greatest(celsius - SUMMER_CELSIUS, F.lit(0.0)),
        "squared_speed": kmh * kmh,
        "climb": zero_if_null(clamp(climb, -50.0, 50.0)),
    }


def _select_measured_trips(trips: DataFrame, settings: Settings) -> DataFrame:
    """Return features for trips with measured consumption. Estimated values would only reproduce the assumed efficiency."""
    features_df = efficiency_features(
        trips.filter(~F.col("is_consumption_estimated")), settings
    )
    return features_df.filter(
        F.isnotnull("avg_external_temp") & (F.col("avg_speed") <= MAX_PLAUSIBLE_KMH)
    )


def _select_usable_trips(trips: DataFrame, settings: Settings) -> DataFrame:
    with_climb = _select_measured_trips(trips, settings).withColumn(
        "climb", F.try_divide("elevation_change", "distance_km")
    )
    return materialize(with_climb.filter(F.isnotnull("climb")))


def _fit_effects(usable_trips: DataFrame) -> _RegressionFit:
    model = fit_least_squares(
        usable_trips, list(EFFECT_FEATURES.values()), "efficiency"
    )
    if model is None or model.rows < MIN_TRIPS_TO_FIT or not model.is_unique:
        return _RegressionFit(None)
    squared_error = F.pow(F.col("efficiency") - model.prediction(), 2)
    mse, variance = usable_trips.agg(
        F.avg(squared_error), F.var_pop("efficiency")
    ).first()
    return _RegressionFit(
        model, math.sqrt(mse), 1 - mse / variance if variance > MIN_STDDEV**2 else None
    )


def _coefficient_columns(model: LinearModel | None) -> list[Column]:
    return [
        _double_literal(model and model.intercept).alias("intercept"),
        *(
            _double_literal(model and model.slopes[feature]).alias(effect)
            for effect, feature in EFFECT_FEATURES.items()
        ),
    ]


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
