"""Models that predict the type and duration of charging sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.numbers import clamp, per_hour, soc_to_kwh
from voltrail.models.classification import level, split_by_label, with_predicted_label
from voltrail.models.holdout import data_split, is_training
from voltrail.models.linear import fit_huber
from voltrail.operators.sessions import SESSION_KEY, is_fast
from voltrail.operators.signals import CURRENT_TYPES
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.workspace import materialize

MIN_SOC_GAIN = 5

# State of charge (SoC) thresholds above which the model can learn a power taper.
TAPER_LEVELS = (50, 80)

# Relative duration errors above roughly OUTLIER_LOG_ERROR are treated as outliers. Predictions are clamped to
# within a factor of MAX_SLOWDOWN of the duration at peak power, in either direction.
OUTLIER_LOG_ERROR = 0.15
MAX_SLOWDOWN = 10.0


def infer_charging_type(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each session as 'ac' or 'dc' from its peak power, or its average charging rate if none is reported."""
    binned_features = F.array(
        level("max_charging_power", 4),
        level(per_hour("kwh_added", "duration_minutes"), 4),
        level("duration_minutes", 2),
    )
    split = split_by_label("charging_type", CURRENT_TYPES, "start_time", settings)
    features_df = sessions.select(
        *SESSION_KEY, split, "charging_type", binned_features.alias("levels")
    )
    return with_predicted_label(
        features_df, "charging_type", CURRENT_TYPES, "predicted_type", max_depth=3
    )


def predict_charge_duration(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the duration of sessions that gain at least `MIN_SOC_GAIN` from start SoC, end SoC and peak power.

    The baseline duration at constant peak power is computed directly. The model learns the slowdown factor relative
    to that baseline, which depends on how much of the charging happens at high SoC.
    """
    soc_gain = F.col("end_soc") - F.col("start_soc")
    is_usable = (
        (F.col("start_soc") > 0)
        & (F.col("end_soc") <= 100)
        & (soc_gain >= MIN_SOC_GAIN)
    )
    minutes_at_peak_power = (
        soc_to_kwh(soc_gain, settings.battery_kwh) / F.col("max_charging_power") * 60
    )
    features = _taper_features(soc_gain, settings)
    features_df = materialize(
        sessions.filter(is_usable & (F.col("max_charging_power") > 0)).select(
            *SESSION_KEY,
            data_split("start_time", settings).alias("data_split"),
            "duration_minutes",
            minutes_at_peak_power.alias("minutes_at_peak_power"),
            F.log(F.col("duration_minutes") / minutes_at_peak_power).alias(
                "log_slowdown"
            ),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    train_df = features_df.filter(is_training() & F.isnotnull("log_slowdown"))
    model = fit_huber(
        train_df, list(features), "log_slowdown", OUTLIER_LOG_ERROR, tolerance=1e-2
    )
    log_slowdown = model.prediction() if model else F.lit(None).cast("double")
    predicted = F.col("minutes_at_peak_power") * clamp(
        F.exp(log_slowdown), 1 / MAX_SLOWDOWN, MAX_SLOWDOWN
    )
    return features_df.select(
        *SESSION_KEY,
        "data_split",
        "duration_minutes",
        predicted.alias("predicted_minutes"),
    )


def _taper_features(soc_gain: Column, settings: Settings) -> dict[str, Column]:
    fast_indicator = is_fast(settings).cast("double")
    features = {"fast": fast_indicator}
    for soc in TAPER_LEVELS:
        share_above = clamp((F.col("end_soc") - soc) / soc_gain, 0.0, 1.0)
        features[f"fast_above_{soc}"] = share_above * fast_indicator
        features[f"slow_above_{soc}"] = share_above * (1 - fast_indicator)
    return features
