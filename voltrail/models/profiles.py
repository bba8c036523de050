"""Cluster vehicles by usage pattern for peer comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.clock import utc_date
from voltrail.operators.sessions import is_fast
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN
from voltrail.sources.workspace import materialize

FEATURES = ["median_trip_km", "trips_per_day", "fast_share"]
MIN_TRIPS = 3


def trips_per_active_day() -> Column:
    """Return an aggregate expression for a vehicle's mean daily trip count, excluding days with no trips."""
    return F.count("*") / F.size(F.collect_set(utc_date("start_time")))


def usage_features(
    trips: DataFrame, sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute median trip distance, trip frequency and fast-charge share for vehicles with at least `MIN_TRIPS` trips."""
    driving_stats = (
        trips.groupBy(VEHICLE_ID_COLUMN)
        .agg(
            F.count("*").alias("trip_count"),
            F.median("distance_km").alias("median_trip_km"),
            trips_per_active_day().alias("trips_per_day"),
        )
        .filter(F.col("trip_count") >= MIN_TRIPS)
    )
    charging_stats = sessions.groupBy(VEHICLE_ID_COLUMN).agg(
        (F.count_if(is_fast(settings)) / F.count("*")).alias("fast_share")
    )
    return (
        driving_stats.join(charging_stats, VEHICLE_ID_COLUMN, "left")
        .fillna({"fast_share": 0.0})
        .select(VEHICLE_ID_COLUMN, *FEATURES)
    )


def usage_profiles(
    features: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a `profile` column with each vehicle's k-means cluster, fitted on the standardised `usage_features`."""
    features = materialize(features)
    means, stddevs = features.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs)
        if stddev
    ]
    if not z_scores:
        return features.withColumn("profile", F.lit(0))
    vectors_df = features.withColumn("features", array_to_vector(F.array(*z_scores)))
    kmeans = KMeans(k=n_clusters, maxIter=100, seed=seed, predictionCol="profile")
    return kmeans.fit(vectors_df).transform(vectors_df).drop("features")
