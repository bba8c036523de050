"""Tests that approximate aggregates and samples stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import floor
from statistics import fmean, median

import pytest

from tests.comparison import collect_sorted_rows, run_sql, run_sql_spec
from voltrail.operators.efficiency import sample_by_temperature_band
from voltrail.plans.efficiency.queries import (
    approx_efficiency_quantiles,
    sample_efficiency_scatter,
)
from voltrail.plans.enrichment.queries import approx_lookup_demand
from voltrail.plans.monitoring.queries import (
    approx_active_vehicles,
    approx_sensor_quantiles,
)


def assert_counts_close(estimates, exact_counts):
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert min(estimates) > 0


def assert_quantiles_close(estimates, quantiles, values):
    values = sorted(values)
    rank_tolerance = 0.01 * len(values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(values, estimate - 1e-9) + 1
        max_rank = bisect_right(values, estimate + 1e-9)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def test_lookup_demand(spark, large_fleet):
    daily_locations = run_sql(
        large_fleet,
        """SELECT ingestion_timestamp::DATE AS day, count(*), list(DISTINCT [round(latitude, 5), round(longitude, 5)])
           FROM vehicle_status WHERE latitude + longitude IS NOT NULL GROUP BY day""",
    )
    seen_coordinates = set()
    for actual, (day, row_count, coordinates) in zip(
        collect_sorted_rows(approx_lookup_demand(spark, large_fleet)),
        collect_sorted_rows(daily_locations),
        strict=True,
    ):
        seen_coordinates.update(coordinates)
        assert actual[:2] == (day, row_count)
        assert_counts_close(actual[2:], (len(coordinates), len(seen_coordinates)))


def test_active_vehicles(spark, large_fleet):
    exact_counts = run_sql(
        large_fleet,
        """WITH seen AS (
               SELECT DISTINCT coalesce(country, 'XX') AS country, ingestion_timestamp::DATE AS day, vehicle_id
               FROM vehicle_status
           )
           SELECT country, today.day, count(DISTINCT vehicle_id) FILTER (today.day = seen.day),
                  count(DISTINCT vehicle_id) FILTER (today.day - seen.day < 7), count(DISTINCT vehicle_id)
           FROM (SELECT DISTINCT country, day FROM seen) today JOIN seen USING (country)
           WHERE today.day - seen.day BETWEEN 0 AND 29
           GROUP BY country, today.day""",
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_active_vehicles(spark, large_fleet)),
        collect_sorted_rows(exact_counts),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert_counts_close(actual[2:], expected[2:])


def test_sensor_quantiles(spark, large_fleet):
    readings = run_sql(
        large_fleet,
        """WITH sensors AS (
               SELECT ingestion_timestamp::DATE AS day, soc, external_temperature,
                      if(is_charging = 'charging', charging_power, NULL) AS charging_power
               FROM vehicle_status
           )
           SELECT day, name, list(value) FROM (UNPIVOT sensors ON COLUMNS(* EXCLUDE day)) GROUP BY ALL""",
    )
    actual = collect_sorted_rows(approx_sensor_quantiles(spark, large_fleet))
    for row, (day, sensor, values) in zip(
        actual, collect_sorted_rows(readings), strict=True
    ):
        assert row[:3] == (day, sensor, len(values))
        assert_quantiles_close(row[3:], (0.05, 0.5, 0.95), values)


def test_efficiency_quantiles(spark, large_fleet):
    efficiencies_by_month = defaultdict(list)
    for start, efficiency in collect_sorted_rows(
        run_sql_spec(large_fleet, "efficiency_features"), "start_time", "efficiency"
    ):
        efficiencies_by_month[start.date().replace(day=1)].append(efficiency)
    actual = collect_sorted_rows(approx_efficiency_quantiles(spark, large_fleet))
    for row, (month, values) in zip(actual, efficiencies_by_month.items(), strict=True):
        assert row[:2] == (month, len(values))
        assert_quantiles_close(row[2:], (0.1, 0.5, 0.9, 0.99), values)


def test_scatter_sample_is_stratified_representative_and_deterministic(
    spark, large_fleet
):
    features = run_sql_spec(large_fleet, "efficiency_features")
    trips_by_band = defaultdict(list)
    samples_by_band = defaultdict(list)
    for trip in features.to_pylist():
        if trip["avg_external_temp"] is not None:
            trips_by_band[floor(round(trip["avg_external_temp"], 6) / 5) * 5].append(
                trip
            )
    sample = sample_efficiency_scatter(spark, large_fleet).toArrow()
    for trip in sample.to_pylist():
        samples_by_band[trip["band_start"]].append(trip)

    assert samples_by_band.keys() == trips_by_band.keys()
    for band, trips in trips_by_band.items():
        assert len(
            {(trip["vehicle_id"], trip["trip_id"]) for trip in samples_by_band[band]}
        ) == min(50, len(trips))
        assert sum(trip["weight"] for trip in samples_by_band[band]) == pytest.approx(
            len(trips)
        )
        for get_value in (
            lambda trip: round(trip["efficiency"], 6),
            lambda trip: trip["start_time"].timestamp(),
        ):
            band_median = median(map(get_value, trips))
            sample_fraction, band_fraction = (
                fmean(get_value(trip) <= band_median for trip in group)
                for group in (samples_by_band[band], trips)
            )
            assert sample_fraction == pytest.approx(band_fraction, abs=0.35)

    repartitioned_sample_df = sample_by_temperature_band(
        spark.createDataFrame(features).repartition(5)
    )
    assert collect_sorted_rows(
        repartitioned_sample_df, "vehicle_id", "trip_id"
    ) == collect_sorted_rows(sample, "vehicle_id", "trip_id")
