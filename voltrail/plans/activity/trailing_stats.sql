-- Each vehicle's totals for the last 7 and 30 days.
WITH periods AS (
    SELECT DISTINCT vehicle_id, unnest([7, 30]) AS window_days, TIMESTAMPTZ '2024-04-16 00:00:00+00' AS as_of
    FROM vehicle_status
)
SELECT p.vehicle_id, window_days,
       count(trip_id) AS trip_count,
       coalesce(sum(distance_km), 0)::BIGINT AS distance_km,
       coalesce(sum(driving_duration_minutes), 0)::BIGINT AS driving_minutes,
       coalesce(sum(kwh_consumed), 0) AS kwh_consumed,
       100 * sum(kwh_consumed) / sum(distance_km) AS kwh_per_100km
FROM periods p
LEFT JOIN (${trips}) t
       ON t.vehicle_id = p.vehicle_id AND start_time > as_of - to_hours(24 * window_days) AND start_time <= as_of
GROUP BY ALL
