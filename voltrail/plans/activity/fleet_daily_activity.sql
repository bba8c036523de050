-- The fleet's totals for every day from the first to the last.
WITH daily AS (FROM (${daily_distance}) UNION ALL BY NAME FROM (${daily_charging})),
calendar AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE AS activity_date FROM daily
)
SELECT activity_date,
       count(DISTINCT vehicle_id) AS active_vehicles,
       coalesce(sum(trip_count), 0)::BIGINT AS trip_count,
       coalesce(sum(distance_km), 0)::BIGINT AS distance_km,
       coalesce(sum(session_count), 0)::BIGINT AS session_count,
       coalesce(sum(kwh_added), 0) AS kwh_added
FROM calendar LEFT JOIN daily USING (activity_date)
GROUP BY activity_date
