-- Each vehicle's trailing totals on every day from its first trip to its last.
WITH dated AS MATERIALIZED (SELECT *, timezone('UTC', start_time)::DATE AS trip_date FROM (${trips})),
calendar AS (
    SELECT vehicle_id, unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS activity_date
    FROM dated
    GROUP BY vehicle_id
)
SELECT c.vehicle_id, activity_date,
       coalesce(sum(distance_km) FILTER (activity_date - trip_date < 7), 0)::BIGINT AS km_7d,
       coalesce(sum(distance_km), 0)::BIGINT AS km_30d,
       100 * sum(kwh_consumed) FILTER (activity_date - trip_date < 7) / km_7d AS efficiency_7d,
       100 * sum(kwh_consumed) / km_30d AS efficiency_30d
FROM calendar c LEFT JOIN dated d ON d.vehicle_id = c.vehicle_id AND trip_date BETWEEN activity_date - 29 AND activity_date
GROUP BY c.vehicle_id, activity_date
