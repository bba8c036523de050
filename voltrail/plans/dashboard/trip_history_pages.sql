-- Each vehicle's trips in pages of 20, newest first.
WITH counted AS (SELECT *, max(trip_id) OVER (PARTITION BY vehicle_id) AS trip_count FROM (${trips}))
SELECT vehicle_id, trip_id,
       ((trip_count - trip_id) // 20 + 1)::INT AS page_number,
       ((trip_count - trip_id) % 20 + 1)::INT AS row_on_page,
       ((trip_count + 19) // 20)::INT AS page_count,
       start_time,
       coalesce(end_city || ', ' || coalesce(end_country, 'XX'), 'Unknown') AS destination,
       total_duration_minutes, distance_km, kwh_consumed, kwh_consumed / distance_km * 100 AS kwh_per_100km
FROM counted
