-- Trips and kilometres per vehicle and day.
SELECT vehicle_id, timezone('UTC', start_time)::DATE AS activity_date,
       count(*) AS trip_count, sum(distance_km)::BIGINT AS distance_km
FROM (${trips})
GROUP BY ALL
