-- The efficiency and conditions of each trip of at least 5 km.
SELECT vehicle_id, trip_id, start_time, distance_km, avg_external_temp,
       kwh_consumed / distance_km * 100 AS efficiency,
       distance_km / (nullif(driving_duration_minutes, 0) / 60) AS avg_speed,
       end_altitude - start_altitude AS elevation_change
FROM (${trips})
WHERE distance_km >= 5
