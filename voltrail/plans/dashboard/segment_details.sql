-- The figures shown for each drive.
SELECT vehicle_id, segment_id, trip_id,
       coalesce(nullif(start_city, ''), 'Unknown') || ', ' || coalesce(nullif(start_country, ''), 'XX') AS origin,
       coalesce(nullif(end_city, ''), 'Unknown') || ', ' || coalesce(nullif(end_country, ''), 'XX') AS destination,
       distance_km, duration_minutes, kwh_consumed, start_soc, end_soc,
       kwh_consumed / distance_km * 100 AS kwh_per_100km,
       if(duration_minutes = 0, 0, distance_km * 60 / duration_minutes) AS avg_speed_kmh,
       coalesce(end_altitude, 0) - coalesce(start_altitude, 0) AS elevation_change_m,
       coalesce(avg_external_temp, 0) AS avg_temp,
       (trip_soc_drop < 4) IS TRUE AS is_estimated
FROM (${driving_segments})
JOIN (${segment_endpoints}) USING (vehicle_id, segment_id)
JOIN (${segment_energy}) USING (vehicle_id, segment_id, distance_km)
