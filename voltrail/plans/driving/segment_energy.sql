-- Each drive's trip and energy. A pause of 121 minutes or more separates two trips.
WITH paused AS (
    SELECT *, start_soc - end_soc AS soc_drop,
           start_time >= lag(end_time) OVER (PARTITION BY vehicle_id ORDER BY segment_id) + INTERVAL 121 MINUTE AS rested
    FROM (${driving_segments})
), drives AS (
    SELECT *, 1 + count(*) FILTER (rested) OVER (PARTITION BY vehicle_id ORDER BY segment_id) AS trip_id FROM paused
), totals AS (
    SELECT vehicle_id, trip_id,
           sum(soc_drop ORDER BY segment_id) AS trip_soc_drop,
           sum(distance_km)::BIGINT AS trip_km,
           if(trip_soc_drop >= 4, trip_soc_drop / 100 * 77, trip_km / 100 * 16) AS trip_kwh
    FROM drives
    GROUP BY vehicle_id, trip_id
)
SELECT vehicle_id, segment_id, trip_id, distance_km, soc_drop, trip_soc_drop, trip_km, trip_kwh,
       if(soc_drop >= 4, soc_drop / 100 * 77, distance_km * trip_kwh / trip_km) AS kwh_consumed
FROM drives JOIN totals USING (vehicle_id, trip_id)
