-- The positions from half an hour before each trip to half an hour after it, or else its two ends.
WITH trips AS MATERIALIZED (${trips}),
traced AS (
    SELECT vehicle_id, trip_id,
           row_number() OVER (PARTITION BY vehicle_id, trip_id ORDER BY ingestion_timestamp) AS point_number,
           ingestion_timestamp AS point_time, latitude, longitude, altitude, false AS is_fallback
    FROM trips JOIN vehicle_status USING (vehicle_id)
    WHERE ingestion_timestamp BETWEEN start_time - INTERVAL 30 MINUTE AND end_time + INTERVAL 30 MINUTE
      AND latitude + longitude IS NOT NULL
), untraced AS (
    SELECT * FROM trips ANTI JOIN traced USING (vehicle_id, trip_id)
    WHERE start_latitude + start_longitude + end_latitude + end_longitude IS NOT NULL
)
SELECT * FROM traced
UNION ALL SELECT vehicle_id, trip_id, 1, NULL, start_latitude, start_longitude, start_altitude, true FROM untraced
UNION ALL SELECT vehicle_id, trip_id, 2, NULL, end_latitude, end_longitude, end_altitude, true FROM untraced
