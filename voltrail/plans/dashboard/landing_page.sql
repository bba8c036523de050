-- Each vehicle's last known readings and recent totals.
WITH recent AS (${trailing_stats}),
known AS (
    SELECT vehicle_id, max(ingestion_timestamp) AS last_seen,
           arg_max(soc, ingestion_timestamp) AS soc,
           arg_max(is_online, ingestion_timestamp) AS is_online,
           arg_max(is_charging, ingestion_timestamp) AS is_charging,
           arg_max(struct_pack(ingestion_timestamp, latitude, longitude, city), ingestion_timestamp)
               FILTER (state = 'parked' AND latitude + longitude IS NOT NULL) AS parking
    FROM vehicle_status
    GROUP BY vehicle_id
)
SELECT vehicle_id, last_seen, soc, soc * 77 / coalesce(m.kwh_per_100km, 16) AS range_km, is_online, is_charging,
       parking.ingestion_timestamp AS parked_time, parking.latitude AS parked_latitude,
       parking.longitude AS parked_longitude, parking.city AS parked_city,
       w.distance_km AS km_7d, w.kwh_consumed AS kwh_7d, m.distance_km AS km_30d, m.kwh_consumed AS kwh_30d
FROM known JOIN recent w USING (vehicle_id) JOIN recent m USING (vehicle_id)
WHERE w.window_days = 7 AND m.window_days = 30
