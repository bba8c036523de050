-- The charges that last at least two minutes.
SELECT vehicle_id, session_id,
       min(ingestion_timestamp) AS start_time,
       max(ingestion_timestamp) AS end_time,
       (epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS duration_minutes,
       arg_min_null(soc, ingestion_timestamp) AS start_soc,
       arg_max_null(soc, ingestion_timestamp) AS end_soc,
       (end_soc - start_soc) / 100 * 77 AS kwh_added,
       max(charging_power) AS max_charging_power,
       arg_max(charging_type, ingestion_timestamp) AS charging_type,
       arg_min_null(latitude, ingestion_timestamp) AS latitude,
       arg_min_null(longitude, ingestion_timestamp) AS longitude,
       arg_min(city, ingestion_timestamp) AS city,
       arg_min(country, ingestion_timestamp) AS country
FROM (${numbered_snapshots})
WHERE charges
GROUP BY vehicle_id, session_id
HAVING end_time >= start_time + INTERVAL 2 MINUTE
