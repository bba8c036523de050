-- The drives that cover some distance.
SELECT vehicle_id, segment_id,
       min(ingestion_timestamp) AS start_time,
       max(ingestion_timestamp) AS end_time,
       (epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS duration_minutes,
       max(mileage) - min(mileage) AS distance_km,
       arg_min_null(soc, ingestion_timestamp) AS start_soc,
       arg_max_null(soc, ingestion_timestamp) AS end_soc,
       weighted_avg(external_temperature, copies) AS avg_external_temp
FROM (${numbered_snapshots})
WHERE drives
GROUP BY vehicle_id, segment_id
HAVING max(mileage) > min(mileage)
