-- Each vehicle's newest snapshot.
SELECT DISTINCT ON (vehicle_id)
       vehicle_id, ingestion_timestamp, soc, mileage, external_temperature, latitude, longitude, is_charging, is_online, state
FROM vehicle_status
ORDER BY vehicle_id, ingestion_timestamp DESC
