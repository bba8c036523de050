-- The distinct snapshots that have a latitude.
SELECT DISTINCT vehicle_id, ingestion_timestamp AS fix_time,
       struct_pack(latitude, longitude, altitude, city, country) AS place
FROM vehicle_status
WHERE latitude IS NOT NULL
