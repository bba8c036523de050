-- Each vehicle and poll time once: the stored row, or else the first one delivered.
SELECT * EXCLUDE (delivery_id, garage_id, landed_at, payload, record_index, reason)
FROM (SELECT * FROM vehicle_status UNION ALL BY NAME SELECT * FROM (${vehicle_records}) WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY vehicle_id, ingestion_timestamp ORDER BY delivery_id NULLS FIRST, record_index) = 1
