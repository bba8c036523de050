-- The history with its partition column.
SELECT *, timezone('UTC', ingestion_timestamp)::DATE AS status_date FROM vehicle_status
