-- The silences of more than three hours, ended or not.
WITH silences AS (
    SELECT vehicle_id, last_seen,
           lead(last_seen) OVER (PARTITION BY vehicle_id ORDER BY last_seen) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(last_seen) OVER ())) - epoch_us(last_seen) AS micros
    FROM (SELECT DISTINCT vehicle_id, ingestion_timestamp AS last_seen FROM vehicle_status)
)
SELECT vehicle_id, last_seen, resumed_at, micros // 60000000 AS silent_minutes FROM silences WHERE micros > 3 * 3600e6
