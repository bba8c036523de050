-- The coordinates with at least 0.15% of the incomplete snapshots.
WITH snapshots AS (FROM vehicle_status), night AS (SELECT TIMESTAMPTZ '2024-04-16 00:00:00+00' AS as_of)
SELECT latitude, longitude, count(*) AS estimated_rows
FROM (${incomplete_positions})
GROUP BY latitude, longitude
QUALIFY count(*) >= 0.0015::DOUBLE * sum(count(*)) OVER ()
