-- The distinct coordinates that need a lookup.
WITH snapshots AS (FROM vehicle_status), night AS (SELECT TIMESTAMPTZ '2024-04-16 00:00:00+00' AS as_of)
SELECT DISTINCT * FROM (${incomplete_positions})
