-- The report of one night's backfill.
WITH snapshots AS (FROM vehicle_status), night AS (SELECT TIMESTAMPTZ '2024-04-16 00:00:00+00' AS as_of)
SELECT * FROM (${backfill_counts})
