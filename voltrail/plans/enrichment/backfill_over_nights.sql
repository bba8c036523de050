-- The reports of three backfills, each on the table that the one before left.
WITH first_night AS (SELECT TIMESTAMPTZ '2024-04-15 00:00:00+00' AS as_of),
second_night AS (SELECT TIMESTAMPTZ '2024-04-16 00:00:00+00' AS as_of),
third_night AS (SELECT TIMESTAMPTZ '2024-04-17 00:00:00+00' AS as_of),
after_first AS MATERIALIZED (
    WITH snapshots AS (FROM vehicle_status), night AS (FROM first_night)
    SELECT * EXCLUDE (is_changed) FROM (${backfilled_snapshots})
),
after_second AS MATERIALIZED (
    WITH snapshots AS (FROM after_first), night AS (FROM second_night)
    SELECT * EXCLUDE (is_changed) FROM (${backfilled_snapshots})
)
(WITH snapshots AS (FROM vehicle_status), night AS (FROM first_night) SELECT (FROM night) AS as_of, * FROM (${backfill_counts}))
UNION ALL
(WITH snapshots AS (FROM after_first), night AS (FROM second_night) SELECT (FROM night), * FROM (${backfill_counts}))
UNION ALL
(WITH snapshots AS (FROM after_second), night AS (FROM third_night) SELECT (FROM night), * FROM (${backfill_counts}))
