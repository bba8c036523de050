-- The trips of the merged and then enriched snapshots.
WITH merged AS MATERIALIZED (${merge_polls_into_status}),
enriched AS MATERIALIZED (
    WITH snapshots AS (FROM merged), night AS (SELECT TIMESTAMPTZ '2024-04-18 00:00:00+00' AS as_of)
    SELECT * EXCLUDE (is_changed) FROM (${backfilled_snapshots})
)
SELECT * EXCLUDE (segments, charge_sessions) FROM (WITH vehicle_status AS (FROM enriched) FROM (${trips}))
