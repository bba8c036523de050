-- The report of one backfill. The including statement defines `snapshots` and `night`.
WITH backfilled AS MATERIALIZED (${backfilled_snapshots}),
candidates AS (
    SELECT altitude, list_count([city, country, address_state, postcode, road]) AS address_parts
    FROM (SELECT DISTINCT * FROM (${incomplete_positions})) LEFT JOIN (${resolved_lookups}) USING (latitude, longitude)
),
remaining AS (WITH snapshots AS (FROM backfilled) SELECT DISTINCT * FROM (${incomplete_positions}))
SELECT count(*) AS coordinates_found,
       count(altitude) AS altitudes_resolved,
       count(*) FILTER (address_parts > 0) AS addresses_resolved,
       count(altitude) FILTER (address_parts = 5) AS fully_resolved,
       (SELECT count(*) FROM backfilled WHERE is_changed) AS rows_changed,
       (SELECT count(*) FROM remaining) AS coordinates_left
FROM candidates
