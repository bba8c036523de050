-- The snapshots after one backfill, and whether it changed them. The including statement defines `snapshots` and `night`.
WITH updates AS (
    SELECT *, (SELECT as_of FROM night) - INTERVAL 2 HOUR AS settled_before
    FROM (${resolved_lookups}) SEMI JOIN (${incomplete_positions}) USING (latitude, longitude)
)
SELECT s.* REPLACE (
           coalesce(u.altitude, s.altitude) AS altitude,
           coalesce(u.city, s.city) AS city,
           coalesce(u.country, s.country) AS country,
           coalesce(u.address_state, s.address_state) AS address_state,
           coalesce(u.postcode, s.postcode) AS postcode,
           coalesce(u.road, s.road) AS road
       ),
       list_bool_or([pair[1] IS NOT NULL AND pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(
           [u.altitude::TEXT, u.city, u.country, u.address_state, u.postcode, u.road],
           [s.altitude::TEXT, s.city, s.country, s.address_state, s.postcode, s.road]
       )]) AS is_changed
FROM snapshots s
LEFT JOIN updates u
       ON u.latitude = round(s.latitude, 5) AND u.longitude = round(s.longitude, 5) AND s.ingestion_timestamp < u.settled_before
