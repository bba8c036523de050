-- The places of trips and sessions that one night's backfill changes.
WITH enriched AS MATERIALIZED (${nightly_backfill}),
old_places AS (${named_places}),
new_places AS (WITH vehicle_status AS (FROM enriched) FROM (${named_places}))
SELECT vehicle_id, place_type, item_id, o.city AS old_city, n.city AS new_city,
       o.country AS old_country, n.country AS new_country, o.altitude AS old_altitude, n.altitude AS new_altitude
FROM old_places o FULL JOIN new_places n USING (vehicle_id, place_type, item_id)
WHERE (o.city, o.country, o.altitude) IS DISTINCT FROM (n.city, n.country, n.altitude)
