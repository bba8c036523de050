-- The nearest known place within 500 metres of each unresolved candidate. That is less than 0.005 degrees of latitude.
WITH known AS (SELECT * FROM (${coordinate_enrichment}) WHERE city <> 'Unknown'),
unresolved AS (SELECT * FROM (${backfill_candidates}) ANTI JOIN known USING (latitude, longitude)),
nearest AS (
    SELECT here.latitude, here.longitude, there.latitude AS source_latitude, there.longitude AS source_longitude,
           ${great_circle_metres} AS distance_m, there.city, there.country, there.altitude
    FROM unresolved here JOIN known there ON there.latitude BETWEEN here.latitude - 0.005 AND here.latitude + 0.005
    WHERE round(distance_m, 3) <= 500
    QUALIFY row_number() OVER (
        PARTITION BY here.latitude, here.longitude ORDER BY round(distance_m, 3), there.latitude, there.longitude
    ) = 1
)
SELECT * FROM unresolved LEFT JOIN nearest USING (latitude, longitude)
