-- Each route's length, ascent and descent.
WITH legs AS (
    SELECT vehicle_id, trip_id, altitude,
           lag(struct_pack(latitude, longitude)) OVER route AS here,
           struct_pack(latitude, longitude) AS there,
           altitude - lag(altitude IGNORE NULLS) OVER route AS rise
    FROM (${trip_route_points})
    WHERE latitude <> 0 OR longitude <> 0
    WINDOW route AS (PARTITION BY vehicle_id, trip_id ORDER BY point_number)
)
SELECT vehicle_id, trip_id,
       coalesce(sum(${great_circle_metres}), 0) / 1000 AS traced_km,
       sum(greatest(rise, 0)) FILTER (altitude IS NOT NULL) AS ascent_m,
       sum(greatest(-rise, 0)) FILTER (altitude IS NOT NULL) AS descent_m,
       min(altitude) AS min_altitude, max(altitude) AS max_altitude
FROM legs
GROUP BY vehicle_id, trip_id
