-- Each route's centre, markers and path.
SELECT vehicle_id, trip_id, count(*) AS point_count,
       avg(latitude) AS center_latitude, avg(longitude) AS center_longitude,
       arg_min(latitude, point_number) AS first_latitude, arg_min(longitude, point_number) AS first_longitude,
       arg_max(latitude, point_number) AS last_latitude, arg_max(longitude, point_number) AS last_longitude,
       bool_or(is_fallback) AS is_fallback,
       list(struct_pack(latitude, longitude) ORDER BY point_number) AS path
FROM (${trip_route_points})
GROUP BY vehicle_id, trip_id
