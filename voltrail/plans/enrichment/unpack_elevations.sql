-- Each requested location with the altitude at its position in the answer.
WITH requested AS (
    SELECT request_id,
           (generate_subscripts(locations, 1) - 1)::INT AS location_index,
           unnest(locations) AS place,
           CASE WHEN status_code < 400 AND json_valid(body) THEN body::JSON END AS answer
    FROM elevation_batches
)
SELECT request_id, location_index,
       round(place.latitude, 5) AS latitude,
       round(place.longitude, 5) AS longitude,
       printf('%.2f', try_cast((answer -> ('$.results[' || location_index || '].elevation'))::TEXT AS DOUBLE))::DOUBLE
           AS altitude
FROM requested
