-- Every place that the trips and the charging sessions name.
WITH t AS MATERIALIZED (${trips}),
s AS (SELECT vehicle_id, unnest(segments, max_depth := 2) FROM t),
c AS (SELECT vehicle_id, unnest(charge_sessions, max_depth := 2) FROM t)
SELECT vehicle_id, 'trip_start' AS place_type, trip_id AS item_id,
       start_city AS city, start_country AS country, start_altitude AS altitude FROM t
UNION ALL SELECT vehicle_id, 'trip_end', trip_id, end_city, end_country, end_altitude FROM t
UNION ALL SELECT vehicle_id, 'segment_start', segment_id, start_city, start_country, start_altitude FROM s
UNION ALL SELECT vehicle_id, 'segment_end', segment_id, end_city, end_country, end_altitude FROM s
UNION ALL SELECT vehicle_id, 'trip_charge', session_id, city, country, NULL FROM c
UNION ALL SELECT vehicle_id, 'session', session_id, city, country, NULL FROM (${charging_sessions})
