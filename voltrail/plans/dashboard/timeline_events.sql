-- All drives and charges in one shape, each with its trip, if any, and the day that it is shown on.
SELECT vehicle_id, trip_id,
       timezone('UTC', min(start_time) OVER (PARTITION BY vehicle_id, trip_id))::DATE AS activity_date,
       'segment' AS event_type, segment_id AS event_id, start_time, end_time, d.duration_minutes, d.distance_km,
       kwh_consumed AS kwh, origin AS start_place, destination AS end_place
FROM (${segment_details}) d JOIN (${driving_segments}) USING (vehicle_id, segment_id)
UNION ALL
SELECT vehicle_id, trip_id, timezone('UTC', c.start_time)::DATE,
       'charge', session_id, c.start_time, c.end_time, c.duration_minutes, NULL, c.kwh_added,
       coalesce(nullif(city, ''), 'Unknown') || ', ' || coalesce(nullif(country, ''), 'XX') AS place, place
FROM (${charging_sessions}) c LEFT JOIN (${trip_charges}) USING (vehicle_id, session_id)
