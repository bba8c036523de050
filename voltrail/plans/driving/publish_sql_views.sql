-- Each vehicle's totals over its trips and sessions.
SELECT vehicle_id,
       count(trip_id) AS trip_count,
       coalesce(sum(len(segments)), 0)::BIGINT AS segment_count,
       coalesce(sum(len(charge_sessions)), 0)::BIGINT AS mid_trip_charges,
       coalesce(sum(distance_km), 0)::BIGINT AS distance_km,
       coalesce(sum(kwh_consumed), 0) AS kwh_consumed,
       count(session_id) AS session_count,
       coalesce(sum(kwh_added), 0) AS kwh_added
FROM (FROM (${trips}) UNION ALL BY NAME FROM (${charging_sessions}))
GROUP BY vehicle_id
