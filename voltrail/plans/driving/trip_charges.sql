-- The sessions that start during a trip.
SELECT c.vehicle_id, session_id, trip_id,
       (row_number() OVER (PARTITION BY c.vehicle_id, trip_id ORDER BY session_id))::INT AS charge_number,
       c.start_time, c.end_time, duration_minutes, kwh_added, c.end_time > t.end_time AS outlasts_trip
FROM (${charging_sessions}) c
ASOF JOIN (${trips}) t ON t.vehicle_id = c.vehicle_id AND c.start_time >= t.start_time
WHERE c.start_time <= t.end_time
