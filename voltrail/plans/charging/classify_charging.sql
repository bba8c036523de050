-- Each session as fast or slow.
SELECT vehicle_id, session_id, start_time, duration_minutes, kwh_added, max_charging_power, charging_type,
       CASE WHEN max_charging_power > 22 THEN 'fast' WHEN max_charging_power <= 22 THEN 'slow' END AS speed_class
FROM (${charging_sessions})
