-- Sessions and energy per vehicle and day.
SELECT vehicle_id, timezone('UTC', start_time)::DATE AS activity_date,
       count(*) AS session_count, coalesce(sum(kwh_added), 0) AS kwh_added
FROM (${charging_sessions})
GROUP BY ALL
