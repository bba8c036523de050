-- The fleet's 100 latest charging sessions.
SELECT (row_number() OVER (ORDER BY start_time DESC, vehicle_id))::INT AS recency_rank, *
FROM (${charging_sessions})
QUALIFY recency_rank <= 100
