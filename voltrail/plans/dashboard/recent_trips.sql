-- The fleet's 100 latest trips.
SELECT (row_number() OVER (ORDER BY start_time DESC, vehicle_id))::INT AS recency_rank, * EXCLUDE (segments, charge_sessions)
FROM (${trips})
QUALIFY recency_rank <= 100
