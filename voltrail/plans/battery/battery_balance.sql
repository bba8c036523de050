-- The monthly rises and falls of each battery, by activity.
WITH steps AS (
    SELECT *, lag(s) OVER (PARTITION BY vehicle_id ORDER BY ingestion_timestamp) AS previous
    FROM (SELECT DISTINCT vehicle_id, ingestion_timestamp, soc, state, is_charging FROM vehicle_status) s
    WHERE soc BETWEEN 0 AND 100
)
SELECT vehicle_id,
       date_trunc('month', timezone('UTC', ingestion_timestamp))::DATE AS month_start,
       CASE WHEN 'charging' IN (is_charging, previous.is_charging) THEN 'charging'
            WHEN 'ignition_on' IN (state, previous.state) THEN 'driving'
            ELSE 'standing' END AS activity,
       count(*) AS step_count,
       sum(greatest(soc - previous.soc, 0)) * 0.77 AS kwh_gained,
       sum(greatest(previous.soc - soc, 0)) * 0.77 AS kwh_lost
FROM steps
WHERE previous.soc IS NOT NULL
GROUP BY ALL
