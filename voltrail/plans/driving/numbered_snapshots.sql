-- Each distinct snapshot with its number of copies, and the number of the drive and of the charge it belongs to.
WITH counted AS (
    SELECT *, count(*) AS copies FROM vehicle_status GROUP BY ALL
), flagged AS (
    SELECT *, state = 'ignition_on' AS drives, is_charging IS NOT DISTINCT FROM 'charging' AS charges FROM counted
), edges AS (
    SELECT *,
           (drives AND NOT lag(drives, 1, false) OVER history) IS TRUE AS is_segment_start,
           charges AND NOT lag(charges, 1, false) OVER history AS is_session_start
    FROM flagged
    WINDOW history AS (PARTITION BY vehicle_id ORDER BY ingestion_timestamp)
)
SELECT *,
       if(drives, count(*) FILTER (is_segment_start) OVER history, NULL) AS segment_id,
       if(charges, count(*) FILTER (is_session_start) OVER history, NULL) AS session_id
FROM edges
WINDOW history AS (PARTITION BY vehicle_id ORDER BY ingestion_timestamp)
