-- The falls in charge level from a resting snapshot to a charging one.
WITH steps AS (
    SELECT *, lag(s) OVER (PARTITION BY vehicle_id ORDER BY ingestion_timestamp) AS previous
    FROM (SELECT DISTINCT vehicle_id, ingestion_timestamp, soc, state, is_charging FROM vehicle_status) s
)
SELECT vehicle_id, ingestion_timestamp AS charge_time, previous.ingestion_timestamp AS parked_time,
       previous.soc AS soc_before, soc AS soc_after, previous.soc - soc AS soc_lost, soc_lost / 100 * 77 AS kwh_lost
FROM steps
WHERE is_charging = 'charging' AND soc < previous.soc
  AND previous.state = 'parked' AND previous.is_charging IS DISTINCT FROM 'charging'
