-- The long rests. All rows of one rest have the same number of other rows before them.
WITH flagged AS (
    SELECT *, (state = 'parked' AND is_charging IS DISTINCT FROM 'charging') IS TRUE AS rests FROM vehicle_status
), islands AS (
    SELECT *, count(*) FILTER (NOT rests) OVER (PARTITION BY vehicle_id ORDER BY ingestion_timestamp) AS island FROM flagged
)
SELECT vehicle_id,
       min(ingestion_timestamp) AS start_time,
       max(ingestion_timestamp) AS end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 3600e6 AS parked_hours,
       arg_min_null(soc, ingestion_timestamp) AS start_soc,
       arg_max_null(soc, ingestion_timestamp) AS end_soc,
       start_soc - end_soc AS soc_lost,
       soc_lost * 24 / parked_hours AS soc_lost_per_day,
       soc_lost / 100 * 77 AS kwh_lost
FROM islands
WHERE rests
GROUP BY vehicle_id, island
HAVING parked_hours >= 6 AND count(DISTINCT mileage) = 1
