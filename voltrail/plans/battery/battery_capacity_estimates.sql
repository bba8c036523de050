-- The capacity that each large, closely polled charge points to.
WITH samples AS (
    SELECT *,
           (epoch_us(ingestion_timestamp) - epoch_us(lag(ingestion_timestamp) OVER charge)) / 60e6 AS gap_minutes,
           (charging_power + lag(charging_power) OVER charge) / 2 AS mean_power
    FROM (${numbered_snapshots})
    WHERE charges AND charging_power IS NOT NULL AND soc > 0 AND soc <= 100
    WINDOW charge AS (PARTITION BY vehicle_id, session_id ORDER BY ingestion_timestamp)
)
SELECT vehicle_id, session_id, start_time,
       max(mileage) AS mileage,
       arg_max(soc, ingestion_timestamp) - arg_min(soc, ingestion_timestamp) AS soc_gain,
       sum(mean_power * gap_minutes / 60) AS delivered_kwh,
       delivered_kwh / soc_gain * 100 AS capacity_kwh,
       capacity_kwh / 77 * 100 AS health_percent
FROM samples JOIN (${charging_sessions}) USING (vehicle_id, session_id)
GROUP BY vehicle_id, session_id, start_time
HAVING soc_gain >= 20 AND max(gap_minutes) <= 20
