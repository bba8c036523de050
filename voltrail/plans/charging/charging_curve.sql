-- Power by type and charge level, with every vehicle weighing the same.
WITH per_vehicle AS (
    SELECT charging_type, least(floor(soc / 5) * 5, 95)::INT AS soc_band, vehicle_id,
           count(*) AS readings, avg(charging_power) AS mean_power, max(charging_power) AS max_power
    FROM (SELECT DISTINCT * FROM vehicle_status)
    WHERE is_charging = 'charging' AND charging_type IN ('ac', 'dc') AND charging_power IS NOT NULL AND soc BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT charging_type, soc_band, sum(readings)::BIGINT AS readings, count(*) AS vehicle_count,
       avg(mean_power) AS mean_power, median(mean_power) AS median_power, max(max_power) AS max_power
FROM per_vehicle
GROUP BY ALL
