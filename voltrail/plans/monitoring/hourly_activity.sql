-- Distinct snapshots and vehicles per hour.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ingestion_timestamp))) AS hour_start,
       count(DISTINCT (vehicle_id, ingestion_timestamp)) AS snapshots,
       count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT vehicle_id) FILTER (state = 'ignition_on') AS driving_vehicles,
       count(DISTINCT vehicle_id) FILTER (is_charging = 'charging') AS charging_vehicles,
       count(DISTINCT vehicle_id) FILTER (is_online = 'offline') AS offline_vehicles
FROM vehicle_status
GROUP BY ALL
