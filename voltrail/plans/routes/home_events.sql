-- The located snapshots that are on the other side of a home charger's circle than the one before.
WITH located AS (
    SELECT DISTINCT vehicle_id, ingestion_timestamp, soc, EXISTS (
        FROM home_chargers there WHERE there.vehicle_id = here.vehicle_id AND ${great_circle_metres} <= radius_m
    ) AS at_home
    FROM vehicle_status here
    WHERE abs(latitude) + abs(longitude) > 0
)
SELECT vehicle_id, ingestion_timestamp AS event_time, if(at_home, 'arrive', 'leave') AS event_type, soc
FROM located
QUALIFY at_home <> lag(at_home) OVER (PARTITION BY vehicle_id ORDER BY ingestion_timestamp)
