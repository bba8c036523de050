-- The verdict on the chargers entered under each vehicle id.
WITH swapped AS (SELECT vehicle_id, longitude AS latitude, latitude AS longitude, radius_m FROM home_chargers),
charges AS (
    SELECT vehicle_id, count(*) AS sessions,
           count(*) FILTER (EXISTS (
               FROM home_chargers there WHERE there.vehicle_id = here.vehicle_id AND ${great_circle_metres} <= radius_m
           )) AS at_home,
           count(*) FILTER (EXISTS (
               FROM swapped there WHERE there.vehicle_id = here.vehicle_id AND ${great_circle_metres} <= radius_m
           )) AS at_swapped_home
    FROM (${charging_sessions}) here
    GROUP BY vehicle_id
), entered AS (
    SELECT vehicle_id, count(*) AS chargers, count(latitude + longitude + radius_m) AS complete
    FROM (SELECT DISTINCT * FROM home_chargers)
    GROUP BY vehicle_id
)
SELECT vehicle_id, chargers, coalesce(sessions, 0) AS session_count, coalesce(at_home, 0) AS home_sessions,
       CASE WHEN (upper(vehicle_id) IN (SELECT upper(vehicle_id) FROM vehicle_status)) IS NOT TRUE THEN 'unknown_vehicle'
            WHEN vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_status) THEN 'wrong_case'
            WHEN at_home > 0 THEN 'in_use'
            WHEN complete = 0 THEN 'incomplete'
            WHEN at_swapped_home > 0 THEN 'swapped_coordinates'
            ELSE 'unused' END AS verdict
FROM entered LEFT JOIN charges USING (vehicle_id)
