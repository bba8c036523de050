-- Monthly energy and cost at home and on the road.
WITH monthly AS (
    SELECT vehicle_id,
           date_trunc('month', timezone('UTC', start_time))::DATE AS month_start,
           if(EXISTS (
               FROM home_chargers there WHERE there.vehicle_id = here.vehicle_id AND ${great_circle_metres} <= radius_m
           ), 'home', 'road') AS location_kind,
           count(*) AS session_count,
           coalesce(sum(kwh_added), 0) AS kwh_added
    FROM (${charging_sessions}) here
    GROUP BY 1, 2, 3
)
SELECT monthly.*, kwh_added * price_per_kwh AS cost FROM monthly LEFT JOIN electricity_rates USING (location_kind)
