-- Each trip's charges, with the distance of the drives between each and its neighbours.
WITH stops AS (
    SELECT vehicle_id, trip_id, segments, unnest(charge_sessions, max_depth := 2) FROM (${trips})
), ordered AS (
    SELECT *, lag(start_time, 1, '-infinity') OVER trip AS previous_stop, lead(start_time, 1, 'infinity') OVER trip AS next_stop
    FROM stops
    WINDOW trip AS (PARTITION BY vehicle_id, trip_id ORDER BY start_time)
)
SELECT vehicle_id, session_id, trip_id, start_time, duration_minutes,
       coalesce(nullif(city, ''), 'Unknown') || ', ' || coalesce(nullif(country, ''), 'XX') AS place,
       charging_type, max_charging_power, start_soc, end_soc, kwh_added,
       list_sum([if(s.start_time > previous_stop AND s.start_time <= start_time, s.distance_km, 0) FOR s IN segments])::BIGINT
           AS km_before,
       list_sum([if(s.start_time > start_time AND s.start_time <= next_stop, s.distance_km, 0) FOR s IN segments])::BIGINT
           AS km_after
FROM ordered
