-- The faults in each vehicle's snapshots.
WITH checked AS (
    SELECT *, mileage < lag(mileage IGNORE NULLS) OVER (PARTITION BY vehicle_id ORDER BY ingestion_timestamp) AS rolls_back
    FROM (SELECT *, count(*) AS copies FROM vehicle_status GROUP BY ALL)
)
SELECT vehicle_id,
       count(*) AS snapshots,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) - count(state) AS null_states,
       count(*) FILTER (state = address_state) AS overwritten_states,
       count(*) - count(soc) AS null_socs,
       count(*) FILTER (soc < 0 OR soc > 100) AS invalid_socs,
       count(*) FILTER (list_count([latitude, longitude]) = 1) AS half_positions,
       count(latitude + longitude) FILTER (latitude = 0 AND longitude = 0 OR abs(latitude) > 90 OR abs(longitude) > 180)
           AS invalid_positions,
       count(*) FILTER (rolls_back) AS odometer_rollbacks
FROM checked
GROUP BY vehicle_id
