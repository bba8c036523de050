-- Each vehicle's driving, charging, cost and standing losses per month.
WITH entries AS (
    SELECT vehicle_id, timezone('UTC', start_time) AS booked, trip_id, distance_km, kwh_consumed FROM (${trips})
    UNION ALL BY NAME
    SELECT * EXCLUDE (month_start), month_start::TIMESTAMP AS booked FROM (${charging_cost})
    UNION ALL BY NAME
    SELECT vehicle_id, timezone('UTC', start_time) AS booked, kwh_lost AS drained FROM (${phantom_drain})
    UNION ALL BY NAME
    SELECT vehicle_id, timezone('UTC', charge_time) AS booked, kwh_lost AS recalibrated FROM (${recalibration_loss})
), monthly AS (
    SELECT vehicle_id, date_trunc('month', booked)::DATE AS month_start,
           count(trip_id) AS trip_count,
           coalesce(sum(distance_km), 0)::BIGINT AS distance_km,
           coalesce(sum(kwh_consumed), 0) AS kwh_consumed,
           coalesce(sum(session_count), 0)::BIGINT AS session_count,
           coalesce(sum(kwh_added), 0) AS kwh_added,
           coalesce(sum(kwh_added) FILTER (location_kind = 'home'), 0) AS home_kwh,
           if(bool_or(session_count > 0 AND cost IS NULL), NULL, coalesce(sum(cost), 0)) AS cost,
           coalesce(sum(drained), 0) AS drain_kwh,
           coalesce(sum(recalibrated), 0) AS recalibration_kwh
    FROM entries
    GROUP BY ALL
)
SELECT * EXCLUDE (drain_kwh, recalibration_kwh), cost / nullif(distance_km, 0) * 100 AS cost_per_100km,
       drain_kwh, recalibration_kwh
FROM monthly
