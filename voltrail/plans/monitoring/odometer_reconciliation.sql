-- Each vehicle's odometer against its trips.
WITH odometers AS (
    SELECT vehicle_id,
           arg_min(mileage, ingestion_timestamp) AS first_mileage, arg_max(mileage, ingestion_timestamp) AS last_mileage
    FROM vehicle_status
    GROUP BY vehicle_id
), driven AS (SELECT vehicle_id, sum(distance_km)::BIGINT AS km FROM (${trips}) GROUP BY vehicle_id)
SELECT odometers.*, last_mileage - first_mileage AS odometer_km, coalesce(km, 0) AS trip_km,
       odometer_km - trip_km AS unexplained_km, if(odometer_km > 0, trip_km / odometer_km, NULL) AS coverage
FROM odometers LEFT JOIN driven USING (vehicle_id)
