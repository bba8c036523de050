-- Every element of every vehicles list as a snapshot, with the reason for rejecting it, if any.
WITH elements AS (
    SELECT * EXCLUDE (vehicles), unnest(vehicles) AS vehicle, (generate_subscripts(vehicles, 1) - 1)::INT AS record_index
    FROM (${parsed_deliveries})
), flattened AS (
    SELECT delivery_id, garage_id, landed_at, payload, record_index,
           polled_at AS ingestion_timestamp,
           nullif(vehicle ->> '$.vin', '') AS vehicle_id,
           try_cast(trunc(try_cast((vehicle -> '$.odometer')::TEXT AS DOUBLE)) AS BIGINT) AS mileage,
           try_cast((vehicle -> '$.electric_drive.level')::TEXT AS DOUBLE) AS soc,
           try_cast((vehicle -> '$.charging.power')::TEXT AS DOUBLE) AS charging_power,
           vehicle ->> '$.charging.type' AS charging_type,
           vehicle ->> '$.charging.state' AS is_charging,
           vehicle ->> '$.connection_state' AS is_online,
           try_cast((vehicle -> '$.outside_temperature')::TEXT AS DOUBLE) - 273.15 AS external_temperature,
           try_cast((vehicle -> '$.position.latitude')::TEXT AS DOUBLE) AS latitude,
           try_cast((vehicle -> '$.position.longitude')::TEXT AS DOUBLE) AS longitude,
           vehicle ->> '$.state' AS state
    FROM elements
)
SELECT *, CASE WHEN ingestion_timestamp IS NULL THEN 'no_poll_time'
               WHEN vehicle_id IS NULL THEN 'no_vin'
               WHEN nullif(state, '') IS NULL THEN 'no_state' END AS reason
FROM flattened
