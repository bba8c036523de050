-- The trips of the snapshots with their faults taken out.
WITH plausible AS (
    SELECT vehicle_id, ingestion_timestamp, charging_power, charging_type, external_temperature,
           if(soc > 0 AND soc <= 100, soc, NULL) AS soc,
           if(mileage > 0, mileage, NULL) AS mileage,
           if(lower(trim(state)) IN ('ignition_on', 'parked', 'offline'), lower(trim(state)), NULL) AS state,
           lower(trim(is_charging)) AS is_charging,
           unnest(if(
               (latitude <> 0 OR longitude <> 0) AND abs(latitude) <= 90 AND abs(longitude) <= 180,
               struct_pack(latitude, longitude, altitude, city, country), NULL
           ))
    FROM (SELECT DISTINCT * FROM vehicle_status)
), sensed AS (
    SELECT *, if(mileage IS NULL, NULL, {micros: epoch_us(ingestion_timestamp), km: mileage}) AS odometer,
           if(latitude IS NULL, NULL, struct_pack(micros := epoch_us(ingestion_timestamp), latitude, longitude)) AS place
    FROM plausible
), around AS (
    SELECT *, lag(odometer IGNORE NULLS) OVER history AS odometer_before, lag(place IGNORE NULLS) OVER history AS place_before,
           lead(odometer IGNORE NULLS) OVER history AS odometer_after, lead(place IGNORE NULLS) OVER history AS place_after,
           last_value(is_charging IGNORE NULLS) OVER history AS last_is_charging
    FROM sensed
    WINDOW history AS (PARTITION BY vehicle_id ORDER BY ingestion_timestamp)
), legs AS (
    SELECT vehicle_id, ingestion_timestamp,
           unnest([odometer_before, coalesce(odometer, odometer_before)]) AS low,
           unnest([coalesce(odometer, odometer_after), odometer_after]) AS high,
           unnest([place_before, coalesce(place, place_before)]) AS here,
           unnest([coalesce(place, place_after), place_after]) AS there
    FROM around
    WHERE state IS NULL
), movement AS (
    SELECT vehicle_id, ingestion_timestamp,
           count(*) FILTER (high.km - low.km >= 3 * ((high.micros - low.micros) / 3600000000)) = 2
           OR count(*) FILTER (${great_circle_metres} / 1000 >= 3 * ((there.micros - here.micros) / 3600000000)) = 2 AS moves
    FROM legs
    GROUP BY ALL
), repaired AS MATERIALIZED (
    SELECT around.* REPLACE (
        if(odometer_before.km <= odometer_after.km AND mileage NOT BETWEEN odometer_before.km AND odometer_after.km,
           NULL, mileage) AS mileage,
        coalesce(state, if(moves, 'ignition_on', 'parked')) AS state,
        last_is_charging AS is_charging
    )
    FROM around LEFT JOIN movement USING (vehicle_id, ingestion_timestamp)
)
SELECT * EXCLUDE (segments, charge_sessions) FROM (WITH vehicle_status AS (FROM repaired) FROM (${trips}))
