-- The features of the plausible trips whose energy was read off the battery.
SELECT f.*
FROM (${efficiency_features}) f JOIN (${trips}) USING (vehicle_id, trip_id)
WHERE NOT is_consumption_estimated AND f.avg_external_temp IS NOT NULL AND avg_speed <= 200
