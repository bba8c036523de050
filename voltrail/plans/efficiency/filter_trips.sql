-- The features of the trips within the preset bounds.
SELECT f.*, start_city, end_city
FROM (${efficiency_features}) f JOIN (${trips}) t USING (vehicle_id, trip_id)
WHERE timezone('UTC', t.start_time)::DATE BETWEEN '2024-02-01' AND '2024-04-14'
  AND hour(timezone('UTC', t.start_time)) BETWEEN 6 AND 17
  AND total_duration_minutes BETWEEN 10 AND 240
  AND start_country IN ('XA', 'XB', 'QM', 'QN')
  AND end_country IN ('XA', 'XB', 'XC', 'QM', 'QN')
