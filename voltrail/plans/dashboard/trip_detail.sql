-- Each trip's header.
SELECT vehicle_id, trip_id, strftime(timezone('UTC', start_time), '%b %d, %Y') AS date_text, start_time, end_time,
       distance_km, driving_duration_minutes AS driving_minutes, charging_duration_minutes AS charging_minutes,
       parked_duration_minutes AS parked_minutes
FROM (${trips})
