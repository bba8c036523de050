-- Each vehicle's 20 latest trips. Counted in tenths, a decimal half is exact and can be rounded to even.
SELECT vehicle_id, trip_id,
       strftime(timezone('UTC', start_time), '%Y-%m-%d') AS trip_date,
       strftime(timezone('UTC', start_time), '%H:%M') AS departure,
       strftime(timezone('UTC', end_time), '%H:%M') AS arrival,
       coalesce(start_city || ', ' || coalesce(start_country, 'XX'), 'Unknown') AS origin,
       coalesce(end_city || ', ' || coalesce(end_country, 'XX'), 'Unknown') AS destination,
       distance_km,
       total_duration_minutes AS duration_minutes,
       round_even(round(kwh_consumed * 1e6) / 1e5, 0) / 10 AS energy_kwh,
       round_even(round(kwh_consumed / distance_km * 100 * 1e6) / 1e5, 0) / 10 AS efficiency,
       is_consumption_estimated IS TRUE AS is_estimated
FROM (${trips})
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY start_time DESC) <= 20
