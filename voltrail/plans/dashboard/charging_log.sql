-- Each vehicle's 100 latest sessions. Counted in tenths, a decimal half is exact and can be rounded to even.
SELECT vehicle_id, session_id,
       strftime(timezone('UTC', start_time), '%Y-%m-%d %H:%M') AS start_text,
       coalesce(nullif(city, ''), 'Unknown') || ', ' || coalesce(nullif(country, ''), 'XX') AS place,
       duration_minutes, start_soc, end_soc,
       round_even(round(kwh_added * 1e6) / 1e5, 0) / 10 AS kwh_added,
       round_even(round(max_charging_power * 1e6) / 1e5, 0) / 10 AS max_charging_power,
       charging_type
FROM (${charging_sessions})
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY start_time DESC) <= 100
