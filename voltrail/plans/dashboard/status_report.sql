-- Each vehicle's status card.
SELECT vehicle_id,
       coalesce(soc::TEXT || '%', 'N/A') AS soc_text,
       coalesce(format('{:,} km', mileage), 'N/A') AS odometer_text,
       if(state IS NULL, 'None', coalesce(array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(replace(state, '_', ' '), '\pL+|\PL+')], ''
       ), '')) AS state_text,
       coalesce(format('{:.1f} °C', external_temperature), 'N/A') AS temperature_text,
       strftime(timezone('UTC', ingestion_timestamp), '%Y-%m-%d %H:%M:%S UTC') AS updated_text,
       if(s.longitude IS NULL, NULL, s.latitude) AS latitude,
       if(s.latitude IS NULL, NULL, s.longitude) AS longitude
FROM (${newest_snapshots}) s
