-- The range on each vehicle's newest charge level.
SELECT vehicle_id, soc, soc / 100 * 77 AS remaining_kwh,
       coalesce(recent.kwh_per_100km, 16) AS kwh_per_100km,
       trip_count = 0 AS uses_default,
       remaining_kwh / coalesce(recent.kwh_per_100km, 16) * 100 AS range_km
FROM (${newest_snapshots}) JOIN (${trailing_stats}) recent USING (vehicle_id)
WHERE window_days = 30
