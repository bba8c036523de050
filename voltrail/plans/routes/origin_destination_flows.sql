-- The trips between each pair of towns.
SELECT start_city, coalesce(start_country, 'XX') AS start_country, end_city, coalesce(end_country, 'XX') AS end_country,
       count(*) AS trip_count,
       count(DISTINCT vehicle_id) AS vehicle_count,
       sum(distance_km)::BIGINT AS distance_km,
       median(total_duration_minutes) AS median_minutes,
       100 * sum(kwh_consumed) / sum(distance_km) AS kwh_per_100km,
       count(*) FILTER (len(charge_sessions) > 0) AS trips_with_charge
FROM (${trips})
WHERE start_city IS NOT NULL AND end_city IS NOT NULL
GROUP BY 1, 2, 3, 4
