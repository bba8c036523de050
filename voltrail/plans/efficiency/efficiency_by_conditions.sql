-- Efficiency per band of temperature, speed and net climb.
WITH factors AS (
    SELECT vehicle_id, distance_km, efficiency,
           unnest(['temperature', 'speed', 'elevation']) AS factor,
           unnest([avg_external_temp, avg_speed, elevation_change]) AS reading,
           unnest([5, 10, 100]) AS width
    FROM (${efficiency_features})
)
SELECT factor, (floor(round(reading, 6) / width) * width)::BIGINT AS band_start,
       count(*) AS trip_count,
       count(DISTINCT vehicle_id) AS vehicle_count,
       sum(distance_km)::BIGINT AS distance_km,
       weighted_avg(efficiency, distance_km) AS weighted_efficiency,
       median(efficiency) AS median_efficiency
FROM factors
WHERE reading IS NOT NULL
GROUP BY 1, 2
