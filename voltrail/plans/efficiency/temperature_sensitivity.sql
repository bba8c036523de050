-- Each vehicle's line of efficiency on temperature.
SELECT vehicle_id, count(*) AS trips_used,
       regr_intercept(efficiency, avg_external_temp) AS intercept,
       regr_slope(efficiency, avg_external_temp) AS per_degree,
       if(intercept > 0, 7700 / intercept, NULL) AS winter_range_km,
       if(intercept + 20 * per_degree > 0, 7700 / (intercept + 20 * per_degree), NULL) AS summer_range_km
FROM (${measured_trips})
GROUP BY vehicle_id
HAVING count(*) >= 8 AND round(max(avg_external_temp) - min(avg_external_temp), 6) >= 5
