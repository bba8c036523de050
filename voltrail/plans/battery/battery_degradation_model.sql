-- The fleet's line of capacity on mileage.
WITH vehicles AS (
    SELECT vehicle_id, count(*) AS sessions_used, max(mileage) AS mileage, median(capacity_kwh) AS capacity_kwh
    FROM (${battery_capacity_estimates})
    WHERE mileage IS NOT NULL
    GROUP BY vehicle_id
), fitted AS (
    SELECT regr_slope(capacity_kwh, mileage) AS slope, regr_intercept(capacity_kwh, mileage) AS intercept
    FROM vehicles
    HAVING count(DISTINCT mileage) >= 2
)
SELECT vehicles.*, slope * 10000 AS kwh_per_10000km, intercept + slope * mileage AS expected_kwh,
       capacity_kwh + slope * 50000 AS predicted_kwh
FROM vehicles LEFT JOIN fitted ON true
