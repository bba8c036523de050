-- Both metrics for every day of each vehicle's active months.
WITH daily AS (
    SELECT vehicle_id, activity_date, 'km' AS metric, distance_km::DOUBLE AS total FROM (${daily_distance})
    UNION ALL
    SELECT vehicle_id, activity_date, 'kwh', kwh_added FROM (${daily_charging})
), months AS (
    SELECT DISTINCT vehicle_id, date_trunc('month', activity_date)::DATE AS month_start, unnest(['km', 'kwh']) AS metric
    FROM daily
), grid AS (
    SELECT *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS activity_date FROM months
)
SELECT vehicle_id, activity_date, metric,
       ((activity_date - date_trunc('week', month_start)::DATE) // 7)::INT AS week_index,
       (isodow(activity_date) - 1)::INT AS weekday_index,
       coalesce(total, 0) AS amount,
       if(round(total, 6) > 0, greatest(0.2, total / max(total) OVER (PARTITION BY vehicle_id, metric)), NULL) AS intensity
FROM grid LEFT JOIN daily USING (vehicle_id, activity_date, metric)
