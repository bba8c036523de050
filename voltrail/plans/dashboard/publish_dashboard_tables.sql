-- What the dashboard's five tables hold for each vehicle and day of its calendar.
WITH days AS (
    SELECT vehicle_id, activity_date, (sum(amount) FILTER (metric = 'km'))::BIGINT AS distance_km,
           sum(amount) FILTER (metric = 'kwh') AS kwh_added
    FROM (${activity_calendar})
    GROUP BY ALL
), routed AS (
    SELECT vehicle_id, timezone('UTC', start_time)::DATE AS activity_date, count(DISTINCT trip_id) AS trips,
           count(point_number) AS points, count(*) FILTER (point_number IS NULL) AS unrouted
    FROM (${trips}) LEFT JOIN (${trip_route_points}) USING (vehicle_id, trip_id)
    GROUP BY ALL
), events AS (
    SELECT vehicle_id, activity_date, count(*) AS events FROM (${day_timeline}) GROUP BY ALL
)
SELECT days.*, coalesce(trips, 0) AS trip_count, coalesce(session_count, 0) AS session_count,
       coalesce(events.events, 0) AS timeline_events, coalesce(points, 0) AS route_points,
       coalesce(unrouted, 0) AS trips_without_route
FROM days
LEFT JOIN routed USING (vehicle_id, activity_date)
LEFT JOIN (${daily_charging}) USING (vehicle_id, activity_date)
LEFT JOIN events USING (vehicle_id, activity_date)
