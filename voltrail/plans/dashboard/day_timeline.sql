-- Each day's events in order.
SELECT vehicle_id, activity_date, (row_number() OVER timeline)::INT AS event_number,
       * EXCLUDE (vehicle_id, trip_id, activity_date),
       if(lead(start_time) OVER timeline > end_time + INTERVAL 5 MINUTE,
          (epoch_us(lead(start_time) OVER timeline) - epoch_us(end_time)) // 60000000, NULL) AS parked_minutes_after,
       lead(start_time) OVER timeline IS NULL AS is_last
FROM (${timeline_events})
WINDOW timeline AS (PARTITION BY vehicle_id, activity_date ORDER BY start_time, event_type DESC)
