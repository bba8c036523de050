-- How merging the polls changes the trips.
WITH merged AS MATERIALIZED (${merge_polls_into_status}),
old_trips AS (${trips}),
new_trips AS (WITH vehicle_status AS (FROM merged) FROM (${trips}))
SELECT vehicle_id, start_time,
       CASE WHEN o.trip_id IS NULL THEN 'insert' WHEN n.trip_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.trip_id AS old_trip_id, n.trip_id AS new_trip_id,
       o.end_time AS old_end_time, n.end_time AS new_end_time,
       o.distance_km AS old_distance_km, n.distance_km AS new_distance_km,
       o.segment_count AS old_segment_count, n.segment_count AS new_segment_count
FROM old_trips o FULL JOIN new_trips n USING (vehicle_id, start_time)
WHERE (o.trip_id, o.end_time, o.distance_km, o.segment_count)
      IS DISTINCT FROM (n.trip_id, n.end_time, n.distance_km, n.segment_count)
