-- The last fix in the pause before each drive, and the first in the pause after it.
WITH fixes AS (${position_fixes}),
pauses AS (
    SELECT *,
           lag(end_time, 1, '-infinity') OVER drives AS pause_began,
           lead(start_time, 1, 'infinity') OVER drives AS pause_ends
    FROM (${driving_segments})
    WINDOW drives AS (PARTITION BY vehicle_id ORDER BY segment_id)
), placed AS (
    SELECT s.vehicle_id, s.segment_id,
           if(l.fix_time > s.pause_began, l.place, NULL) AS origin,
           if(n.fix_time < s.pause_ends, n.place, NULL) AS destination
    FROM pauses s
    ASOF LEFT JOIN fixes l ON l.vehicle_id = s.vehicle_id AND s.start_time >= l.fix_time
    ASOF LEFT JOIN fixes n ON n.vehicle_id = s.vehicle_id AND s.end_time <= n.fix_time
)
SELECT vehicle_id, segment_id,
       origin.latitude AS start_latitude, origin.longitude AS start_longitude, origin.altitude AS start_altitude,
       origin.city AS start_city, origin.country AS start_country,
       destination.latitude AS end_latitude, destination.longitude AS end_longitude,
       destination.altitude AS end_altitude, destination.city AS end_city, destination.country AS end_country
FROM placed
