-- The fixes on either side of each snapshot.
WITH fixes AS (${position_fixes})
SELECT s.vehicle_id, s.ingestion_timestamp,
       l.fix_time AS last_time, l.place.latitude AS last_latitude, l.place.longitude AS last_longitude,
       l.place.altitude AS last_altitude, l.place.city AS last_city, l.place.country AS last_country,
       n.fix_time AS next_time, n.place.latitude AS next_latitude, n.place.longitude AS next_longitude,
       n.place.altitude AS next_altitude, n.place.city AS next_city, n.place.country AS next_country
FROM vehicle_status s
ASOF LEFT JOIN fixes l ON l.vehicle_id = s.vehicle_id AND s.ingestion_timestamp >= l.fix_time
ASOF LEFT JOIN fixes n ON n.vehicle_id = s.vehicle_id AND s.ingestion_timestamp <= n.fix_time
