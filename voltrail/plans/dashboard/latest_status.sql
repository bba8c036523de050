-- Each vehicle's newest snapshot, with the newest of all marked.
SELECT *, row_number() OVER (ORDER BY ingestion_timestamp DESC, vehicle_id) = 1 AS is_fleet_latest
FROM (${newest_snapshots})
