-- Snapshots with and without address columns as one table.
SELECT * FROM vehicle_status UNION ALL BY NAME SELECT * FROM status_archive
