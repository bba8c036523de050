-- The coordinate of each settled, incomplete snapshot. The including statement defines `snapshots` and `night`.
SELECT round(latitude, 5) AS latitude, round(longitude, 5) AS longitude
FROM snapshots
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND ingestion_timestamp + INTERVAL 2 HOUR < (SELECT as_of FROM night)
  AND list_count([altitude::TEXT, city, country, address_state, postcode, road]) < 6
