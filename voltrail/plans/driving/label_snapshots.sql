-- Each distinct snapshot's drive, trip and charge.
SELECT vehicle_id, ingestion_timestamp, is_segment_start, segment_id, trip_id, is_session_start, session_id
FROM (${numbered_snapshots}) LEFT JOIN (${segment_energy}) USING (vehicle_id, segment_id)
