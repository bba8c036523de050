-- Rejected vehicle records and unusable deliveries.
SELECT delivery_id, record_index, reason, vehicle_id, payload FROM (${vehicle_records}) WHERE reason IS NOT NULL
UNION ALL
SELECT delivery_id, -1, 'unparsable', NULL, payload FROM (${parsed_deliveries}) WHERE vehicles IS NULL
