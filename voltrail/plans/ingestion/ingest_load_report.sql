-- What became of each garage's deliveries, per day of landing.
WITH per_delivery AS (
    SELECT delivery_id,
           count(*) FILTER (reason IS NULL) AS loaded,
           count(reason) AS rejected,
           count(*) FILTER (reason IS NULL AND landed_at > ingestion_timestamp + INTERVAL 5 MINUTE) AS late
    FROM (${vehicle_records})
    GROUP BY ALL
)
SELECT garage_id,
       timezone('UTC', landed_at)::DATE AS landed_date,
       count(*) AS deliveries,
       count(*) FILTER (len(vehicles) = 0) AS empty_deliveries,
       coalesce(sum(loaded), 0)::BIGINT AS rows_loaded,
       (coalesce(sum(rejected), 0) + count(*) FILTER (vehicles IS NULL))::BIGINT AS rows_rejected,
       coalesce(sum(late), 0)::BIGINT AS rows_late
FROM (${parsed_deliveries}) LEFT JOIN per_delivery USING (delivery_id)
GROUP BY ALL
