-- What came of the coordinates that each service was asked about, per day.
WITH asked AS (
    SELECT 'elevation' AS service, requested_at, status_code, altitude IS NOT NULL AS is_resolved
    FROM (${unpack_elevations}) JOIN elevation_batches USING (request_id)
    UNION ALL
    SELECT 'geocoder', requested_at, status_code, country <> 'XX' OR 'Unknown' <> ANY ([city, address_state, postcode, road])
    FROM (${parse_addresses}) JOIN geocoder_responses USING (response_id)
)
SELECT service, timezone('UTC', requested_at)::DATE AS request_date,
       count(*) AS asked,
       count(*) - count(status_code) AS timed_out,
       count(*) FILTER (status_code >= 400) AS refused,
       count(*) FILTER (is_resolved) AS resolved,
       count(status_code) - refused - resolved AS empty
FROM asked
GROUP BY 1, 2
