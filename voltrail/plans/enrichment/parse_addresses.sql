-- The cleaned address in each geocoder answer.
WITH answers AS (
    SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body::JSON -> '$.address' END AS a
    FROM geocoder_responses
), chosen AS (
    SELECT response_id, latitude, longitude, [
        coalesce(nullif(a ->> 'city', ''), nullif(a ->> 'town', ''), nullif(a ->> 'village', ''), a ->> 'county'),
        upper(a ->> 'country_code'),
        coalesce(nullif(a ->> 'state', ''), nullif(a ->> 'province', ''), a ->> 'region'),
        a ->> 'postcode',
        coalesce(nullif(a ->> 'road', ''), a ->> 'pedestrian')
    ] AS raw, [nullif(replace(replace(part, chr(10), ', '), chr(13), ''), '') FOR part IN raw] AS parts
    FROM answers
)
SELECT response_id, round(latitude, 5) AS latitude, round(longitude, 5) AS longitude,
       coalesce(parts[1], 'Unknown') AS city,
       coalesce(parts[2], 'XX') AS country,
       coalesce(parts[3], 'Unknown') AS address_state,
       coalesce(parts[4], 'Unknown') AS postcode,
       coalesce(parts[5], 'Unknown') AS road
FROM chosen
