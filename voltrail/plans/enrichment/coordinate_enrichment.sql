-- The newest useful answer for each column of each coordinate.
WITH altitudes AS (
    SELECT latitude, longitude,
           last(altitude ORDER BY requested_at, request_id, location_index) FILTER (altitude IS NOT NULL) AS altitude
    FROM (${unpack_elevations}) JOIN elevation_batches USING (request_id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
), addresses AS (
    SELECT p.latitude, p.longitude,
           last(city ORDER BY requested_at, response_id) FILTER (city <> 'Unknown') AS city,
           last(country ORDER BY requested_at, response_id) FILTER (country <> 'XX') AS country,
           last(address_state ORDER BY requested_at, response_id) FILTER (address_state <> 'Unknown') AS address_state,
           last(postcode ORDER BY requested_at, response_id) FILTER (postcode <> 'Unknown') AS postcode,
           last(road ORDER BY requested_at, response_id) FILTER (road <> 'Unknown') AS road
    FROM (${parse_addresses}) p JOIN geocoder_responses USING (response_id)
    GROUP BY ALL
)
SELECT latitude, longitude, altitude,
       coalesce(city, 'Unknown') AS city,
       coalesce(country, 'XX') AS country,
       coalesce(address_state, 'Unknown') AS address_state,
       coalesce(postcode, 'Unknown') AS postcode,
       coalesce(road, 'Unknown') AS road
FROM altitudes FULL JOIN addresses USING (latitude, longitude)
