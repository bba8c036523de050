-- The lookup table with nulls in place of its defaults.
SELECT latitude, longitude, altitude,
       nullif(city, 'Unknown') AS city,
       nullif(country, 'XX') AS country,
       nullif(address_state, 'Unknown') AS address_state,
       nullif(postcode, 'Unknown') AS postcode,
       nullif(road, 'Unknown') AS road
FROM (${coordinate_enrichment})
