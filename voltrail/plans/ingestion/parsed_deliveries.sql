-- Every delivery with its list of vehicle records, which is null if the payload cannot be used.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM garage_polls
)
SELECT delivery_id, garage_id, landed_at, payload,
       CASE WHEN regexp_full_match(document ->> 'polled_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(document ->> 'polled_at' AS TIMESTAMPTZ) END AS polled_at,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
            WHEN json_type(document, '$.vehicles') = 'ARRAY' THEN json_extract(document, '$.vehicles[*]')
            WHEN coalesce(json_type(document, '$.vehicles'), 'NULL') = 'NULL' THEN []::JSON[]
       END AS vehicles
FROM documents
