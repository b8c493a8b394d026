-- Why the server and the search page reject each logged trip search.
WITH s AS (
    SELECT request_id, any_value(CASE WHEN json_valid(body) THEN body END) AS body
    FROM api_requests WHERE path = '/api/schedules/search' GROUP BY request_id
), f AS (
    SELECT request_id,
           CASE WHEN trim(json_extract_string(body, '$.origin')) <> '' THEN lower(rtrim(json_extract_string(body, '$.origin'))) END AS o,
           CASE WHEN trim(json_extract_string(body, '$.destination')) <> '' THEN lower(rtrim(json_extract_string(body, '$.destination'))) END AS d,
           CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.date')), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(trim(json_extract_string(body, '$.date')) AS DATE) END AS day
    FROM s
)
SELECT request_id, CASE WHEN o IS NULL OR d IS NULL THEN 'missing' END AS reason,
       CASE WHEN o IS NULL OR d IS NULL OR day IS NULL THEN 'missing' WHEN o = d THEN 'same_city' END AS strict_reason
FROM f
