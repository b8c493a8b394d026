WITH r AS (
    SELECT request_id, any_value(body) AS body FROM api_requests
    WHERE method = 'POST' AND path = '/api/promo/use' GROUP BY request_id
), c AS (
    SELECT CASE WHEN json_valid(body) THEN json_extract_string(body, '$.code') END AS code FROM r
), k AS (
    SELECT lower(rtrim(upper(trim(code)))) AS key, count(*) AS uses FROM c
    WHERE code IS NOT NULL AND trim(code) <> '' GROUP BY 1
)
SELECT p.code, k.uses, CAST(coalesce(p.used_count, 0) + k.uses AS INTEGER) AS used_count_after
FROM promo_codes p JOIN k ON k.key = lower(rtrim(p.code))
