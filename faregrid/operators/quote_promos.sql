WITH req AS (
    SELECT request_id, any_value(ts) AS ts, any_value(body) AS body
    FROM api_requests WHERE method = 'POST' AND path = '/api/promo/validate' GROUP BY request_id
), f AS (
    SELECT request_id, ts,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.code') END AS c,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.fare') END AS fr
    FROM req
), g AS (
    SELECT request_id, ts,
           CASE WHEN trim(c) <> '' THEN upper(trim(c)) END AS code,
           CASE WHEN trim(fr) <> '' THEN try_cast(trim(fr) AS DECIMAL(12,2)) END AS fare
    FROM f
), j AS (
    SELECT g.*, p.discount_type, p.discount_value,
           (p.code IS NOT NULL AND p.is_active
            AND (p.expires_at IS NULL OR p.expires_at > g.ts)
            AND (p.usage_limit IS NULL OR coalesce(p.used_count < p.usage_limit, false))) AS ok
    FROM g LEFT JOIN promo_codes p ON lower(rtrim(p.code)) = lower(rtrim(g.code))
), o AS (
    SELECT request_id, code, fare, discount_type, discount_value,
           CASE WHEN code IS NULL THEN 'missing_code'
                WHEN fare IS NULL THEN 'missing_fare'
                WHEN ok THEN 'valid' ELSE 'invalid' END AS outcome,
           CASE WHEN discount_type = 'percent' THEN floor((fare * discount_value + 50) / 100)
                ELSE least(discount_value, fare) END AS d
    FROM j
)
SELECT request_id, code, outcome,
       CAST(CASE WHEN outcome = 'valid' THEN d END AS DECIMAL(12,2)) AS discount,
       CAST(CASE WHEN outcome = 'valid' THEN fare - d END AS DECIMAL(12,2)) AS final_fare
FROM o
