WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS actor, any_value(body) AS body
    FROM api_requests WHERE method = 'POST' AND path = '/api/promo' GROUP BY request_id
), f AS (
    SELECT r.*,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.code') END AS c,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.discountType') END AS dt,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.discountValue') END AS dv,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.usageLimit') END AS ul
    FROM r
), g AS (
    SELECT request_id, ts, actor,
           CASE WHEN trim(c) <> '' THEN upper(trim(c)) END AS code,
           CASE WHEN trim(dt) <> '' THEN dt END AS discount_type,
           CAST(try_cast(trim(dv) AS DECIMAL(12,2)) AS DECIMAL(10,2)) AS discount_value,
           CASE WHEN regexp_full_match(trim(ul), '-?[0-9]+') THEN try_cast(trim(ul) AS INTEGER) END AS usage_limit
    FROM f
), h AS (
    SELECT g.*, coalesce(u.role = 'admin', false) AS is_admin,
           (code IS NULL OR discount_type IS NULL OR discount_value IS NULL OR discount_value = 0) AS invalid,
           EXISTS (SELECT 1 FROM promo_codes p WHERE lower(rtrim(p.code)) = lower(rtrim(g.code))) AS taken
    FROM g LEFT JOIN users u ON u.user_id = g.actor
), e AS (
    SELECT h.*, row_number() OVER (PARTITION BY lower(rtrim(code)), (is_admin AND NOT invalid AND NOT taken)
                                   ORDER BY ts, request_id) AS rn
    FROM h
), o AS (
    SELECT e.*, CASE WHEN NOT is_admin THEN 'forbidden' WHEN invalid THEN 'invalid'
                     WHEN NOT taken AND rn = 1 THEN 'created' ELSE 'duplicate' END AS outcome
    FROM e
)
SELECT request_id, code, outcome,
       CASE WHEN outcome = 'created' THEN discount_type END AS discount_type,
       CASE WHEN outcome = 'created' THEN discount_value END AS discount_value,
       CASE WHEN outcome = 'created' AND usage_limit <> 0 THEN usage_limit END AS usage_limit
FROM o
