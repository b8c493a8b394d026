WITH scans AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS scanner_id,
           any_value(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.payload') END) AS payload
    FROM api_requests
    WHERE method = 'GET' AND regexp_full_match(path, '/api/bookings/[0-9]+')
    GROUP BY request_id
), ids AS (
    SELECT request_id, ts, scanner_id,
           try_cast(nullif(regexp_extract(payload, '([0-9]+)[^0-9]*$', 1), '') AS BIGINT) AS booking_id
    FROM scans WHERE payload IS NOT NULL AND trim(payload) <> ''
), v AS (
    SELECT i.request_id, i.scanner_id, i.booking_id, i.ts,
           CASE WHEN i.booking_id IS NULL OR b.booking_id IS NULL THEN 'invalid'
                WHEN lower(rtrim(b.status)) = 'cancelled' THEN 'invalid'
                WHEN lower(rtrim(b.status)) = 'used' OR b.is_used THEN 'used'
                WHEN lower(rtrim(b.status)) <> 'confirmed' THEN 'invalid'
                ELSE 'valid' END AS verdict,
           row_number() OVER (PARTITION BY i.scanner_id ORDER BY i.ts DESC, i.request_id DESC) AS rk
    FROM ids i LEFT JOIN bookings b ON b.booking_id = i.booking_id
)
SELECT request_id, scanner_id, booking_id, verdict, ts FROM v WHERE rk <= 10
