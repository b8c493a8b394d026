WITH r AS (
    SELECT request_id, any_value(path) AS path, any_value(body) AS body FROM api_requests
    WHERE method = 'POST' AND path IN ('/api/auth/login', '/api/auth/send-otp')
    GROUP BY request_id
), e AS (
    SELECT request_id, path,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.email') END AS raw_email
    FROM r
)
SELECT request_id, path, CASE WHEN trim(raw_email) <> '' THEN raw_email END AS email,
       EXISTS (SELECT 1 FROM users u WHERE u.is_active AND u.email IS NOT NULL
               AND lower(rtrim(u.email)) = lower(rtrim(CASE WHEN trim(raw_email) <> '' THEN raw_email END))) AS account_found
FROM e
