-- Replays the admin toggles per target user in request order with a
-- recursive walk, applying them one at a time.
WITH RECURSIVE r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS actor, any_value(body) AS body,
           try_cast(regexp_extract(any_value(path), '^/api/admin/users/([0-9]+)/toggle$', 1) AS BIGINT) AS target
    FROM api_requests
    WHERE method = 'PUT' AND regexp_full_match(path, '/api/admin/users/[0-9]+/toggle')
    GROUP BY request_id
), f AS (
    SELECT r.*,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.field') END AS fld,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.value') END AS val
    FROM r
), a AS (
    SELECT f.request_id, f.ts, f.target,
           CASE WHEN trim(fld) <> '' THEN fld END AS field,
           CASE WHEN trim(val) <> '' THEN val END AS value
    FROM f JOIN users u ON u.user_id = f.actor AND u.role = 'admin'
), applied AS (
    SELECT a.*, row_number() OVER (PARTITION BY target ORDER BY ts, request_id) AS step
    FROM a JOIN users t ON t.user_id = a.target
    WHERE NOT (coalesce(field, '') = 'role' AND coalesce(value, '') NOT IN ('passenger', 'staff', 'admin'))
), walk AS (
    SELECT u.user_id AS target, 0 AS step, u.role, u.is_active
    FROM users u WHERE u.user_id IN (SELECT target FROM applied)
    UNION ALL
    SELECT w.target, w.step + 1,
           CASE WHEN p.field = 'role' THEN p.value ELSE w.role END,
           CASE WHEN p.field = 'role' THEN w.is_active
                WHEN p.field = 'status' THEN coalesce(lower(p.value) IN ('active', '1', 'true'), false)
                ELSE NOT w.is_active END
    FROM walk w JOIN applied p ON p.target = w.target AND p.step = w.step + 1
)
SELECT w.target AS user_id, w.role, w.is_active, CAST(w.step AS BIGINT) AS applied
FROM walk w
WHERE w.step = (SELECT max(step) FROM applied p WHERE p.target = w.target)
