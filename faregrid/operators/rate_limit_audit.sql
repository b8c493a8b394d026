WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(client) AS client, any_value(path) AS path
    FROM api_requests WHERE starts_with(path, '/api/') GROUP BY request_id
), w AS (
    SELECT r.*, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start,
           row_number() OVER (PARTITION BY client, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01')
                              ORDER BY ts, request_id) AS rk
    FROM r
), a AS (
    SELECT request_id,
           row_number() OVER (PARTITION BY client, window_start ORDER BY ts, request_id) AS ark
    FROM w WHERE rk <= 200 AND starts_with(path, '/api/auth/')
)
SELECT w.request_id, w.client, w.window_start,
       CASE WHEN w.rk > 200 THEN 'over_limit' WHEN a.ark > 20 THEN 'auth_over_limit' ELSE 'ok' END AS outcome
FROM w LEFT JOIN a ON a.request_id = w.request_id
