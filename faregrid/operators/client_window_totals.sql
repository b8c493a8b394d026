WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(client) AS client, any_value(path) AS path
    FROM api_requests WHERE starts_with(path, '/api/') GROUP BY request_id
)
SELECT client, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start,
       count(*) AS requests, count(*) FILTER (WHERE starts_with(path, '/api/auth/')) AS auth_requests
FROM r GROUP BY 1, 2
