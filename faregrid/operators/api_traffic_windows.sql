WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(client) AS client, any_value(method) AS method,
           any_value(path) AS path, any_value(status) AS status
    FROM api_requests GROUP BY request_id
)
SELECT time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start,
       method || ' ' || regexp_replace(path, '[0-9]+', ':id', 'g') AS endpoint,
       count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       count(DISTINCT client) AS distinct_clients
FROM r GROUP BY 1, 2
