WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(client) AS client, any_value(method) AS method,
           any_value(path) AS path
    FROM api_requests GROUP BY request_id
), g AS (
    SELECT r.*, CASE WHEN lag(ts) OVER (PARTITION BY client ORDER BY ts, request_id) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY client ORDER BY ts, request_id) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts
    FROM r
), s AS (
    SELECT g.*, sum(starts) OVER (PARTITION BY client ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS sid
    FROM g
)
SELECT client, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE path = '/api/schedules/search') AS searches,
       count(*) FILTER (WHERE method = 'POST' AND path = '/api/auth/login') AS logins
FROM s GROUP BY client, sid
