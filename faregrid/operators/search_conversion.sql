WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(client) AS client, any_value(method) AS method,
           any_value(path) AS path, any_value(status) AS status
    FROM api_requests GROUP BY request_id
)
SELECT CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE path = '/api/schedules/search') AS searches,
       count(DISTINCT CASE WHEN path = '/api/schedules/search' THEN client END) AS searching_clients,
       count(*) FILTER (WHERE method = 'POST' AND path = '/api/holds') AS holds,
       count(*) FILTER (WHERE method = 'POST' AND path = '/api/bookings') AS booking_attempts,
       count(*) FILTER (WHERE method = 'POST' AND path = '/api/bookings' AND status = 201) AS bookings_ok
FROM r GROUP BY 1
