WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS actor,
           try_cast(regexp_extract(any_value(path), '^/api/schedules/([0-9]+)$', 1) AS BIGINT) AS schedule_id
    FROM api_requests
    WHERE method = 'DELETE' AND regexp_full_match(path, '/api/schedules/[0-9]+')
    GROUP BY request_id
), a AS (
    SELECT r.*, coalesce(u.role = 'admin', false) AS is_admin,
           EXISTS (SELECT 1 FROM bookings b WHERE b.schedule_id = r.schedule_id) AS booked,
           EXISTS (SELECT 1 FROM schedules s WHERE s.schedule_id = r.schedule_id) AS present
    FROM r LEFT JOIN users u ON u.user_id = r.actor
), o AS (
    SELECT a.*, row_number() OVER (PARTITION BY schedule_id, (is_admin AND present AND NOT booked)
                                   ORDER BY ts, request_id) AS rn
    FROM a
)
SELECT request_id, schedule_id,
       CASE WHEN NOT is_admin THEN 'forbidden'
            WHEN booked THEN 'cancelled'
            WHEN present AND rn = 1 THEN 'deleted'
            ELSE 'not_found' END AS outcome
FROM o
