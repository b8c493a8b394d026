WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS actor,
           try_cast(regexp_extract(any_value(path), '^/api/bookings/([0-9]+)/cancel$', 1) AS BIGINT) AS booking_id
    FROM api_requests
    WHERE method = 'PUT' AND regexp_full_match(path, '/api/bookings/[0-9]+/cancel')
    GROUP BY request_id
), a AS (
    SELECT r.*, b.status, b.schedule_id, b.journey_date,
           coalesce(b.booking_id IS NOT NULL AND r.actor IS NOT NULL
                    AND (b.user_id = r.actor
                         OR EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.actor
                                    AND lower(rtrim(u.role)) IN ('staff', 'admin'))), false) AS allowed
    FROM r LEFT JOIN bookings b ON b.booking_id = r.booking_id
), o AS (
    SELECT a.*, row_number() OVER (PARTITION BY booking_id, allowed ORDER BY ts, request_id) AS rn FROM a
), c AS (
    SELECT o.*, CASE WHEN NOT allowed THEN 'not_found'
                     WHEN rn = 1 AND lower(rtrim(status)) = 'confirmed' THEN 'cancelled'
                     ELSE 'not_confirmed' END AS outcome
    FROM o
), k AS (
    SELECT request_id, schedule_id, journey_date,
           row_number() OVER (PARTITION BY schedule_id, journey_date ORDER BY ts, request_id) AS k
    FROM c WHERE outcome = 'cancelled'
), w AS (
    SELECT waitlist_id, schedule_id, journey_date,
           row_number() OVER (PARTITION BY schedule_id, journey_date ORDER BY added_at, waitlist_id) AS k
    FROM waitlist WHERE lower(rtrim(status)) = 'waiting'
)
SELECT c.request_id, c.booking_id, c.outcome, w.waitlist_id AS promoted_waitlist_id
FROM c
LEFT JOIN k ON k.request_id = c.request_id
LEFT JOIN w ON w.schedule_id = k.schedule_id AND w.journey_date = k.journey_date AND w.k = k.k
