WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS actor,
           try_cast(regexp_extract(any_value(path), '^/api/bookings/([0-9]+)/mark-used$', 1) AS BIGINT) AS booking_id
    FROM api_requests
    WHERE method = 'PUT' AND regexp_full_match(path, '/api/bookings/[0-9]+/mark-used')
    GROUP BY request_id
)
SELECT r.booking_id, true AS is_used, max(r.ts) AS used_at
FROM r
JOIN users u ON u.user_id = r.actor AND lower(rtrim(u.role)) IN ('staff', 'admin')
JOIN bookings b ON b.booking_id = r.booking_id
GROUP BY r.booking_id
