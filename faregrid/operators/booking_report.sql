WITH lookups AS (
    SELECT request_id, any_value(user_id) AS viewer_id,
           try_cast(regexp_extract(any_value(path), '^/api/bookings/([0-9]+)$', 1) AS BIGINT) AS booking_id
    FROM api_requests
    WHERE method = 'GET' AND regexp_full_match(path, '/api/bookings/[0-9]+')
    GROUP BY request_id
)
SELECT l.request_id, l.viewer_id, b.booking_id,
       u.first_name || ' ' || u.last_name AS passenger_name, u.email AS passenger_email,
       r.origin, r.destination, s.departure_time, b.journey_date, b.seat_number,
       b.total_fare, b.status, v.vehicle_name, b.ref_code
FROM lookups l
JOIN users viewer ON viewer.user_id = l.viewer_id
JOIN bookings b ON b.booking_id = l.booking_id
JOIN schedules s ON s.schedule_id = b.schedule_id
JOIN routes r ON r.route_id = s.route_id
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
JOIN users u ON u.user_id = b.user_id
WHERE coalesce(lower(rtrim(viewer.email)) = lower(rtrim(u.email)), false)
   OR lower(rtrim(viewer.role)) IN ('staff', 'admin')
