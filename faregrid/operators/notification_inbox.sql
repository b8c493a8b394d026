WITH n AS (
    SELECT booking_id AS notification_id, user_id, 'booking_confirmed' AS type,
           booked_at AS created_at, coalesce(lower(rtrim(status)) = 'cancelled', false) AS is_read,
           booking_id AS meta_booking_id,
           row_number() OVER (PARTITION BY user_id ORDER BY booked_at DESC, booking_id DESC) AS rk
    FROM bookings
)
SELECT user_id, notification_id, type, created_at, is_read, meta_booking_id,
       count(*) FILTER (WHERE NOT is_read) OVER (PARTITION BY user_id) AS unread_count
FROM n WHERE rk <= 30
