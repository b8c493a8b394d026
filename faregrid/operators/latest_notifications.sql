SELECT b.booking_id AS notification_id, b.user_id, 'booking_confirmed' AS type,
       b.booked_at AS created_at, coalesce(lower(rtrim(b.status)) = 'cancelled', false) AS is_read,
       u.first_name || ' ' || u.last_name AS user_name, u.email
FROM bookings b JOIN users u ON u.user_id = b.user_id
ORDER BY b.booked_at DESC, b.booking_id DESC
LIMIT 50
