SELECT h.schedule_id, count(*) AS holds,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM bookings b
           WHERE b.schedule_id = h.schedule_id AND b.user_id = h.user_id
             AND lower(rtrim(b.seat_number)) = lower(rtrim(h.seat_number))
             AND b.booked_at BETWEEN h.expires_at - INTERVAL 15 MINUTE AND h.expires_at)) AS converted,
       (count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM bookings b
           WHERE b.schedule_id = h.schedule_id AND b.user_id = h.user_id
             AND lower(rtrim(b.seat_number)) = lower(rtrim(h.seat_number))
             AND b.booked_at BETWEEN h.expires_at - INTERVAL 15 MINUTE AND h.expires_at)))::DOUBLE / count(*) AS conversion_rate
FROM seat_holds h
GROUP BY h.schedule_id
