SELECT b.booking_id, b.booked_at, b.user_id, u.first_name || ' ' || u.last_name AS passenger_name,
       u.email, r.origin, r.destination, s.departure_time, b.journey_date, b.seat_number,
       b.total_fare, b.status, v.vehicle_name
FROM bookings b
JOIN schedules s ON s.schedule_id = b.schedule_id
JOIN routes r ON r.route_id = s.route_id
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
JOIN users u ON u.user_id = b.user_id
ORDER BY b.booked_at DESC, b.booking_id DESC
LIMIT 100
