SELECT b.user_id, b.booking_id, b.seat_number, b.total_fare, b.status AS booking_status,
       b.booked_at, b.journey_date, b.ref_code, b.schedule_id, r.origin, r.destination,
       v.vehicle_name, v.type AS vehicle_type, s.departure_time, s.arrival_time
FROM bookings b
JOIN schedules s ON s.schedule_id = b.schedule_id
JOIN routes r ON r.route_id = s.route_id
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
ORDER BY b.user_id, b.booked_at DESC, b.booking_id DESC
