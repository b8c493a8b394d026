SELECT s.schedule_id, s.route_id, s.vehicle_id, s.departure_time, s.arrival_time,
       s.journey_date, s.fare, s.available_seats, s.status,
       r.origin, r.destination, v.vehicle_name, v.type
FROM schedules s
JOIN routes r ON r.route_id = s.route_id
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
ORDER BY s.journey_date, s.departure_time, s.schedule_id
