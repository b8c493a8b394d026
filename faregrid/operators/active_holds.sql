SELECT h.hold_id, h.user_id, h.schedule_id, h.seat_number, h.journey_date, h.expires_at,
       r.origin, r.destination, s.departure_time, v.vehicle_name
FROM seat_holds h
JOIN schedules s ON s.schedule_id = h.schedule_id
JOIN routes r ON r.route_id = s.route_id
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
WHERE lower(rtrim(h.status)) = 'active'
  AND NOT (h.expires_at < TIMESTAMP '2026-03-15 12:00:00')
ORDER BY h.user_id, h.expires_at, h.hold_id
