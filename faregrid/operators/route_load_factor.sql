WITH live AS (
    SELECT schedule_id, count(*) AS n FROM bookings
    WHERE lower(rtrim(status)) <> 'cancelled' GROUP BY schedule_id
)
SELECT s.schedule_id, s.route_id, s.journey_date, coalesce(l.n, 0) AS live_bookings,
       v.total_seats AS capacity,
       CASE WHEN v.total_seats > 0 THEN coalesce(l.n, 0)::DOUBLE / v.total_seats END AS load_factor
FROM schedules s
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
LEFT JOIN live l ON l.schedule_id = s.schedule_id
