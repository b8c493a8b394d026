WITH live AS (
    SELECT schedule_id, count(*) AS n FROM bookings
    WHERE lower(rtrim(status)) <> 'cancelled' GROUP BY schedule_id
)
SELECT s.schedule_id, s.available_seats,
       CAST(v.total_seats - coalesce(l.n, 0) AS BIGINT) AS expected_available,
       CAST(s.available_seats - (v.total_seats - coalesce(l.n, 0)) AS BIGINT) AS drift
FROM schedules s
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
LEFT JOIN live l ON l.schedule_id = s.schedule_id
WHERE s.available_seats <> v.total_seats - coalesce(l.n, 0)
