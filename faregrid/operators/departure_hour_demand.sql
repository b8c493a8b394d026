SELECT CAST(isodow(s.departure_time) AS INTEGER) AS weekday,
       CAST(hour(s.departure_time) AS INTEGER) AS hour,
       count(*) AS bookings, count(DISTINCT s.schedule_id) AS trips,
       count(*)::DOUBLE / count(DISTINCT s.schedule_id) AS avg_per_trip
FROM bookings b JOIN schedules s ON s.schedule_id = b.schedule_id
WHERE lower(rtrim(b.status)) <> 'cancelled'
GROUP BY 1, 2
