SELECT s.route_id, s.journey_date, count(*) AS confirmed,
       count(*) FILTER (WHERE b.is_used) AS boarded,
       count(*) - count(*) FILTER (WHERE b.is_used) AS no_shows,
       (count(*) - count(*) FILTER (WHERE b.is_used))::DOUBLE / count(*) AS no_show_rate
FROM bookings b JOIN schedules s ON s.schedule_id = b.schedule_id
WHERE lower(rtrim(b.status)) = 'confirmed'
  AND s.departure_time < TIMESTAMP '2026-03-15 12:00:00'
GROUP BY 1, 2
