SELECT s.route_id, s.journey_date, count(*) AS tickets,
       CAST(sum(b.total_fare) AS DECIMAL(20,2)) AS revenue
FROM bookings b JOIN schedules s ON s.schedule_id = b.schedule_id
WHERE lower(rtrim(b.status)) <> 'cancelled'
GROUP BY s.route_id, s.journey_date
