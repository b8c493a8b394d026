SELECT s.route_id, date_trunc('month', b.journey_date)::DATE AS journey_month,
       count(*) AS bookings,
       count(*) FILTER (WHERE lower(rtrim(b.status)) = 'cancelled') AS cancelled,
       (count(*) FILTER (WHERE lower(rtrim(b.status)) = 'cancelled'))::DOUBLE / count(*) AS cancel_rate
FROM bookings b JOIN schedules s ON s.schedule_id = b.schedule_id
GROUP BY 1, 2
