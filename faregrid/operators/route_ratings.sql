SELECT s.route_id, count(*) AS ratings, avg(b.rating::DOUBLE) AS avg_rating,
       count(*) FILTER (WHERE b.rating = 5) AS five_star,
       count(*) FILTER (WHERE b.rating = 1) AS one_star
FROM bookings b JOIN schedules s ON s.schedule_id = b.schedule_id
WHERE b.rating BETWEEN 1 AND 5
GROUP BY s.route_id
