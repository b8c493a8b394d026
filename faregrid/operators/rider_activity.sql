SELECT b.user_id, count(*) AS bookings,
       count(*) FILTER (WHERE lower(rtrim(b.status)) <> 'cancelled') AS live,
       count(*) FILTER (WHERE NOT (lower(rtrim(b.status)) <> 'cancelled')) AS cancelled,
       count(*) FILTER (WHERE b.is_used) AS trips_taken,
       CAST(coalesce(sum(b.total_fare) FILTER (WHERE lower(rtrim(b.status)) <> 'cancelled'), 0) AS DECIMAL(20,2)) AS spend,
       min(b.booked_at) AS first_booked_at, max(b.booked_at) AS last_booked_at,
       count(DISTINCT s.route_id) AS distinct_routes
FROM bookings b LEFT JOIN schedules s ON s.schedule_id = b.schedule_id
GROUP BY b.user_id
