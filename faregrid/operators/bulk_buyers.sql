SELECT user_id, CAST(booked_at AS DATE) AS day, count(*) AS bookings,
       count(DISTINCT schedule_id) AS distinct_schedules,
       CAST(sum(total_fare) AS DECIMAL(20,2)) AS spend
FROM bookings
WHERE lower(rtrim(status)) <> 'cancelled'
GROUP BY 1, 2
HAVING count(*) > 20
