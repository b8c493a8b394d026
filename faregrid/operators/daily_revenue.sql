SELECT CAST(booked_at AS DATE) AS booking_date, CAST(sum(total_fare) AS DECIMAL(20,2)) AS revenue,
       count(*) AS bookings_counted
FROM bookings
WHERE lower(rtrim(status)) = 'confirmed'
GROUP BY 1
