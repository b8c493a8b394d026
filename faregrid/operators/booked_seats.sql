SELECT schedule_id, list_sort(list(seat_number)) AS seats, CAST(count(*) AS INTEGER) AS seat_count
FROM bookings
WHERE lower(rtrim(status)) <> 'cancelled'
GROUP BY schedule_id
