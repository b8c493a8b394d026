SELECT schedule_id, upper(rtrim(seat_number)) AS seat_key, count(*) AS live_bookings,
       list_sort(list(booking_id)) AS booking_ids
FROM bookings
WHERE lower(rtrim(status)) <> 'cancelled'
GROUP BY 1, 2
HAVING count(*) >= 2
