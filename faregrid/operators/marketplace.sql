WITH m AS (
    SELECT l.listing_id, l.booking_id, l.seller_id, l.listing_type, l.asking_price,
           r.origin, r.destination, b.journey_date, s.departure_time, b.seat_number,
           date_diff('hour', date_trunc('hour', TIMESTAMP '2026-03-15 12:00:00'),
                     date_trunc('hour', s.departure_time)) AS hours_until_departure,
           date_diff('microsecond', TIMESTAMP '2026-03-15 12:00:00', s.departure_time) AS us
    FROM ticket_listings l
    JOIN bookings b ON b.booking_id = l.booking_id
    JOIN schedules s ON s.schedule_id = b.schedule_id
    JOIN routes r ON r.route_id = s.route_id
    WHERE lower(rtrim(l.status)) = 'open'
      AND (l.expires_at IS NULL OR l.expires_at > TIMESTAMP '2026-03-15 12:00:00')
      AND b.journey_date >= DATE '2026-03-15'
)
SELECT listing_id, booking_id, seller_id, listing_type, asking_price, origin, destination,
       journey_date, departure_time, seat_number, CAST(hours_until_departure AS BIGINT) AS hours_until_departure,
       CAST(greatest(round(asking_price * CASE WHEN us >= 24 * 3600000000 THEN 1.00
                                               WHEN us >= 12 * 3600000000 THEN 0.80
                                               WHEN us >= 6 * 3600000000 THEN 0.60
                                               WHEN us >= 3 * 3600000000 THEN 0.40
                                               WHEN us >= 1 * 3600000000 THEN 0.25
                                               ELSE 0.10 END), 1) AS DECIMAL(12,0)) AS suggested_price,
       CAST(round(asking_price * 0.05) AS DECIMAL(12,0)) AS fee_display,
       CAST(round(asking_price * 0.95) AS DECIMAL(12,0)) AS payout_display
FROM m
ORDER BY journey_date, departure_time, listing_id
