SELECT l.seller_id, l.listing_id, l.booking_id, l.listing_type, l.asking_price, l.status,
       l.listed_at, l.expires_at, r.origin, r.destination, b.journey_date, s.departure_time,
       b.seat_number,
       CAST(round(l.asking_price * 0.05) AS DECIMAL(12,0)) AS fee_display,
       CAST(round(l.asking_price * 0.95) AS DECIMAL(12,0)) AS payout_display
FROM ticket_listings l
JOIN bookings b ON b.booking_id = l.booking_id
JOIN schedules s ON s.schedule_id = b.schedule_id
JOIN routes r ON r.route_id = s.route_id
ORDER BY l.seller_id, l.listed_at DESC, l.listing_id DESC
