SELECT l.seller_id, t.transfer_id, t.listing_id, l.booking_id AS seller_booking_id, t.buyer_id,
       bu.first_name || ' ' || bu.last_name AS buyer_name,
       try_cast(nullif(regexp_extract(t.payment_ref, '^SWAP:([0-9]+)', 1), '') AS BIGINT) AS offered_booking_id,
       regexp_extract(t.payment_ref, '(?s)^SWAP:[^:]*:(.*)$', 1) AS message,
       r.origin, r.destination, b.journey_date, b.seat_number, t.requested_at
FROM ticket_transfers t
JOIN ticket_listings l ON l.listing_id = t.listing_id
JOIN bookings b ON b.booking_id = l.booking_id
JOIN schedules s ON s.schedule_id = b.schedule_id
JOIN routes r ON r.route_id = s.route_id
JOIN users bu ON bu.user_id = t.buyer_id
WHERE lower(rtrim(t.transfer_status)) = 'pending' AND starts_with(t.payment_ref, 'SWAP:')
ORDER BY l.seller_id, t.requested_at DESC, t.transfer_id DESC
