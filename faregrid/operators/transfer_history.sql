SELECT t.buyer_id, t.transfer_id, t.listing_id, l.seller_id,
       bu.first_name || ' ' || bu.last_name AS buyer_name,
       se.first_name || ' ' || se.last_name AS seller_name,
       l.listing_type, l.asking_price, r.origin, r.destination, b.journey_date,
       t.payment_status, t.transfer_status, t.platform_fee, t.seller_receives,
       t.requested_at, t.completed_at
FROM ticket_transfers t
JOIN ticket_listings l ON l.listing_id = t.listing_id
JOIN bookings b ON b.booking_id = l.booking_id
JOIN schedules s ON s.schedule_id = b.schedule_id
JOIN routes r ON r.route_id = s.route_id
JOIN users bu ON bu.user_id = t.buyer_id
JOIN users se ON se.user_id = l.seller_id
ORDER BY t.buyer_id, t.requested_at DESC, t.transfer_id DESC
