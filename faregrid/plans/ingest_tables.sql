-- Row accounting of the ingest: read, repeated deliveries, orphans, written.
SELECT 'users' AS table_name,
       (SELECT count(*) FROM users) AS rows_read,
       (SELECT count(*) FROM users) - (SELECT count(*) FROM users d) AS duplicates_dropped,
       (SELECT count(*) FROM users x WHERE false) AS rows_quarantined,
       (SELECT count(*) FROM users x WHERE NOT (false)) AS rows_written
UNION ALL
SELECT 'routes' AS table_name,
       (SELECT count(*) FROM routes) AS rows_read,
       (SELECT count(*) FROM routes) - (SELECT count(*) FROM routes d) AS duplicates_dropped,
       (SELECT count(*) FROM routes x WHERE false) AS rows_quarantined,
       (SELECT count(*) FROM routes x WHERE NOT (false)) AS rows_written
UNION ALL
SELECT 'route_stops' AS table_name,
       (SELECT count(*) FROM route_stops) AS rows_read,
       (SELECT count(*) FROM route_stops) - (SELECT count(*) FROM route_stops d) AS duplicates_dropped,
       (SELECT count(*) FROM route_stops x WHERE (x.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes WHERE routes.route_id = x.route_id))) AS rows_quarantined,
       (SELECT count(*) FROM route_stops x WHERE NOT ((x.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes WHERE routes.route_id = x.route_id)))) AS rows_written
UNION ALL
SELECT 'vehicles' AS table_name,
       (SELECT count(*) FROM vehicles) AS rows_read,
       (SELECT count(*) FROM vehicles) - (SELECT count(*) FROM vehicles d) AS duplicates_dropped,
       (SELECT count(*) FROM vehicles x WHERE false) AS rows_quarantined,
       (SELECT count(*) FROM vehicles x WHERE NOT (false)) AS rows_written
UNION ALL
SELECT 'promo_codes' AS table_name,
       (SELECT count(*) FROM promo_codes) AS rows_read,
       (SELECT count(*) FROM promo_codes) - (SELECT count(*) FROM promo_codes d) AS duplicates_dropped,
       (SELECT count(*) FROM promo_codes x WHERE false) AS rows_quarantined,
       (SELECT count(*) FROM promo_codes x WHERE NOT (false)) AS rows_written
UNION ALL
SELECT 'schedules' AS table_name,
       (SELECT count(*) FROM schedules) AS rows_read,
       (SELECT count(*) FROM schedules) - (SELECT count(*) FROM schedules d) AS duplicates_dropped,
       (SELECT count(*) FROM schedules x WHERE (x.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes WHERE routes.route_id = x.route_id)) OR (x.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles WHERE vehicles.vehicle_id = x.vehicle_id))) AS rows_quarantined,
       (SELECT count(*) FROM schedules x WHERE NOT ((x.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes WHERE routes.route_id = x.route_id)) OR (x.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles WHERE vehicles.vehicle_id = x.vehicle_id)))) AS rows_written
UNION ALL
SELECT 'bookings' AS table_name,
       (SELECT count(*) FROM bookings) AS rows_read,
       (SELECT count(*) FROM bookings) - (SELECT count(*) FROM bookings d) AS duplicates_dropped,
       (SELECT count(*) FROM bookings x WHERE (x.schedule_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schedules WHERE schedules.schedule_id = x.schedule_id)) OR (x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.user_id))) AS rows_quarantined,
       (SELECT count(*) FROM bookings x WHERE NOT ((x.schedule_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schedules WHERE schedules.schedule_id = x.schedule_id)) OR (x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.user_id)))) AS rows_written
UNION ALL
SELECT 'seat_holds' AS table_name,
       (SELECT count(*) FROM seat_holds) AS rows_read,
       (SELECT count(*) FROM seat_holds) - (SELECT count(*) FROM seat_holds d) AS duplicates_dropped,
       (SELECT count(*) FROM seat_holds x WHERE (x.schedule_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schedules WHERE schedules.schedule_id = x.schedule_id)) OR (x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.user_id))) AS rows_quarantined,
       (SELECT count(*) FROM seat_holds x WHERE NOT ((x.schedule_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schedules WHERE schedules.schedule_id = x.schedule_id)) OR (x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.user_id)))) AS rows_written
UNION ALL
SELECT 'waitlist' AS table_name,
       (SELECT count(*) FROM waitlist) AS rows_read,
       (SELECT count(*) FROM waitlist) - (SELECT count(*) FROM waitlist d) AS duplicates_dropped,
       (SELECT count(*) FROM waitlist x WHERE (x.schedule_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schedules WHERE schedules.schedule_id = x.schedule_id)) OR (x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.user_id))) AS rows_quarantined,
       (SELECT count(*) FROM waitlist x WHERE NOT ((x.schedule_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schedules WHERE schedules.schedule_id = x.schedule_id)) OR (x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.user_id)))) AS rows_written
UNION ALL
SELECT 'ticket_listings' AS table_name,
       (SELECT count(*) FROM ticket_listings) AS rows_read,
       (SELECT count(*) FROM ticket_listings) - (SELECT count(*) FROM ticket_listings d) AS duplicates_dropped,
       (SELECT count(*) FROM ticket_listings x WHERE (x.booking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings WHERE bookings.booking_id = x.booking_id)) OR (x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.seller_id))) AS rows_quarantined,
       (SELECT count(*) FROM ticket_listings x WHERE NOT ((x.booking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings WHERE bookings.booking_id = x.booking_id)) OR (x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.seller_id)))) AS rows_written
UNION ALL
SELECT 'ticket_transfers' AS table_name,
       (SELECT count(*) FROM ticket_transfers) AS rows_read,
       (SELECT count(*) FROM ticket_transfers) - (SELECT count(*) FROM ticket_transfers d) AS duplicates_dropped,
       (SELECT count(*) FROM ticket_transfers x WHERE (x.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ticket_listings WHERE ticket_listings.listing_id = x.listing_id)) OR (x.buyer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.buyer_id))) AS rows_quarantined,
       (SELECT count(*) FROM ticket_transfers x WHERE NOT ((x.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ticket_listings WHERE ticket_listings.listing_id = x.listing_id)) OR (x.buyer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.buyer_id)))) AS rows_written
UNION ALL
SELECT 'api_requests' AS table_name,
       (SELECT count(*) FROM api_requests) AS rows_read,
       (SELECT count(*) FROM api_requests) - (SELECT count(*) FROM (SELECT DISTINCT ON (request_id) * FROM api_requests) d) AS duplicates_dropped,
       (SELECT count(*) FROM (SELECT DISTINCT ON (request_id) * FROM api_requests) x WHERE (x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.user_id))) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT ON (request_id) * FROM api_requests) x WHERE NOT ((x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.user_id = x.user_id)))) AS rows_written
