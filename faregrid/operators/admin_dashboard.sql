SELECT
    (SELECT count(*) FROM users WHERE lower(rtrim(role)) = 'passenger' AND is_active) AS active_passengers,
    (SELECT count(*) FROM bookings WHERE CAST(booked_at AS DATE) = DATE '2026-03-15') AS bookings_today,
    (SELECT count(*) FROM routes WHERE is_active) AS active_routes,
    (SELECT count(*) FROM bookings WHERE CAST(booked_at AS DATE) = DATE '2026-03-15'
        AND lower(rtrim(status)) = 'cancelled') AS cancellations_today,
    (SELECT CAST(coalesce(sum(total_fare), 0) AS DECIMAL(20,2)) FROM bookings
        WHERE CAST(booked_at AS DATE) = DATE '2026-03-15' AND lower(rtrim(status)) = 'confirmed') AS revenue_today,
    (SELECT count(*) FROM ticket_listings WHERE lower(rtrim(status)) = 'open') AS open_listings
