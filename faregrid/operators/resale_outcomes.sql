WITH sold AS (
    SELECT listing_id, min(completed_at) AS sold_at FROM ticket_transfers
    WHERE lower(rtrim(transfer_status)) = 'completed' AND completed_at IS NOT NULL
    GROUP BY listing_id
)
SELECT l.listing_type, count(*) AS listings,
       count(*) FILTER (WHERE lower(rtrim(l.status)) = 'open') AS open,
       count(*) FILTER (WHERE lower(rtrim(l.status)) = 'transferred') AS transferred,
       count(*) FILTER (WHERE lower(rtrim(l.status)) = 'cancelled') AS cancelled,
       avg(CASE WHEN b.total_fare > 0 THEN l.asking_price::DOUBLE / b.total_fare::DOUBLE END) AS avg_price_ratio,
       avg(CASE WHEN lower(rtrim(l.status)) = 'transferred' AND s.sold_at IS NOT NULL
                THEN date_diff('microsecond', l.listed_at, s.sold_at) / 3600000000.0 END) AS avg_hours_to_sale
FROM ticket_listings l
LEFT JOIN bookings b ON b.booking_id = l.booking_id
LEFT JOIN sold s ON s.listing_id = l.listing_id
GROUP BY l.listing_type
