WITH q AS (
    SELECT b.booking_id, b.user_id, b.total_fare,
           date_diff('microsecond', TIMESTAMP '2026-03-15 12:00:00',
                     coalesce(s.departure_time, CAST(b.journey_date AS TIMESTAMP))) AS us
    FROM bookings b
    JOIN schedules s ON s.schedule_id = b.schedule_id
    JOIN routes r ON r.route_id = s.route_id
)
SELECT booking_id, user_id, total_fare AS original_fare,
       CAST(greatest(floor(us / 3600000000.0 + 0.5), 0) AS BIGINT) AS hours_left,
       CAST(greatest(floor(total_fare * CASE WHEN us >= 24 * 3600000000 THEN 1.00
                                             WHEN us >= 12 * 3600000000 THEN 0.80
                                             WHEN us >= 6 * 3600000000 THEN 0.60
                                             WHEN us >= 3 * 3600000000 THEN 0.40
                                             WHEN us >= 1 * 3600000000 THEN 0.25
                                             ELSE 0.10 END + 0.5), 1) AS DECIMAL(12,0)) AS suggested_price,
       CAST(floor(total_fare * 0.05 + 0.5) AS DECIMAL(12,0)) AS fee_display,
       CAST(floor(total_fare * 0.95 + 0.5) AS DECIMAL(12,0)) AS payout_display
FROM q
