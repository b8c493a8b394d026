WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(path) AS path,
           any_value(body) AS body
    FROM api_requests
    WHERE method = 'POST' AND path IN ('/api/transfer/list', '/api/transfer/list-swap')
    GROUP BY request_id
), f AS (
    SELECT request_id, ts, user_id,
           CASE WHEN path = '/api/transfer/list' THEN 'sell' ELSE 'swap' END AS listing_type,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.bookingID') END AS bid,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.askingPrice') END AS ap
    FROM r
), g AS (
    SELECT request_id, ts, user_id, listing_type,
           CASE WHEN regexp_full_match(trim(bid), '-?[0-9]+') THEN try_cast(trim(bid) AS BIGINT) END AS booking_id,
           CASE WHEN trim(ap) <> '' THEN try_cast(trim(ap) AS DECIMAL(12,2)) END AS price
    FROM f
), h AS (
    SELECT g.*, CAST(CASE WHEN listing_type = 'sell' THEN price ELSE 0 END AS DECIMAL(10,2)) AS asking_price,
           b.user_id AS owner, b.status, b.journey_date AS jd, b.total_fare,
           EXISTS (SELECT 1 FROM ticket_listings l WHERE l.booking_id = g.booking_id
                   AND lower(rtrim(l.status)) NOT IN ('cancelled', 'transferred')) AS listed
    FROM g LEFT JOIN bookings b ON b.booking_id = g.booking_id
), s AS (
    SELECT h.*,
           CASE WHEN booking_id IS NULL OR user_id IS NULL
                     OR (listing_type = 'sell' AND NOT coalesce(price > 0, false)) THEN 'invalid'
                WHEN owner IS NULL OR owner <> user_id THEN 'not_found'
                WHEN lower(rtrim(status)) <> 'confirmed' THEN 'not_confirmed' END AS st,
           CASE WHEN jd < CAST(ts AS DATE) THEN 'departed'
                WHEN asking_price > total_fare THEN 'price_too_high'
                WHEN listed THEN 'already_listed' END AS lt
    FROM h
), e AS (
    SELECT s.*, row_number() OVER (PARTITION BY booking_id, (st IS NULL AND lt IS NULL)
                                   ORDER BY ts, request_id) AS rn
    FROM s
), win AS (
    SELECT booking_id, ts AS wts, request_id AS wid FROM e WHERE st IS NULL AND lt IS NULL AND rn = 1
), o AS (
    SELECT e.*, CASE WHEN st IS NOT NULL THEN st
                     WHEN win.wid IS NOT NULL AND (e.ts > win.wts OR (e.ts = win.wts AND e.request_id > win.wid)) THEN 'not_confirmed'
                     WHEN lt IS NOT NULL THEN lt
                     ELSE 'listed' END AS outcome
    FROM e LEFT JOIN win ON win.booking_id = e.booking_id
)
SELECT request_id, booking_id, listing_type, outcome,
       CASE WHEN outcome = 'listed' THEN asking_price END AS asking_price,
       CAST(CASE WHEN outcome = 'listed' THEN round(asking_price * 0.05, 2) END AS DECIMAL(10,2)) AS platform_fee,
       CAST(CASE WHEN outcome = 'listed' THEN asking_price - round(asking_price * 0.05, 2) END AS DECIMAL(10,2)) AS seller_receives
FROM o
