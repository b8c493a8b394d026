WITH r AS (
    SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(body) AS body,
           try_cast(regexp_extract(any_value(path), '^/api/transfer/swap-request/([0-9]+)$', 1) AS BIGINT) AS listing_id
    FROM api_requests
    WHERE method = 'POST' AND regexp_full_match(path, '/api/transfer/swap-request/[0-9]+')
    GROUP BY request_id
), f AS (
    SELECT r.*,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.offeredBookingID') END AS ob,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.message') END AS msg
    FROM r
), g AS (
    SELECT request_id, ts, user_id, listing_id,
           CASE WHEN regexp_full_match(trim(ob), '-?[0-9]+') THEN try_cast(trim(ob) AS BIGINT) END AS offered_booking_id,
           CASE WHEN trim(msg) <> '' THEN msg END AS message
    FROM f
), h AS (
    SELECT g.*, b.user_id AS owner, b.status AS bstatus, l.listing_id AS known, l.seller_id, l.status AS lstatus
    FROM g
    LEFT JOIN bookings b ON b.booking_id = g.offered_booking_id
    LEFT JOIN ticket_listings l ON l.listing_id = g.listing_id
), s AS (
    SELECT h.*,
           CASE WHEN user_id IS NULL OR offered_booking_id IS NULL THEN 'invalid'
                WHEN owner IS NULL OR owner <> user_id THEN 'not_found'
                WHEN lower(rtrim(bstatus)) <> 'confirmed' THEN 'not_confirmed' END AS st,
           CASE WHEN known IS NULL THEN 'listing_not_found'
                WHEN lower(rtrim(lstatus)) <> 'open' THEN 'not_open'
                WHEN user_id = seller_id THEN 'own_listing' END AS lt
    FROM h
), e AS (
    SELECT s.*, row_number() OVER (PARTITION BY offered_booking_id, (st IS NULL AND lt IS NULL)
                                   ORDER BY ts, request_id) AS rn
    FROM s
), win AS (
    SELECT offered_booking_id, ts AS wts, request_id AS wid FROM e WHERE st IS NULL AND lt IS NULL AND rn = 1
), o AS (
    SELECT e.*, CASE WHEN st IS NOT NULL THEN st
                     WHEN win.wid IS NOT NULL AND (e.ts > win.wts OR (e.ts = win.wts AND e.request_id > win.wid)) THEN 'not_confirmed'
                     WHEN lt IS NOT NULL THEN lt
                     ELSE 'offered' END AS outcome
    FROM e LEFT JOIN win ON win.offered_booking_id = e.offered_booking_id
)
SELECT request_id, listing_id, offered_booking_id, outcome,
       CASE WHEN outcome = 'offered' THEN 'SWAP:' || CAST(offered_booking_id AS VARCHAR) || ':' || coalesce(message, '') END AS payment_ref
FROM o
